"""Gauge data: all-time extremes and current values per station, with their display labels."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from vanelog.catalog import (
    FALLBACK_GAUGE,
    FALLBACK_LABEL,
    METRICS,
    Metric,
    explode_metrics,
)
from vanelog.functions.times import seconds_between
from vanelog.operators.marks import latest_timestamp
from vanelog.operators.merge import drop_null_keys
from vanelog.operators.rollup import BUCKET_KEY, assign_time_buckets
from vanelog.schema import LONG, REAL, TEXT, TIME, struct_of

DAILY_EXTREMES = struct_of(
    station=TEXT, timestamp=TIME, metric=TEXT, min_val=REAL, max_val=REAL, n_values=LONG
)


def valid_metric_values(readings: DataFrame, metric: Metric) -> DataFrame:
    """Return (station, dt, value) for every finite metric value with a non-null station."""
    values = readings.select("station", "dt", metric.value().alias("value"))
    return values.filter(col("station").isNotNull() & col("value").isNotNull())


def station_extremes(
    readings: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Compute (station, metric, min_val, max_val, n_values) over raw readings, without masking or windowing.

    Station and metric pairs with no finite values are omitted.
    """
    by_station = readings.filter(col("station").isNotNull()).groupBy("station")
    return by_station.agg(_extremes_per_metric(metrics)).filter(col("n_values") > 0)


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Compute extremes per station and day. Every metric gets a row, with nulls if it has no values that day."""
    return (
        assign_time_buckets(readings, 24 * 60)
        .groupBy(*BUCKET_KEY)
        .agg(_extremes_per_metric(METRICS))
    )


def merge_extremes_by_key(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial extremes by ``keys`` and metric."""
    return partials.groupBy(*keys, "metric").agg(
        F.min("min_val").alias("min_val"),
        F.max("max_val").alias("max_val"),
        F.sum("n_values").alias("n_values"),
    )


def combine_extremes(partials: DataFrame) -> DataFrame:
    """Combine partial extremes into all-time extremes per station."""
    return merge_extremes_by_key(partials.filter(col("n_values") > 0), ["station"])


def extremes_map(extremes: DataFrame) -> DataFrame:
    """Collect extremes into one ``{station: {min, max}}`` document per metric, both as a map and as JSON.

    Each document has one entry per station. For millions of stations, publish the rows directly instead.
    """
    entry = struct(
        "station", struct(col("min_val").alias("min"), col("max_val").alias("max"))
    )
    documents = extremes.groupBy("metric").agg(
        count("*").alias("stations"),
        map_from_entries(sort_array(collect_list(entry))).alias("stats"),
    )
    return documents.withColumn("stats_json", to_json("stats"))


def current_conditions(readings: DataFrame) -> DataFrame:
    """Return the latest plausible value per station and metric, and its age as of the fleet's latest reading."""

    def aggregate_latest(metric: Metric) -> dict[str, Column]:
        value = metric.believable()
        observed_at = when(value.isNotNull(), col("dt"))
        return {"value": max_by(value, observed_at), "observed_at": F.max(observed_at)}

    age = seconds_between(col("observed_at"), latest_timestamp(readings).scalar())
    latest_values = (
        drop_null_keys(readings)
        .groupBy("station")
        .agg(explode_metrics(aggregate_latest))
    )
    return latest_values.filter(col("observed_at").isNotNull()).withColumn(
        "age_seconds", age
    )


def label_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's display name as ``label``, defaulting to the station ID."""
    labelled = df.join(stations.select("station", "label"), "station", "left")
    return labelled.withColumn("label", coalesce("label", "station"))


def add_metric_metadata(df: DataFrame) -> DataFrame:
    """Add the ``source_column``, ``axis_label``, ``range_lo`` and ``range_hi`` of each row's ``metric``."""

    def look_up(
        getter: Callable[[Metric], str | float], fallback: str | float | None
    ) -> Column:
        mapping = create_map(
            *(lit(item) for metric in METRICS for item in (metric.name, getter(metric)))
        )
        return coalesce(mapping[col("metric")], lit(fallback))

    return df.withColumns(
        {
            "source_column": look_up(lambda metric: metric.column, None),
            "axis_label": look_up(lambda metric: metric.axis_label, FALLBACK_LABEL),
            "range_lo": look_up(lambda metric: metric.gauge[0], FALLBACK_GAUGE[0]).cast(
                "double"
            ),
            "range_hi": look_up(lambda metric: metric.gauge[1], FALLBACK_GAUGE[1]).cast(
                "double"
            ),
        }
    )


def _extremes_per_metric(metrics: Sequence[Metric]) -> Column:
    def aggregate_extremes(metric: Metric) -> dict[str, Column]:
        value = metric.value()
        return {
            "min_val": F.min(value),
            "max_val": F.max(value),
            "n_values": count(value),
        }

    return explode_metrics(aggregate_extremes, metrics)
