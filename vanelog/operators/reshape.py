"""Reshape rollups for charting into wide tables, aligned series, points and JSON records.

The input is a long-format rollup (timestamp, station, metrics). The time axis consists of all buckets in which
any station has a value for any metric, so it is the same for every metric.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    format_string,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_extract,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from vanelog.catalog import METRIC_NAMES, RANGE_NAMES, Metric, explode_metrics
from vanelog.functions.text import series_name, series_title
from vanelog.functions.times import iso_seconds
from vanelog.operators.rollup import mask_outliers
from vanelog.session import shuffle_partitions


def pivot_wide(
    buckets: DataFrame, stations: Sequence[str] | None = None, masked: bool = False
) -> DataFrame:
    """Pivot to one row per timestamp and one ``<station>_<metric>`` column per series, ordered by metric, then station.

    Passing ``stations`` fixes the schema. Otherwise, columns are inferred from the data and all-null series are
    omitted. If there are too many stations to pivot, use :func:`collect_wide_cells` instead. ``masked`` sets
    values outside the chart limits to null without dropping their rows.
    """
    if stations is None:
        series = _collect_series(buckets)
    else:
        series = [
            (metric, station) for metric in METRIC_NAMES for station in set(stations)
        ]
        buckets = buckets.filter(col("station").isin(list(stations)))
    # Pivot on a numeric index so that dots and backticks in station names cannot break Spark's column resolution.
    station_names = sorted({station for _, station in series})
    station_indices = {
        station: index for index, station in enumerate(station_names, start=1)
    }
    chart_buckets = (
        mask_outliers(_drop_empty_buckets(buckets))
        if masked
        else _drop_empty_buckets(buckets)
    )
    wide_df = (
        chart_buckets.withColumn(
            "slot",
            array_position(lit(station_names).cast("array<string>"), col("station")),
        )
        .groupBy("timestamp")
        .pivot("slot", list(station_indices.values()))
        .agg(*(avg(metric).alias(metric) for metric in METRIC_NAMES))
    )
    series_cols = (
        col(f"{station_indices[station]}_{metric}").alias(f"{station}_{metric}")
        for metric, station in sorted(series)
    )
    return wide_df.select(_iso_timestamp(), *series_cols).orderBy("timestamp")


def wide_layout(buckets: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the data of :func:`pivot_wide` as per-station rows and a mapping from each metric to its stations.

    Scales to any number of stations.
    """
    stations_by_metric = {}
    for metric, station in sorted(_collect_series(buckets)):
        stations_by_metric.setdefault(metric, []).append(station)
    metric_cols = (col(metric).cast("double") for metric in stations_by_metric)
    return (
        _drop_empty_buckets(buckets).select(_iso_timestamp(), "station", *metric_cols),
        stations_by_metric,
    )


def wide_columns(column_chunks: DataFrame) -> DataFrame:
    """Return one row per series of a range's wide table, with its ``cells`` in time order, including nulls.

    ``column_chunks`` is the output of :func:`vanelog.sources.wide_table.read_wide`.
    """
    # Null cells compress to almost nothing, so fix the partition count instead of coalescing by shuffle size.
    repartitioned = column_chunks.repartition(
        shuffle_partitions(column_chunks), "position"
    )
    series = repartitioned.groupBy("position", "column_name").agg(
        F.min("first").alias("first_timestamp"),
        F.max("last").alias("last_timestamp"),
        flatten(sort_array(collect_list(struct("part", "cells")))["cells"]).alias(
            "cells"
        ),
    )
    column_name = col("column_name")
    pattern = rf"(?s)\A(.*)_({'|'.join(METRIC_NAMES)})\z"
    return series.select(
        column_name,
        "position",
        regexp_extract(column_name, pattern, 1).alias("station"),
        regexp_extract(column_name, pattern, 2).alias("metric"),
        "first_timestamp",
        "last_timestamp",
        "cells",
    )


def select_metric(wide_df: DataFrame, metric_name: str) -> DataFrame:
    """Keep ``timestamp`` and the columns that end in ``_<metric_name>``. No rows are dropped."""
    return wide_df.drop(
        *(
            name
            for name in wide_df.columns
            if name != "timestamp" and not name.endswith(f"_{metric_name}")
        )
    )


def to_json_records(wide_df: DataFrame) -> DataFrame:
    """Serialize each row of a wide table as a JSON object with explicit nulls, returning (timestamp, record)."""
    return wide_df.select(
        "timestamp", to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")
    )


def collect_wide_cells(buckets: DataFrame) -> DataFrame:
    """Return one row per timestamp, with the non-null values of all stations in the map column ``cells``.

    Unlike a pivot, the schema does not depend on the stations. Each map has at most five entries per station.
    """
    entries = array(
        *(
            struct(
                series_name(col("station"), lit(name)).alias("key"),
                col(name).alias("value"),
            )
            for name in METRIC_NAMES
        )
    )
    non_null_entries = F.filter(entries, lambda entry: entry["value"].isNotNull())
    aggregated = (
        _drop_empty_buckets(buckets)
        .groupBy("timestamp")
        .agg(
            count("*").alias("stations"),
            flatten(collect_list(non_null_entries)).alias("cells"),
        )
    )
    return aggregated.select(
        _iso_timestamp(),
        "stations",
        map_from_entries(sort_array("cells")).alias("cells"),
    )


def build_series_arrays(
    buckets: DataFrame, metric: Metric, masked: bool = True
) -> DataFrame:
    """Return (station, series_name, x, y) for each station with data, on a shared time axis with nulls for gaps.

    Intended for range rollups, where the axis is bounded: the longest has 8,761 buckets.
    """
    chart_buckets = _drop_empty_buckets(buckets)
    value = col(metric.name)
    timestamps = sort_array(collect_set("timestamp"))
    axis = chart_buckets.agg(
        struct(
            timestamps.alias("times"),
            transform(timestamps, iso_seconds).alias("labels"),
        )
    ).scalar()
    point = struct(
        "timestamp", (metric.mask(value) if masked else value).alias("value")
    )
    # Map lookups in Spark are linear, so filling the gaps and sorting is faster than one lookup per bucket.
    gaps = transform(
        array_except("axis.times", "points.timestamp"),
        lambda timestamp: struct(
            timestamp.alias("timestamp"), lit(None).cast("double").alias("value")
        ),
    )
    # Gap filling can multiply the data size, so fix the partition count instead of coalescing by input size.
    return (
        chart_buckets.filter(value.isNotNull())
        .repartition(shuffle_partitions(buckets), "station")
        .groupBy("station")
        .agg(collect_list(point).alias("points"))
        .withColumn("axis", axis)
        .withColumn("points", sort_array(concat("points", gaps)))
        .select(
            "station",
            series_name(col("station"), lit(metric.name)).alias("series_name"),
            col("axis.labels").alias("x"),
            col("points.value").alias("y"),
        )
    )


def build_metric_records(buckets: DataFrame, metric: Metric) -> DataFrame:
    """Build one JSON ``record`` per timestamp containing every series of a metric.

    Use this when there are too many stations to pivot. ``series`` is the number of series in a record, and
    ``filled`` is the number with a non-null value.
    """
    cells = build_series_arrays(buckets, metric, masked=False).select(
        inline(arrays_zip("x", "y")).alias("timestamp", "value"),
        "station",
        "series_name",
    )
    # Union with the time axis to preserve the timestamps even when no station has this metric.
    axis = (
        _drop_empty_buckets(buckets)
        .select("timestamp")
        .distinct()
        .select(_iso_timestamp())
    )
    cell = when(col("station").isNotNull(), struct("station", "series_name", "value"))
    json_fields = substr(
        to_json(map_from_arrays("cells.series_name", "cells.value")), lit(2)
    )
    separator = when(col("series") > 0, ",").otherwise("")
    return (
        cells.unionByName(axis, allowMissingColumns=True)
        .groupBy("timestamp")
        .agg(
            count("station").alias("series"),
            count("value").alias("filled"),
            sort_array(collect_list(cell)).alias("cells"),
        )
        .withColumn(
            "record",
            format_string('{"timestamp":"%s"%s%s', "timestamp", separator, json_fields),
        )
        .drop("cells")
    )


def build_chart_points(range_buckets: DataFrame) -> DataFrame:
    """Return one row per range, metric, station and bucket with a non-null aggregate; ``value`` is null if masked."""

    def build_point_fields(metric: Metric) -> dict[str, Column]:
        # Build titles from literals so that they are constant-folded instead of evaluated per point.
        titles = array(
            *(series_title(lit(name), lit(metric.name)) for name in RANGE_NAMES)
        )
        return {
            "aggregate": col(metric.name),
            "value": metric.mask(col(metric.name)),
            "title": map_from_arrays(lit(RANGE_NAMES), titles)[col("range_name")],
        }

    return (
        range_buckets.select("range_name", "station", _iso_timestamp(), *METRIC_NAMES)
        .select("*", explode_metrics(build_point_fields))
        .filter(col("aggregate").isNotNull())
        .withColumn("series_name", series_name(col("station"), col("metric")))
        .select(
            "range_name",
            "metric",
            "station",
            "timestamp",
            "value",
            "series_name",
            "title",
        )
    )


def _drop_empty_buckets(buckets: DataFrame) -> DataFrame:
    return buckets.filter(coalesce(*METRIC_NAMES).isNotNull())


def _iso_timestamp() -> Column:
    return iso_seconds(col("timestamp")).alias("timestamp")


def _collect_series(buckets: DataFrame) -> list[tuple[str, str]]:
    """Collect the (metric, station) pairs that have data. Each becomes a column, so the driver needs the full list."""
    counts = buckets.groupBy("station").agg(
        *(count(name).alias(name) for name in METRIC_NAMES)
    )
    return [
        (name, row["station"])
        for row in counts.collect()
        for name in METRIC_NAMES
        if row[name]
    ]
