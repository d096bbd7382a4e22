"""Downsample each station's metrics into time buckets, over a trailing range or the full history.

Means weight all readings equally. Wind direction uses the arithmetic mean, so 350 and 10 degrees average to 180.
Empty buckets are omitted, and a metric with no finite values is null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, trunc, when

from vanelog.catalog import (
    LIMITED_METRICS,
    METRIC_NAMES,
    METRICS,
    RANGES,
    Metric,
    explode_metrics,
    get_range,
)
from vanelog.functions.times import day_of, days, floor_minutes, minutes
from vanelog.operators.marks import latest_timestamp
from vanelog.operators.merge import drop_null_keys
from vanelog.schema import LONG, REAL, TEXT, TIME, struct_of

BUCKET_KEY = ["station", "timestamp"]
TIER_WIDTHS = tuple(time_range.bucket_minutes for time_range in RANGES)
ROLLUP_SCHEMA = struct_of(
    station=TEXT, timestamp=TIME, n_readings=LONG, **dict.fromkeys(METRIC_NAMES, REAL)
)


def window_bounds(readings: DataFrame, range_name: str) -> DataFrame:
    """Return one row with the ``start`` and ``end`` of a range, which ends at the latest reading across all stations."""
    lookback = days(get_range(range_name).days)
    return latest_timestamp(readings).select(
        (col("latest") - lookback).alias("start"), col("latest").alias("end")
    )


def window_start(readings: DataFrame, range_name: str) -> Column:
    """Return the start of a range as a literal, or null if there are no timestamps. Triggers one small Spark job.

    A literal can be pushed down to the scan and lets plan branches over the same range reuse a shuffle.
    """
    (start,) = (
        window_bounds(readings, range_name).select(col("start").cast("string")).first()
    )
    return lit(start).cast("timestamp_ntz")


def filter_trailing_window(readings: DataFrame, range_name: str) -> DataFrame:
    """Filter readings to a range with inclusive bounds, pruning older partitions of a time-partitioned dataset."""
    return _filter_since(readings, "dt", window_start(readings, range_name))


def assign_time_buckets(readings: DataFrame, width_minutes: int) -> DataFrame:
    """Drop readings with null keys and add the bucket start as ``timestamp``."""
    return drop_null_keys(readings).withColumn(
        "timestamp", floor_minutes("dt", width_minutes)
    )


def rollup(
    readings: DataFrame, width_minutes: int, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Aggregate by station and bucket, returning ``timestamp`` (the bucket start), ``n_readings`` and the metrics."""
    return (
        assign_time_buckets(readings, width_minutes)
        .groupBy(*BUCKET_KEY)
        .agg(*_aggregates(metrics))
    )


def range_rollup(readings: DataFrame, range_name: str) -> DataFrame:
    """Aggregate a range at its configured bucket width, returning unsorted (timestamp, station, metrics) rows."""
    buckets = rollup(
        filter_trailing_window(readings, range_name),
        get_range(range_name).bucket_minutes,
    )
    return buckets.select("timestamp", "station", *METRIC_NAMES)


def order_rollup(buckets: DataFrame) -> DataFrame:
    """Sort by timestamp, then station. This requires a shuffle, so apply it last and only when needed."""
    return buckets.orderBy("timestamp", "station")


def all_range_rollups(readings: DataFrame) -> DataFrame:
    """Compute the rollups of all ranges, identified by ``range_name``, with one scan and one shuffle."""
    return (
        _explode_range_buckets(readings)
        .groupBy("range_name", *BUCKET_KEY)
        .agg(*_aggregates(METRICS))
    )


def rollup_tiers(
    readings: DataFrame, widths_minutes: Sequence[int] = TIER_WIDTHS
) -> DataFrame:
    """Aggregate the full history at several bucket widths, adding each bucket's ``width_minutes`` and ``month``."""
    bucket_exprs = {str(width): floor_minutes("dt", width) for width in widths_minutes}
    width = col("width_minutes").cast("int")
    month = trunc(day_of("timestamp"), "month")
    tiers = _explode_buckets(readings, bucket_exprs, "width_minutes").groupBy(
        "width_minutes", *BUCKET_KEY
    )
    return tiers.agg(*_aggregates(METRICS)).withColumns(
        {"width_minutes": width, "month": month}
    )


def range_from_tiers(
    tiers: DataFrame, readings: DataFrame, range_name: str
) -> DataFrame:
    """Return the same result as :func:`range_rollup` using precomputed tiers, which must be up to date.

    A range can start mid-bucket, so the leading partial bucket is recomputed from the readings.
    """
    width = get_range(range_name).bucket_minutes
    start = window_start(readings, range_name)
    full_buckets = _filter_since(
        tiers.filter(col("width_minutes") == width), "timestamp", start
    )
    leading_buckets = rollup(
        readings.filter(col("dt").between(start, start + minutes(width))), width
    )
    columns = ["timestamp", "station", *METRIC_NAMES]
    return full_buckets.select(*columns).union(
        leading_buckets.filter(col("timestamp") < start).select(*columns)
    )


def mask_outliers(
    buckets: DataFrame, metrics: Sequence[Metric] = LIMITED_METRICS
) -> DataFrame:
    """Set aggregates outside their metric's limits to null, regardless of bucket width."""
    return buckets.withColumns(
        {metric.name: metric.mask(col(metric.name)) for metric in metrics}
    )


def mask_audit(readings: DataFrame) -> DataFrame:
    """Count masked buckets and unmasked buckets that contain outliers, per range, station and metric."""

    def build_bucket_stats(metric: Metric) -> Column:
        return struct(
            count(metric.value()).alias("n"),
            count_if(metric.breaches(metric.value())).alias("bad"),
            metric.breaches(metric.aggregate()).alias("masked"),
        ).alias(metric.name)

    def build_totals(metric: Metric) -> dict[str, Column]:
        stats = col(metric.name)
        return {
            "n_values": F.sum(stats["n"]),
            "bad_values": F.sum(stats["bad"]),
            "buckets": count_if(stats["n"] > 0),
            "masked": count_if(stats["masked"]),
            "leaked": count_if(~stats["masked"] & (stats["bad"] > 0)),
        }

    buckets = (
        _explode_range_buckets(readings)
        .groupBy("range_name", *BUCKET_KEY)
        .agg(*map(build_bucket_stats, LIMITED_METRICS))
    )
    audit = buckets.groupBy("range_name", "station").agg(
        explode_metrics(build_totals, LIMITED_METRICS)
    )
    return audit.filter(col("n_values") > 0)


def _filter_since(df: DataFrame, time_column: str, start: Column) -> DataFrame:
    """Keep rows at or after ``start``, adding partition filters that Spark does not infer from the time filter."""
    start_day = start.cast("date")
    lower_bounds = {
        time_column: start,
        "day": start_day,
        "month": trunc(start_day, "month"),
    }
    for name in sorted(lower_bounds.keys() & set(df.columns)):
        df = df.filter(col(name) >= lower_bounds[name])
    return df


def _aggregates(metrics: Sequence[Metric]) -> list[Column]:
    return [
        count("*").alias("n_readings"),
        *(metric.aggregate().alias(metric.name) for metric in metrics),
    ]


def _explode_range_buckets(readings: DataFrame) -> DataFrame:
    """Explode each reading into one row per range containing it, with ``range_name`` and the bucket ``timestamp``."""
    longest, dt = RANGES[-1], col("dt")
    earliest = window_start(readings, longest.name)
    bucket_exprs = {
        time_range.name: when(
            dt >= earliest + days(longest.days - time_range.days),
            floor_minutes(dt, time_range.bucket_minutes),
        )
        for time_range in RANGES
    }
    return _explode_buckets(readings.filter(dt >= earliest), bucket_exprs, "range_name")


def _explode_buckets(
    readings: DataFrame, bucket_exprs: Mapping[str, Column], label_column: str
) -> DataFrame:
    """Explode each reading into one row per non-null bucket. The rows are partially aggregated before any shuffle."""
    df = drop_null_keys(readings)
    for name, bucket_expr in bucket_exprs.items():
        df = df.withColumn(name, bucket_expr)
    unpivoted = df.unpivot(
        ["station", *(metric.column for metric in METRICS)],
        list(bucket_exprs),
        label_column,
        "timestamp",
    )
    return unpivoted.filter(col("timestamp").isNotNull())
