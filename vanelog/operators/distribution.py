"""Medians, percentiles and sigma-clipped extremes, computed without loading a whole group into one task."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    signum,
    sinh,
    struct,
    when,
)

from vanelog.catalog import METRICS, Metric
from vanelog.operators.extremes import valid_metric_values
from vanelog.sources.scratch import materialize

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Bins are uniform in asinh(value): narrower than 0.1 for values up to 200, and under three million cover all doubles.
_BINS_PER_UNIT = 2048

_CLIP_STATE_SCHEMA = (
    "station string, settled boolean, total bigint, kept bigint, rounds bigint, "
    "min_val double, max_val double, mean_val double"
)


def metric_quantiles(readings: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Compute approximate percentiles of each metric per station and fleet-wide (as station ``''``).

    Each percentile is an observed value with a relative rank error of at most about ``1 / accuracy``.
    """

    def build_sketch(metric: Metric) -> Column:
        quantiles = percentile_approx(
            metric.value(), list(PERCENTILES.values()), accuracy
        )
        count = F.count(metric.value())
        return struct(
            lit(metric.name).alias("metric"),
            count.alias("n_values"),
            quantiles.alias("quantiles"),
        )

    sketches = (
        readings.filter(col("station").isNotNull())
        .rollup("station")
        .agg(array(*map(build_sketch, METRICS)).alias("sketches"))
        .select("station", inline("sketches"))
        .filter(col("n_values") > 0)
    )
    return sketches.select(
        when(col("station").isNull(), "fleet").otherwise("station").alias("scope"),
        coalesce("station", lit("")).alias("station"),
        "metric",
        "n_values",
        *(
            col("quantiles")[index].alias(name)
            for index, name in enumerate(PERCENTILES)
        ),
    )


def exact_median(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per key from (keys, value, count), averaging the middle two for even counts.

    The built-in median holds all distinct values of a group in memory. This uses a histogram to locate the bins
    containing the middle ranks, then ranks values only within their bin. ``counts`` is scanned twice.
    """
    count = col("count")
    rank = col("rank")
    cumulative_count = col("reached")
    bin_keys = [*keys, "bin"]
    contains_rank = (cumulative_count - count < rank) & (rank <= cumulative_count)
    binned = counts.withColumn("bin", _bin_index(col(value_col)))
    group_window = Window.partitionBy(*keys)
    median_bins = (
        binned.groupBy(*bin_keys)
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {
                "total": F.sum(count).over(group_window),
                "reached": F.sum(count).over(group_window.orderBy("bin")),
            }
        )
        .withColumn("rank", expr("explode(array((total + 1) div 2, total div 2 + 1))"))
        .filter(contains_rank)
        .select(*bin_keys, (rank - (cumulative_count - count)).alias("rank"))
    )
    ranked = binned.withColumn(
        "reached", F.sum(count).over(Window.partitionBy(*bin_keys).orderBy(value_col))
    )
    return (
        ranked.join(median_bins, bin_keys)
        .filter(contains_rank)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def sigma_clip(readings: DataFrame, metric: Metric, sigmas: float = 3.0) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` standard deviations from their station's mean.

    Returns the kept and removed counts, the number of rounds that removed values, and the min, max and mean at
    convergence. Clipping runs on a histogram of exact moments and is exact as long as every threshold falls
    between bins. If a threshold splits a bin, that station's remaining values are re-binned. One pass is enough
    for sensors with a resolution of 0.1.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at under one standard deviation could remove every value"
        )

    def clip_station(bins: pa.Table) -> pa.Table:
        return _clip_bins(bins, sigmas)

    counts = valid_metric_values(readings, metric).groupBy("station", "value").count()
    remaining = counts.withColumns(
        {"bin": _bin_index(col("value")), "total": lit(0), "rounds": lit(0)}
    )
    converged = []
    while True:
        clipped = materialize(
            _bin_moments(remaining)
            .groupBy("station")
            .applyInArrow(clip_station, _CLIP_STATE_SCHEMA)
        )
        converged.append(clipped.filter("settled"))
        unconverged = clipped.filter(~col("settled"))
        if unconverged.isEmpty():
            break
        remaining = materialize(_filter_within_bounds(remaining, unconverged))

    return reduce(DataFrame.unionByName, converged).select(
        "station",
        "kept",
        (col("total") - col("kept")).alias("removed"),
        col("rounds").cast("int"),
        "min_val",
        "max_val",
        "mean_val",
    )


def _bin_index(value: Column) -> Column:
    # Spark's asinh squares its argument and loses precision below zero, so cap the magnitude and reapply the sign.
    return floor(
        signum(value) * asinh(least(F.abs(value), lit(1e150))) * _BINS_PER_UNIT
    )


def _bin_moments(counts: DataFrame) -> DataFrame:
    """Compute each bin's count, min, max and first two moments, taken about the bin's origin to preserve precision."""
    value = col("value")
    count = col("count")
    origin = sinh(col("bin") / _BINS_PER_UNIT)
    return counts.groupBy("station", "total", "rounds", "bin").agg(
        origin.alias("origin"),
        F.sum(count).alias("count"),
        F.sum(count * (value - origin)).alias("offsets"),
        F.sum(count * (value - origin) ** 2).alias("squares"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )


def _filter_within_bounds(counts: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Return the value counts within each unconverged station's bounds, along with its clipping state."""
    low, high = col("min_val"), col("max_val")
    # Include the bin in the join key to avoid skew from stations with many distinct values.
    bounds = unconverged.withColumn(
        "bin", explode(sequence(_bin_index(low), _bin_index(high)))
    )
    joined = counts.drop("total", "rounds").join(
        bounds.hint("merge"), ["station", "bin"]
    )
    return joined.filter(col("value").between(low, high)).select(*counts.columns)


def _clip_bins(bins: pa.Table, sigmas: float) -> pa.Table:
    """Sigma-clip one station's histogram until it converges or a threshold splits a bin."""
    columns = ("count", "origin", "offsets", "squares", "low", "high")
    moments = np.array([bins[name].to_numpy() for name in columns], dtype=float)
    state = bins.select(["station", "total", "rounds"]).slice(0, 1).to_pylist()[0]
    state["total"] = state["total"] or int(moments[0].sum())
    while True:
        count, origin, offsets, squares, low, high = moments
        mean = (count * origin + offsets).sum() / count.sum()
        variance = (
            squares + 2 * (origin - mean) * offsets + count * (origin - mean) ** 2
        ).sum() / count.sum()
        # The tolerance prevents rounding error from removing a value exactly at the threshold.
        max_deviation = sigmas * np.sqrt(max(variance, 0.0)) * (1 + 1e-11)
        has_outliers = (low < mean - max_deviation) | (high > mean + max_deviation)
        overlaps_bounds = (high >= mean - max_deviation) & (low <= mean + max_deviation)
        state.update(
            kept=int(count.sum()), mean_val=float(np.clip(mean, low.min(), high.max()))
        )
        if low.min() == high.max() or not has_outliers.any():
            return pa.Table.from_pylist(
                [
                    {
                        **state,
                        "settled": True,
                        "min_val": low.min(),
                        "max_val": high.max(),
                    }
                ]
            )
        state["rounds"] += 1
        if (has_outliers & overlaps_bounds).any():
            bounds = {
                "min_val": max(low.min(), mean - max_deviation),
                "max_val": min(high.max(), mean + max_deviation),
            }
            return pa.Table.from_pylist([{**state, "settled": False, **bounds}])
        moments = moments[:, overlaps_bounds]
