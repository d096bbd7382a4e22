"""Order-dependent operators that avoid sorting an entire group in a single task.

A window partitioned only by station or feed sends all rows for that key to one task. These operators split each
group into chunks, process the chunks in parallel, and exchange only per-chunk aggregates.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from vanelog.functions.times import minutes, truncate_time

Aggregate = Callable[[Column], Column]
Combine = Callable[[Column, Column], Column]

READINGS_PER_TASK = 200_000

_LINES_PER_BLOCK = 100_000


def line_block_id() -> Column:
    """Return a block ID that groups consecutive lines within a file."""
    return floor(col("line_no") / _LINES_PER_BLOCK)


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    chunks: Sequence[Column],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number as ``output_col``, partitioned by ``keys`` and ordered by ``chunks``, then ``order_by``.

    ``chunks`` are non-null expressions that bucket the sort order from coarsest to finest, such as the date of a
    timestamp. ``df`` is scanned more than once.
    """
    counted = _before(
        df,
        keys,
        chunks,
        order_by,
        lit(1),
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )
    return counted.select(
        *df.columns, (zeroifnull("_before") + 1).cast("int").alias(output_col)
    )


def add_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    chunks: Sequence[Column],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` of all preceding rows as ``output_col``, ordered as in :func:`add_row_number`."""
    running_max = _before(df, keys, chunks, order_by, col(value_col), F.max, greatest)
    return running_max.select(*df.columns, col("_before").alias(output_col))


def _before(
    df: DataFrame,
    keys: Sequence[str],
    chunks: Sequence[Column],
    order_by: Sequence[str],
    value: Column,
    aggregate: Aggregate,
    combine: Combine,
) -> DataFrame:
    """Aggregate the preceding rows within each chunk and combine the result with the totals of preceding chunks."""
    chunk_cols = [f"_chunk{level}" for level in range(len(chunks))]
    partition_cols = [*keys, *chunk_cols]
    chunked = df.withColumns(dict(zip(chunk_cols, chunks)))
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_prefixes = chunked.withColumn(
        "_before", aggregate(value).over(preceding_window)
    )
    if not chunk_cols:
        return local_prefixes
    chunk_totals = chunked.groupBy(*partition_cols).agg(
        aggregate(value).alias("_total")
    )
    parent_chunks = [col(name) for name in chunk_cols[:-1]]
    chunk_prefixes = _before(
        chunk_totals,
        keys,
        parent_chunks,
        chunk_cols[-1:],
        col("_total"),
        aggregate,
        combine,
    )
    joined = local_prefixes.join(
        chunk_prefixes.select(*partition_cols, col("_before").alias("_carried")),
        partition_cols,
    )
    return joined.withColumn("_before", combine(col("_before"), col("_carried"))).drop(
        "_carried"
    )


def partition_by_station_hour(
    readings: DataFrame, readings_per_task: int = READINGS_PER_TASK
) -> DataFrame:
    """Deduplicate (station, dt, ...) rows, add ``hour`` and ``n_readings``, and repartition by station and hour.

    Run detection needs far more memory than the shuffle size of these narrow rows suggests, so ``readings`` is
    counted first and the partition count is based on rows rather than bytes.
    """
    num_partitions = max(
        readings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(readings.count() / readings_per_task),
    )
    deduplicated = readings.groupBy(*readings.columns).agg(
        count("*").alias("n_readings")
    )
    return deduplicated.withColumn("hour", truncate_time("dt", "hour")).repartition(
        num_partitions, "station", "hour"
    )


def find_runs(
    df: DataFrame, keys: Sequence[str], is_boundary: Combine, min_length: int = 1
) -> DataFrame:
    """Group consecutive rows into runs, starting a new run wherever ``is_boundary(previous, current)`` is true.

    ``df`` is the output of :func:`partition_by_station_hour` with a ``state`` column. Returns the keys, first_dt,
    last_dt, first_state, last_state, n_readings and next_dt (the start of the next run).

    Runs are detected within each hour first. Only the first and last run of an hour can extend beyond it, so the
    cross-hour merge sends at most two rows per hour of a group to a single task.
    """
    timestamp = col("dt")
    state = col("state")
    run_length = col("n_readings")
    endpoints = {
        "first_dt": timestamp,
        "last_dt": timestamp,
        "first_state": state,
        "last_state": state,
    }
    single_row_runs = df.withColumns(
        {**endpoints, "opens": lit(False), "next_dt": lit(None).cast("timestamp_ntz")}
    )
    is_complete = col("opens") & col("next_dt").isNotNull()
    hourly_runs = _merge_partial_runs(
        single_row_runs, [*keys, "hour"], is_boundary
    ).filter(~is_complete | (run_length >= min_length))
    runs = _merge_partial_runs(
        hourly_runs.withColumn("lane", when(is_complete, col("hour"))),
        [*keys, "lane"],
        is_boundary,
    )
    return runs.filter(run_length >= min_length).drop("lane", "opens")


def _merge_partial_runs(
    partial_runs: DataFrame, partition_cols: Sequence[str], is_boundary: Combine
) -> DataFrame:
    """Merge adjacent partial runs. ``opens`` flags a partial run that is known to follow a run boundary."""
    window = Window.partitionBy(*partition_cols).orderBy("first_dt", "first_state")
    starts_run = coalesce(
        is_boundary(lag("last_state").over(window), col("first_state")), lit(False)
    )
    next_start = coalesce("next_dt", lead("first_dt").over(window))
    return (
        partial_runs.withColumns(
            {"opens": col("opens") | starts_run, "next_dt": next_start}
        )
        .withColumn(
            "run",
            count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            min_by("first_state", "first_dt").alias("first_state"),
            max_by("last_state", "last_dt").alias("last_state"),
            F.sum("n_readings").alias("n_readings"),
            max_by("next_dt", "last_dt").alias("next_dt"),
            bool_or("opens").alias("opens"),
        )
        .drop("run")
    )


def session_bucket_width(gap_minutes: int) -> int:
    """Return the largest bucket width in minutes that divides an hour evenly and does not exceed ``gap_minutes``."""
    if gap_minutes < 1:
        raise ValueError("a gap must be at least one minute")
    return max(
        width for width in range(1, 61) if 60 % width == 0 and width <= gap_minutes
    )


def assign_session_ids(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Add a session ID, ``chain``, to (station, first_dt, last_dt) intervals.

    A gap longer than ``gap_minutes`` starts a new session. Intervals may overlap. Pass one interval per time bucket
    rather than one per reading, so that the row count per station is bounded by the time range.
    """
    window = Window.partitionBy("station").orderBy("first_dt")
    max_preceding_end = F.max("last_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", col("first_dt") > max_preceding_end + minutes(gap_minutes)
    )
    return flagged.withColumn("chain", count_if("opens").over(window)).drop("opens")
