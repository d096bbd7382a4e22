"""Build materialized rollups and update them incrementally for late-arriving or corrected readings."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from vanelog.operators.rollup import (
    BUCKET_KEY,
    ROLLUP_SCHEMA,
    TIER_WIDTHS,
    assign_time_buckets,
    rollup,
    rollup_tiers,
)
from vanelog.sources.outputs import publish
from vanelog.sources.table import Partition, TimeTable


def rollup_table(readings: TimeTable, path: str) -> TimeTable:
    """Return the rollup table at ``path`` for a single bucket width, with the same partitioning as ``readings``."""
    return replace(readings, path=path, schema=ROLLUP_SCHEMA, time_column="timestamp")


def build_rollup(readings: TimeTable, rollups: TimeTable, width_minutes: int) -> None:
    """Build a materialized rollup from all readings."""
    rollups.replace(rollup(readings.read(), width_minutes))


def update_rollup(
    readings: TimeTable, rollups: TimeTable, changes: DataFrame, width_minutes: int
) -> None:
    """Recompute the buckets affected by ``changes``, which must already be merged into ``readings``."""
    if (readings.period, readings.buckets) != (rollups.period, rollups.buckets):
        raise ValueError("a rollup must be partitioned like its readings")
    refresh_buckets(
        rollups,
        changes,
        width_minutes,
        readings.read,
        lambda df: rollup(df, width_minutes),
    )


def find_affected_buckets(changes: DataFrame, width_minutes: int) -> DataFrame:
    """Return (station, timestamp, changed): each affected bucket and its number of changed readings."""
    return (
        assign_time_buckets(changes, width_minutes)
        .groupBy(*BUCKET_KEY)
        .agg(count("*").alias("changed"))
    )


def refresh_buckets(
    summary: TimeTable,
    changes: DataFrame,
    width_minutes: int,
    read_fn: Callable[[set[Partition]], DataFrame],
    agg_fn: Callable[[DataFrame], DataFrame],
) -> set[Partition]:
    """Recompute the buckets of a summary table that are affected by ``changes``.

    ``read_fn`` returns the readings in the given partitions, and ``agg_fn`` aggregates them into summary rows. Each
    bucket is recomputed from scratch, so superseded values are dropped and the update is idempotent.
    Only the affected partitions are read or written, and those partitions are returned.
    """
    partitions = summary.partitions_of(changes, "dt")
    affected = find_affected_buckets(changes, width_minutes)
    recomputed = agg_fn(
        assign_time_buckets(read_fn(partitions), width_minutes).join(
            affected, BUCKET_KEY, "left_semi"
        )
    )
    summary.replace(
        summary.read(partitions)
        .join(affected, BUCKET_KEY, "left_anti")
        .unionByName(recomputed)
    )
    return partitions


def publish_tiers(
    readings: DataFrame, folder: str, widths_minutes: Sequence[int] = TIER_WIDTHS
) -> DataFrame:
    """Publish full-history rollups as ``tiers`` in ``folder``, partitioned by width and month, and return them."""
    partition_columns = ["width_minutes", "month"]
    tiers = rollup_tiers(readings, widths_minutes).hint("rebalance", *partition_columns)
    return publish(tiers, folder, "tiers", partition_columns)
