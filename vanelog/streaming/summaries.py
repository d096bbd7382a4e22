"""Streaming rollups and extremes that handle late, duplicate and corrected readings.

Each micro-batch is appended to a history table of all delivered versions. The affected time buckets are then
recomputed from the deduplicated history. Because the history is append-only, a correction never rewrites a day of
readings, and a replayed batch only adds duplicates, which cannot change the deduplicated result.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import StreamingQuery

from vanelog.functions.times import day_of
from vanelog.operators.extremes import (
    DAILY_EXTREMES,
    combine_extremes,
    daily_extremes,
    merge_extremes_by_key,
)
from vanelog.operators.merge import dedup_latest, drop_null_keys
from vanelog.operators.rollup import BUCKET_KEY, rollup
from vanelog.plans.rollups import refresh_buckets, rollup_table
from vanelog.sources.files import exists
from vanelog.sources.outputs import publish, published
from vanelog.sources.table import Partition, Period, TimeTable
from vanelog.streaming.batches import (
    TRIGGER_INTERVAL,
    LOCK_WAIT_SECONDS,
    start_foreach_batch,
)


@dataclass(frozen=True)
class LiveRollup:
    """Maintains a materialized rollup of a stream's deduplicated readings. Data is stored under ``folder``."""

    spark: SparkSession
    folder: str
    period: Period = Period.DAY
    width_minutes: int = 5

    def start(
        self, readings_df: DataFrame, every: str | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start a query that updates the rollup after each micro-batch."""
        history_table = self._history()

        def compute_rollup(versions_df: DataFrame) -> DataFrame:
            return rollup(dedup_latest(versions_df), self.width_minutes)

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with history_table.lock(LOCK_WAIT_SECONDS):
                history_table.append(batch_df)
                refresh_buckets(
                    self._table(),
                    batch_df,
                    self.width_minutes,
                    history_table.read,
                    compute_rollup,
                )

        return start_foreach_batch(
            drop_null_keys(readings_df),
            process_batch,
            f"{self.folder}/checkpoint",
            every,
        )

    def rollup(self) -> DataFrame:
        """Return the current rollup."""
        return self._table().read()

    def _history(self) -> TimeTable:
        return TimeTable(self.spark, f"{self.folder}/history", self.period)

    def _table(self) -> TimeTable:
        return rollup_table(self._history(), f"{self.folder}/rollup")


@dataclass(frozen=True)
class LiveExtremes:
    """Maintains all-time extremes over the union of a stored table and a stream. Data is stored under ``folder``.

    A running minimum cannot retract a value that is later corrected. Extremes are therefore stored per station at
    daily, monthly and all-time granularity, and a micro-batch recomputes only the affected rows, each from the next
    finer level. The ``stored`` table is never modified.
    """

    stored: TimeTable
    folder: str

    def start(
        self, readings_df: DataFrame, every: str | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start a query that publishes the extremes after each micro-batch."""
        history_table = replace(self.stored, path=f"{self.folder}/history")

        def read_versions(partitions: set[Partition]) -> DataFrame:
            return self.stored.read(partitions).unionByName(
                history_table.read(partitions)
            )

        def compute_daily_extremes(versions_df: DataFrame) -> DataFrame:
            return daily_extremes(dedup_latest(versions_df))

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with history_table.lock(LOCK_WAIT_SECONDS):
                history_table.append(batch_df)
                self._roll_up(
                    batch_df,
                    refresh_buckets(
                        self._days(),
                        batch_df,
                        24 * 60,
                        read_versions,
                        compute_daily_extremes,
                    ),
                )

        if not exists(self.stored.spark, f"{self.folder}/checkpoint"):
            self._days().replace(daily_extremes(self.stored.read()))
            self._months().replace(_monthly_extremes(self._days().read()))
            publish(combine_extremes(self._months().read()), self.folder, "extremes")
        return start_foreach_batch(
            drop_null_keys(readings_df),
            process_batch,
            f"{self.folder}/checkpoint",
            every,
        )

    def extremes(self) -> DataFrame:
        """Return the most recently published extremes."""
        return published(self.stored.spark, self.folder, "extremes")

    def _roll_up(self, batch_df: DataFrame, changed_partitions: set[Partition]) -> None:
        """Recompute the affected monthly extremes from the daily table, then the all-time ones from the monthly table."""
        daily_table = self._days()
        monthly_table = self._months()
        monthly_partitions = {
            Partition(Period.MONTH.start_of(start), bucket)
            for start, bucket in changed_partitions
        }
        buckets = {bucket for _, bucket in changed_partitions}
        daily_partitions = {
            Partition(start, bucket)
            for start in daily_table.periods()
            for bucket in buckets
            if (Period.MONTH.start_of(start), bucket) in monthly_partitions
        }
        affected_keys_df = batch_df.select(
            "station", _month_of("dt").alias("timestamp")
        ).distinct()
        recomputed_df = _monthly_extremes(daily_table.read(daily_partitions)).join(
            affected_keys_df, BUCKET_KEY, "left_semi"
        )
        monthly_table.replace(
            monthly_table.read(monthly_partitions)
            .join(affected_keys_df, BUCKET_KEY, "left_anti")
            .unionByName(recomputed_df)
        )

        monthly_df = monthly_table.read(
            Partition(start, bucket)
            for start in monthly_table.periods()
            for bucket in buckets
        )
        recomputed_df = combine_extremes(
            monthly_df.join(affected_keys_df, "station", "left_semi")
        )
        publish(
            self.extremes()
            .join(affected_keys_df, "station", "left_anti")
            .unionByName(recomputed_df),
            self.folder,
            "extremes",
        )

    def _days(self) -> TimeTable:
        return replace(
            self.stored,
            path=f"{self.folder}/days",
            schema=DAILY_EXTREMES,
            time_column="timestamp",
        )

    def _months(self) -> TimeTable:
        return replace(self._days(), path=f"{self.folder}/months", period=Period.MONTH)


def _month_of(time_column: str) -> Column:
    return trunc(day_of(time_column), "month").cast("timestamp_ntz")


def _monthly_extremes(daily_df: DataFrame) -> DataFrame:
    return merge_extremes_by_key(
        daily_df.withColumn("timestamp", _month_of("timestamp")), BUCKET_KEY
    )
