"""Streaming monitors for delivered readings: watermark filtering, limit alerts and station online sessions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from vanelog.catalog import LIMITED_METRICS, Metric, explode_metrics
from vanelog.functions.times import floor_minutes
from vanelog.operators.health import activity_spans, sessionize_spans
from vanelog.operators.marks import apply_watermarks, high_water_marks
from vanelog.operators.merge import drop_null_keys
from vanelog.plans.rollups import refresh_buckets
from vanelog.plans.upsert import insert_missing
from vanelog.schema import (
    DELIVERIES_SCHEMA,
    INT,
    KEY,
    LONG,
    WATERMARKS_SCHEMA,
    REAL,
    TEXT,
    TIME,
    struct_of,
)
from vanelog.sources.files import read_if_present
from vanelog.sources.table import Period, TimeTable
from vanelog.streaming.batches import (
    TRIGGER_INTERVAL,
    LOCK_WAIT_SECONDS,
    BatchStateStore,
    start_foreach_batch,
)

_WATERMARKED_SCHEMA = struct_of(
    DELIVERIES_SCHEMA, mark_after=TIME, is_new=BooleanType()
)
_ALERTS_SCHEMA = struct_of(station=TEXT, dt=TIME, metric=TEXT, value=REAL, batch_no=INT)
_SEEN_KEYS_SCHEMA = struct_of(station=TEXT, dt=TIME)
_DAILY_SESSIONS_SCHEMA = struct_of(
    station=TEXT, timestamp=TIME, first_dt=TIME, last_dt=TIME, n_readings=LONG
)
_DAY_MINUTES = 24 * 60


@dataclass(frozen=True)
class WatermarkFilter:
    """Accepts only readings that are newer than their station's watermark. Data is stored under ``folder``."""

    spark: SparkSession
    folder: str

    def start(
        self,
        deliveries_df: DataFrame,
        initial_watermarks_df: DataFrame,
        every: str | None = TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Filter a stream, starting from ``initial_watermarks_df`` unless an earlier run saved watermarks.

        Watermarks advance between deliveries, not within one, even when a backlog puts several in one micro-batch.
        """
        state_store = BatchStateStore(
            self.spark, f"{self.folder}/marks", WATERMARKS_SCHEMA
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            watermarks_df = state_store.before(batch_id, initial_watermarks_df)
            writer = (
                apply_watermarks(batch_df, watermarks_df)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
            )
            writer.parquet(
                f"{self.folder}/rows/batch_id={batch_id}", partitionBy="is_new"
            )
            timestamps_df = (
                drop_null_keys(batch_df)
                .select(*KEY)
                .union(watermarks_df.select("station", "last_ts"))
            )
            state_store.save(high_water_marks(timestamps_df), batch_id)

        return start_foreach_batch(
            deliveries_df, process_batch, f"{self.folder}/checkpoint", every
        )

    def accepted(self) -> DataFrame:
        """Return the rows that passed the filter."""
        return self._marked().filter("is_new").select(*DELIVERIES_SCHEMA.names)

    def dropped(self) -> DataFrame:
        """Return the rows that were filtered out. They are stored separately for backfills."""
        return self._marked().filter(~col("is_new")).select(*DELIVERIES_SCHEMA.names)

    def tallies(self) -> DataFrame:
        """Return the accepted and dropped row counts and the resulting watermark per station and delivery."""
        by_delivery = self._marked().groupBy("station", "batch_no")
        return by_delivery.agg(
            count_if("is_new").alias("accepted"),
            count_if(~col("is_new")).alias("dropped"),
            F.max("mark_after").alias("mark_after"),
        )

    def _marked(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.folder}/rows", _WATERMARKED_SCHEMA)


@dataclass(frozen=True)
class LimitAlerts:
    """Emits one alert per reading and metric that is outside the chart limits. Data is stored under ``folder``."""

    spark: SparkSession
    folder: str
    period: Period = Period.DAY

    def start(
        self, deliveries_df: DataFrame, every: str | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start monitoring a stream. Later duplicates and corrections never repeat, update or retract an alert."""

        def build_breach_columns(metric: Metric) -> dict[str, Column]:
            return {"value": when(metric.breaches(metric.value()), metric.value())}

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            first_breach = max_by(
                struct("value", "batch_no"), struct(-col("batch_no"), "value")
            ).alias("first")
            alerts_df = (
                batch_df.groupBy(*KEY, "metric")
                .agg(first_breach)
                .select(*KEY, "metric", "first.*")
            )
            with self._table().lock(LOCK_WAIT_SECONDS):
                insert_missing(self._table(), alerts_df, [*KEY, "metric"])

        breaches_df = deliveries_df.select(
            *KEY, "batch_no", explode_metrics(build_breach_columns, LIMITED_METRICS)
        ).dropna()
        return start_foreach_batch(
            breaches_df, process_batch, f"{self.folder}/checkpoint", every
        )

    def alerts(self) -> DataFrame:
        """Return each alert with the first delivery that breached the limit and its maximum breaching value."""
        return self._table().read()

    def _table(self) -> TimeTable:
        return TimeTable(
            self.spark, f"{self.folder}/alerts", self.period, _ALERTS_SCHEMA, buckets=1
        )


@dataclass(frozen=True)
class OnlineSessions:
    """Tracks when each station was online. Data is stored under ``folder``.

    Stored sessions are split at midnight, so a micro-batch recomputes only the station-days it has readings for.
    """

    spark: SparkSession
    folder: str
    period: Period = Period.DAY
    gap_minutes: int = 60

    def start(
        self, readings_df: DataFrame, every: str | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start sessionizing a stream. New timestamps may extend or merge sessions; duplicates are counted once."""
        seen_keys_table = TimeTable(
            self.spark, f"{self.folder}/seen", self.period, _SEEN_KEYS_SCHEMA
        )

        def sessionize_by_day(keys_df: DataFrame) -> DataFrame:
            spans_df = activity_spans(keys_df.select(*KEY).distinct(), self.gap_minutes)
            daily_spans_df = spans_df.withColumn(
                "timestamp", floor_minutes("first_dt", _DAY_MINUTES)
            )
            # Use (station, day) as the session key so each day is sessionized independently.
            sessions_df = sessionize_spans(
                daily_spans_df.withColumn("station", struct("station", "timestamp")),
                self.gap_minutes,
            )
            return sessions_df.select("station.*", "first_dt", "last_dt", "n_readings")

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with seen_keys_table.lock(LOCK_WAIT_SECONDS):
                seen_keys_table.append(batch_df.distinct())
                refresh_buckets(
                    self._days(),
                    batch_df,
                    _DAY_MINUTES,
                    seen_keys_table.read,
                    sessionize_by_day,
                )

        return start_foreach_batch(
            drop_null_keys(readings_df).select(*KEY),
            process_batch,
            f"{self.folder}/checkpoint",
            every,
        )

    def spells(self) -> DataFrame:
        """Return each station's sessions, merged across midnight, including the latest one that is still open."""
        return sessionize_spans(self._days().read(), self.gap_minutes)

    def _days(self) -> TimeTable:
        return TimeTable(
            self.spark,
            f"{self.folder}/spells",
            self.period,
            _DAILY_SESSIONS_SCHEMA,
            "timestamp",
        )
