"""Queries that replay recorded batches through the streaming jobs, stopping and resuming between batches."""

from pyspark.sql import DataFrame, SparkSession

from vanelog.operators.marks import high_water_marks
from vanelog.queries import sql_parts as sql
from vanelog.queries.workspace import Workspace
from vanelog.streaming.deliveries import replay
from vanelog.streaming.monitors import LimitAlerts, WatermarkFilter, OnlineSessions
from vanelog.streaming.summaries import LiveExtremes, LiveRollup


def stream_mark_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep readings newer than their station's watermark and count accepted and dropped rows per batch."""
    workspace = Workspace(spark, data_dir)
    job = WatermarkFilter(spark, workspace.path("filter"))
    watermarks = high_water_marks(workspace.snapshot.readings())
    replay(
        workspace.snapshot.incoming_readings(),
        lambda stream: job.start(stream, watermarks, every=None),
    )
    return job.tallies()


STREAM_MARK_FILTER_SQL = f"""
WITH marked AS (
    SELECT station, batch_no, dt,
           greatest(last_ts, max(dt) OVER (PARTITION BY station ORDER BY batch_no
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
    FROM {sql.DELIVERED_READINGS} LEFT JOIN {sql.WATERMARKS} USING (station))
SELECT station, batch_no, count(*) FILTER (mark IS NULL OR dt > mark) AS accepted,
       count(*) FILTER (dt <= mark) AS dropped, max(greatest(mark, dt)) AS mark_after
FROM marked GROUP BY station, batch_no
"""


def stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain five-minute rollups, handling late, duplicate and corrected readings. Return the final state."""
    workspace = Workspace(spark, data_dir)
    job = LiveRollup(spark, workspace.path("rollups"))
    replay(
        workspace.snapshot.incoming_readings(),
        lambda stream: job.start(stream, every=None),
    )
    return job.rollup()


STREAM_ROLLUP_SQL = (
    f"SELECT * FROM {sql.buckets(sql.deduplicated('incoming_readings'), 5)}"
)


def stream_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time min/max gauges, handling corrections that retract an extreme. Return the final state."""
    workspace = Workspace(spark, data_dir)
    job = LiveExtremes(workspace.restore_table(), workspace.path("gauges"))
    replay(
        workspace.snapshot.incoming_readings(),
        lambda stream: job.start(stream, every=None),
    )
    return job.extremes()


STREAM_EXTREMES_SQL = f"""
SELECT station, metric, min(value) AS min_val, max(value) AS max_val, count(*) AS n_values
FROM {sql.metric_values(sql.NEWEST_READINGS)} GROUP BY station, metric
"""


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per reading and metric outside the chart limits, deduplicating re-sent readings."""
    workspace = Workspace(spark, data_dir)
    job = LimitAlerts(spark, workspace.path("limits"))
    replay(
        workspace.snapshot.incoming_readings(),
        lambda stream: job.start(stream, every=None),
    )
    return job.alerts()


STREAM_LIMIT_ALERTS_SQL = f"""
SELECT station, dt, metric, value, batch_no FROM {sql.metric_values(sql.DELIVERED_READINGS)} WHERE {sql.OUT_OF_LIMITS}
QUALIFY row_number() OVER (PARTITION BY station, dt, metric ORDER BY batch_no, value DESC) = 1
"""


def stream_online_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's online sessions, merging sessions when late readings fill the gap between them."""
    workspace = Workspace(spark, data_dir)
    job = OnlineSessions(spark, workspace.path("online"))
    replay(
        workspace.snapshot.incoming_readings(),
        lambda stream: job.start(stream, every=None),
    )
    return job.spells()


STREAM_ONLINE_SPELLS_SQL = f"""
WITH times AS (
    SELECT *, dt > lag(dt) OVER (PARTITION BY station ORDER BY dt) + INTERVAL 1 HOUR AS starts
    FROM (SELECT DISTINCT station, dt FROM {sql.DELIVERED_READINGS}))
SELECT station, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_readings
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station ORDER BY dt) AS spell FROM times)
GROUP BY station, spell
"""
