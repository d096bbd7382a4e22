"""Station health queries."""

from pyspark.sql import DataFrame, SparkSession

from vanelog.operators import health
from vanelog.queries import sql_parts as sql
from vanelog.sources.snapshot import Snapshot


def _runs_sql(relation: str, partition_by: str, start_condition: str) -> str:
    return f"""(
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {partition_by} ORDER BY dt) AS run
        FROM (SELECT *, {start_condition} AS starts FROM {relation} WINDOW w AS (PARTITION BY {partition_by} ORDER BY dt)))"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages, defined as gaps of more than an hour in a station's stored readings."""
    return health.reporting_gaps(Snapshot(spark, data_dir).readings())


REPORTING_GAPS_SQL = f"""
SELECT station, gap_start, gap_end, {sql.seconds_between("gap_start", "gap_end")} AS gap_seconds, ongoing
FROM (SELECT station, dt AS gap_start, coalesce(lead(dt) OVER w, {sql.LATEST_DT}) AS gap_end,
             lead(dt) OVER w IS NULL AS ongoing
      FROM {sql.KEYED_READINGS} WINDOW w AS (PARTITION BY station ORDER BY dt))
WHERE gap_seconds > 3600
"""


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of hours with at least one reading, per station and chart range."""
    return health.availability(Snapshot(spark, data_dir).readings())


STATION_AVAILABILITY_SQL = " UNION ALL ".join(f"""
    SELECT station, '{range_name}' AS range_name, count(DISTINCT ago) FILTER (ago < {days * 24}) AS hours_online,
           hours_online / {days * 24} AS share
    FROM (SELECT station, floor({sql.seconds_between("dt", sql.LATEST_DT)} / 3600) AS ago FROM {sql.KEYED_READINGS})
    GROUP BY station""" for range_name, (days, _) in sql.RANGE_SIZES.items())


def boot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings, starting a new session at each device restart."""
    return health.boot_sessions(Snapshot(spark, data_dir).readings())


BOOT_SESSIONS_SQL = f"""
WITH uptimes AS (SELECT station, dt, uptime_seconds FROM {sql.KEYED_READINGS} WHERE uptime_seconds IS NOT NULL)
SELECT station, (run + 1)::INT AS session_no, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_readings,
       max(uptime_seconds) AS max_uptime_seconds, min(dt) - to_seconds(arg_min(uptime_seconds, dt)) AS booted_at
FROM {_runs_sql("uptimes", "station", "uptime_seconds < lag(uptime_seconds) OVER w")} GROUP BY station, run
"""


def receipt_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily ingestion delay per station to detect late uploads and drifting or unset clocks."""
    return health.ingestion_delays(Snapshot(spark, data_dir).readings())


RECEIPT_DELAY_DAILY_SQL = f"""
SELECT station, server_svr_dt::DATE AS day, count(*) AS n_readings, min(delay) AS min_delay,
       median(delay) AS median_delay, max(delay) AS max_delay,
       count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 120) AS late
FROM (SELECT *, {sql.seconds_between("dt", "server_svr_dt")} AS delay FROM {sql.KEYED_READINGS}) WHERE delay IS NOT NULL GROUP BY 1, 2
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least ten consecutive identical values from a temperature or pressure sensor."""
    return health.stuck_sensor_runs(Snapshot(spark, data_dir).readings())


STUCK_SENSOR_RUNS_SQL = f"""
WITH points AS (
    SELECT * FROM (UNPIVOT (SELECT station, dt, temps_avg_f, tempb_avg_f, pres_avg_pa::DOUBLE AS pres_avg_pa
                            FROM {sql.KEYED_READINGS})
                   ON temps_avg_f, tempb_avg_f, pres_avg_pa INTO NAME sensor VALUE value)
    WHERE isfinite(value))
SELECT station, sensor, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_readings, value
FROM {_runs_sql("points", "station, sensor", "value <> lag(value) OVER w")}
GROUP BY station, sensor, run, value HAVING n_readings >= 10
"""


def network_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's network connection history with validity intervals (SCD Type 2)."""
    return health.network_history(Snapshot(spark, data_dir).readings())


NETWORK_HISTORY_SQL = f"""
WITH connections AS (
    SELECT *, [node_ip, wifi_ssid, server_rmt_ip] AS link FROM {sql.KEYED_READINGS}
    WHERE node_ip IS NOT NULL AND wifi_ssid IS NOT NULL AND server_rmt_ip IS NOT NULL)
SELECT station, min(dt) AS valid_from, lead(min(dt)) OVER (PARTITION BY station ORDER BY run) AS valid_to,
       node_ip, wifi_ssid, server_rmt_ip, count(*) AS n_readings
FROM {_runs_sql("connections", "station", "link <> lag(link) OVER w")}
GROUP BY station, run, node_ip, wifi_ssid, server_rmt_ip
"""


def shared_uplink_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stations linked by shared public IP addresses."""
    return health.uplink_groups(Snapshot(spark, data_dir).readings())


SHARED_UPLINK_GROUPS_SQL = """
WITH RECURSIVE uses AS (SELECT DISTINCT station, server_rmt_ip AS address FROM readings WHERE station IS NOT NULL),
links AS (SELECT DISTINCT a.station AS near, b.station AS far FROM uses a JOIN uses b USING (address)),
reach(station, other) AS (
    SELECT station, station FROM uses UNION SELECT station, far FROM reach JOIN links ON near = other)
SELECT reach.station, min(other) AS group_id, count(DISTINCT other) AS group_size, count(DISTINCT address) AS addresses
FROM reach JOIN uses ON uses.station = other GROUP BY reach.station
"""


def active_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rolling counts of readings and active stations for each chart range."""
    return health.active_station_counts(Snapshot(spark, data_dir).readings())


ACTIVE_STATION_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT DISTINCT day, '{range_name}' AS range_name, (sum(n) OVER w)::BIGINT AS n_readings,
           count(DISTINCT station) OVER w AS stations
    FROM (SELECT station, dt::DATE AS day, count(*) AS n FROM {sql.KEYED_READINGS} GROUP BY 1, 2)
    WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL {days - 1} DAY PRECEDING AND CURRENT ROW)"""
    for range_name, (days, _) in sql.RANGE_SIZES.items()
)
