"""Data quality checks on the logs, and reconciliation between the host, mirror and table."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from vanelog.operators import log_quality, reconcile
from vanelog.operators.manifest import served_logs
from vanelog.operators.marks import high_water_marks
from vanelog.operators.parse import parse_readings, filter_station_logs
from vanelog.queries import sql_parts as sql
from vanelog.schema import FIELDS, MEASURES
from vanelog.sources.snapshot import Snapshot


def reconcile_host_and_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each log on the host with its mirrored copy to find missing or duplicated lines."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.compare_files(
        served_logs(snapshot.host_files()), snapshot.mirror_lines()
    )


RECONCILE_HOST_AND_MIRROR_SQL = f"""
WITH pieces AS (
    SELECT feed, file_name, unnest(string_split(body, chr(10))) AS piece, true AS on_host
    FROM host_files WHERE http_status = 200
    UNION ALL SELECT feed, file_path, line, false FROM mirror_lines),
texts AS (
    SELECT feed, file_name, {sql.stripped("piece")} AS text,
           bool_or(on_host) AS hosted, bool_or(NOT on_host) AS mirrored,
           count(*) FILTER (on_host AND {sql.stripped("piece")} <> '') AS h,
           count(*) FILTER (NOT on_host AND {sql.stripped("piece")} <> '') AS m
    FROM pieces WHERE {sql.is_dated_log("file_name")} GROUP BY 1, 2, 3)
SELECT feed, file_name, sum(h)::BIGINT AS host_lines, sum(m)::BIGINT AS mirrored_lines,
       sum(greatest(h - m, 0))::BIGINT AS missing, sum(greatest(m - h, 0))::BIGINT AS extra,
       CASE WHEN NOT bool_or(mirrored) THEN 'host_only' WHEN NOT bool_or(hosted) THEN 'mirror_only'
            WHEN bool_and(h = m) THEN 'equal' ELSE 'differs' END AS state
FROM texts GROUP BY feed, file_name
"""


def reconcile_mirror_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table against the mirrored logs by station and day."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.compare_tables(
        parse_readings(filter_station_logs(snapshot.mirror_lines())),
        snapshot.readings(),
    )


RECONCILE_MIRROR_AND_TABLE_SQL = f"""
WITH keys AS (
    SELECT station, dt, count(DISTINCT ({sql.ALL_COLUMNS})) AS versions, sum(side) AS sides
    FROM (SELECT *, 1 AS side FROM {sql.MIRROR_READINGS} UNION ALL SELECT *, 2 FROM {sql.STORED_READINGS})
    GROUP BY station, dt)
SELECT station, dt::DATE AS day, count(*) FILTER (sides = 3 AND versions = 1) AS same,
       count(*) FILTER (versions = 2) AS different, count(*) FILTER (sides = 1) AS mirror_only,
       count(*) FILTER (sides = 2) AS table_only
FROM keys GROUP BY 1, 2
"""


def feed_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds whose records name a different station, which misattributes readings and can force full downloads."""
    snapshot = Snapshot(spark, data_dir)
    return log_quality.name_mismatches(
        snapshot.mirror_lines(), high_water_marks(snapshot.readings())
    )


FEED_NAME_MISMATCHES_SQL = f"""
SELECT feed, station, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share,
       min(dt) AS first_dt, max(dt) AS last_dt, feed IN (SELECT station FROM {sql.KEYED_READINGS}) AS feed_has_mark
FROM {sql.parsed_lines("mirror_lines")} WHERE station IS NOT NULL GROUP BY feed, station QUALIFY feed <> station
"""


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, null, valid and invalid values for each feed and measure."""
    return log_quality.field_quality(Snapshot(spark, data_dir).mirror_lines())


FIELD_QUALITY_PROFILE_SQL = (
    f"WITH records AS MATERIALIZED {sql.parsed_lines('mirror_lines')}"
    + " UNION ALL ".join(f"""
    SELECT feed, '{name}' AS field, count(*) FILTER (json_type(doc, '$.{name}') IS NULL) AS absent,
           count(*) FILTER (json_type(doc, '$.{name}') = 'NULL') AS json_null, count({name}) AS usable,
           count(*) FILTER (json_type(doc, '$.{name}') <> 'NULL' AND {name} IS NULL) AS unusable
    FROM records WHERE doc IS NOT NULL GROUP BY feed""" for name in MEASURES)
)


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields sent by stations that are not in the table schema."""
    return log_quality.unknown_fields(Snapshot(spark, data_dir).mirror_lines())


UNKNOWN_FIELD_CENSUS_SQL = f"""
SELECT path, count(*) AS records, count(DISTINCT feed) AS feeds, min(dt) AS first_dt, max(dt) AS last_dt
FROM (SELECT feed, dt, unnest(list_distinct(list_concat(
                 json_keys(doc), ['node.' || name FOR name IN json_keys(doc, '$.node')],
                 ['server.' || name FOR name IN json_keys(doc, '$.server')]))) AS path
      FROM {sql.parsed_lines("mirror_lines")})
WHERE path NOT IN {("node", "server", *(field.path for field in FIELDS.values()))} GROUP BY path
"""


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys received with conflicting values, and report whether the device counter resolves the conflict."""
    return reconcile.conflicting_resends(Snapshot(spark, data_dir).incoming_readings())


CONFLICTING_RESENDS_SQL = f"""
SELECT station, dt, count(*) AS copies, count(DISTINCT content) AS versions, count(DISTINCT batch_no) AS deliveries,
       max(millis) AS top_millis, count(DISTINCT content) FILTER (millis IS NOT DISTINCT FROM top) > 1 AS tied,
       max(temps_avg_f) FILTER (isfinite(temps_avg_f)) - min(temps_avg_f) FILTER (isfinite(temps_avg_f))
           AS temperature_spread
FROM (SELECT *, ({sql.ALL_COLUMNS}) AS content, max(millis) OVER (PARTITION BY station, dt) AS top
      FROM {sql.DELIVERED_READINGS})
GROUP BY station, dt HAVING versions > 1
"""


def overruled_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose latest resend is discarded because an earlier record has a higher device counter."""
    return reconcile.find_discarded_resends(
        Snapshot(spark, data_dir).incoming_readings()
    )


OVERRULED_RESENDS_SQL = f"""
SELECT station, dt, max(millis) AS winning_millis,
       first(server_svr_dt ORDER BY millis DESC NULLS LAST, server_svr_dt DESC NULLS LAST) AS winner_received,
       first(millis ORDER BY server_svr_dt DESC NULLS LAST, millis DESC NULLS LAST) AS last_millis,
       max(server_svr_dt) AS last_received
FROM {sql.DELIVERED_READINGS} GROUP BY station, dt
HAVING last_received > winner_received AND last_millis < winning_millis
"""


def repeated_hour_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct readings whose keys collide when UTC offsets are dropped, e.g. when daylight saving time ends."""
    return log_quality.offset_collisions(Snapshot(spark, data_dir).mirror_lines())


REPEATED_HOUR_COLLISIONS_SQL = f"""
SELECT station, dt, list(DISTINCT east ORDER BY east) AS offsets, count(*) AS records,
       (count(DISTINCT east) - 1)::INT AS lost_instants
FROM (SELECT station, dt, {sql.offset_minutes("json_extract_string(doc, '$.dt')")} AS east
      FROM {sql.parsed_lines("mirror_lines")})
WHERE {sql.HAS_KEY} AND east IS NOT NULL GROUP BY station, dt HAVING lost_instants > 0
"""


def out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that arrived after newer ones from the same station, which a high-water mark sync can miss."""
    late = log_quality.late_lines(Snapshot(spark, data_dir).mirror_lines())
    return late.select(
        "line_id",
        "feed",
        "file_path",
        "station",
        "dt",
        "newest_before",
        "behind_seconds",
    )


OUT_OF_ORDER_LINES_SQL = f"""
SELECT line_id, feed, file_path, station, dt,
       max(dt) OVER (PARTITION BY feed, station ORDER BY file_path, line_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       {sql.seconds_between("dt", "newest_before")} AS behind_seconds
FROM {sql.parsed_lines("mirror_lines")} WHERE {sql.is_dated_log("file_path")} AND {sql.HAS_KEY}
QUALIFY dt < newest_before
"""


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate rows, and min/avg/max ordering and range violations per station."""
    return reconcile.count_rule_violations(Snapshot(spark, data_dir).readings())


def _out_of_order_sql(column_template: str) -> str:
    pairs = combinations(map(column_template.format, ("min", "avg", "max")), 2)
    return " OR ".join(
        f"({a} > {b} AND isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE))"
        for a, b in pairs
    )


_RULES = {
    "null_key": "station IS NULL OR dt IS NULL",
    "repeated_row": "copies > 1",
    "vel_order": _out_of_order_sql("vel_{}_mph"),
    "temps_order": _out_of_order_sql("temps_{}_f"),
    "tempb_order": _out_of_order_sql("tempb_{}_f"),
    "hum_order": _out_of_order_sql("hum_{}_pct"),
    "pres_order": _out_of_order_sql("pres_{}_pa"),
    "lux_order": _out_of_order_sql("lux_{}_lx"),
    "direction_range": "dir_avg_deg NOT BETWEEN 0 AND 360",
    "humidity_range": "hum_avg_pct NOT BETWEEN 0 AND 100 AND isfinite(hum_avg_pct)",
}

VALIDATE_TABLE_SQL = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY {sql.ALL_COLUMNS}) AS copies,
           count(*) OVER (PARTITION BY coalesce(station, '')) AS checked
    FROM readings)
SELECT station, rule, count(*) AS violations, checked, max(dt) AS last_dt
FROM (SELECT coalesce(station, '') AS station, dt, checked,
             unnest([{", ".join(f"CASE WHEN {predicate} THEN '{rule}' END" for rule, predicate in _RULES.items())}]) AS rule
      FROM counted)
WHERE rule IS NOT NULL GROUP BY station, rule, checked
"""
