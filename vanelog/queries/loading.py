"""Queries that parse log lines and load them into the readings table."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vanelog.functions.times import OffsetPolicy
from vanelog.operators.log_quality import file_summary
from vanelog.operators.manifest import served_logs
from vanelog.operators.merge import drop_null_keys
from vanelog.operators.parse import parse_readings
from vanelog.plans import maintenance
from vanelog.plans.load import backfill, load_logs, quarantine
from vanelog.plans.upsert import import_readings
from vanelog.queries import sql_parts as sql
from vanelog.queries.workspace import Workspace
from vanelog.schema import READINGS_SCHEMA
from vanelog.sources.snapshot import Snapshot
from vanelog.sources.table import DefinitionConflict, ensure_table, open_table


def scan_log_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all station log directories and count the loadable and unloadable lines per file."""
    return file_summary(Workspace(spark, data_dir).log_tree_lines())


SCAN_LOG_TREE_SQL = f"""
SELECT feed, file_path, count(*) AS lines,
       count(*) FILTER ({sql.stripped("line")} = '') AS blank,
       count(*) FILTER ({sql.stripped("line")} <> '' AND doc IS NULL) AS malformed,
       count(doc) FILTER (NOT ({sql.HAS_KEY})) AS keyless,
       count(*) FILTER ({sql.HAS_KEY}) AS loadable,
       min(dt) FILTER ({sql.HAS_KEY}) AS first_dt, max(dt) FILTER ({sql.HAS_KEY}) AS last_dt
FROM {sql.parsed_lines(sql.STATION_LOGS)} GROUP BY feed, file_path
"""


def parse_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed log lines into flat, typed columns, setting invalid fields to null."""
    return parse_readings(
        Snapshot(spark, data_dir).mirror_lines().select("line_id", "line")
    )


PARSE_LOG_RECORDS_SQL = f"SELECT line_id, {sql.ALL_COLUMNS} FROM {sql.parsed_lines('mirror_lines')} WHERE doc IS NOT NULL"


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid log lines with their source location and rejection reason."""
    workspace = Workspace(spark, data_dir)
    return quarantine(workspace.snapshot.mirror_lines(), workspace.path("quarantine"))


QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, feed, file_path, line_no,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN station IS NULL THEN 'no_station'
            WHEN json_extract_string(doc, '$.dt') IS NULL THEN 'no_time' ELSE 'bad_time' END AS reason, line
FROM {sql.parsed_lines("mirror_lines")} WHERE {sql.stripped("line")} <> '' AND NOT ({sql.HAS_KEY})
"""


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log tree into a new table, deduplicated by station and timestamp, and return its rows."""
    workspace = Workspace(spark, data_dir)
    load_logs(workspace.log_tree_lines(), workspace.table())
    return workspace.table().read()


FIRST_LOAD_SQL = f"SELECT * FROM {sql.MIRROR_READINGS}"


def merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings from the log tree into the existing table and return all rows with non-null keys."""
    workspace = Workspace(spark, data_dir)
    load_logs(workspace.log_tree_lines(), workspace.restore_table())
    return drop_null_keys(workspace.table().read())


MERGE_LOAD_SQL = (
    f"SELECT * FROM {sql.upserted(sql.STORED_READINGS, sql.MIRROR_READINGS)}"
)


def load_readings_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs with UTC timestamps to align time zones and avoid key collisions when DST ends."""
    workspace = Workspace(spark, data_dir)
    load_logs(workspace.snapshot.mirror_lines(), workspace.table(), OffsetPolicy.UTC)
    return workspace.table().read()


LOAD_READINGS_UTC_SQL = (
    f"SELECT * FROM {sql.deduplicated(sql.parsed_lines(sql.STATION_LOGS, utc=True))}"
)


def adopt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the readings to a table with a stored definition, profiling its columns after each stage."""
    workspace = Workspace(spark, data_dir)
    path = workspace.path("readings")
    lines = workspace.snapshot.mirror_lines()
    profiles = []

    def record_profile() -> None:
        profile = maintenance.describe_columns(spark, path)
        profiles.append(
            workspace.keep(profile.select(lit(len(profiles) + 1).alias("stage"), "*"))
        )

    ensure_table(spark, path, offsets=OffsetPolicy.DROP)
    record_profile()
    import_readings(open_table(spark, path), workspace.snapshot.readings())
    record_profile()
    with suppress(DefinitionConflict):
        load_logs(lines, ensure_table(spark, path), OffsetPolicy.UTC)
    record_profile()
    load_logs(lines, open_table(spark, path))
    record_profile()
    return reduce(DataFrame.union, profiles)


_ADOPT_TABLE_CTES = f"""
WITH stage_1 AS (SELECT * FROM readings WHERE false), stage_2 AS MATERIALIZED {sql.STORED_READINGS}, stage_3 AS (FROM stage_2),
stage_4 AS MATERIALIZED {sql.upserted(sql.STORED_READINGS, sql.MIRROR_READINGS)}
"""

ADOPT_TABLE_SQL = _ADOPT_TABLE_CTES + " UNION ALL ".join(
    f"""
    SELECT {stage} AS stage, '{field.name}' AS column_name, {position} AS position,
           '{field.dataType.simpleString()}' AS data_type, {position <= 2} AS in_key, 'drop' AS offset_rule,
           count(*) AS stored_rows, count({field.name}) AS filled
    FROM stage_{stage}"""
    for stage in (1, 2, 3, 4)
    for position, field in enumerate(READINGS_SCHEMA, start=1)
)


def backfill_missed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return missing readings from the log host that predate their station's watermark."""
    workspace = Workspace(spark, data_dir)
    return backfill(
        served_logs(workspace.snapshot.host_files()),
        workspace.restore_table(),
        workspace.mirror(),
    )


BACKFILL_MISSED_READINGS_SQL = f"""
WITH served AS (SELECT body FROM host_files WHERE http_status = 200 AND {sql.is_dated_log("file_name")})
SELECT {sql.ALL_COLUMNS}
FROM {sql.deduplicated(sql.parsed_lines(sql.body_lines("served")))}
ANTI JOIN readings USING (station, dt) JOIN {sql.WATERMARKS} USING (station)
WHERE dt < last_ts
"""


def compact_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the mirror by removing blank lines and duplicates appended by sync retries."""
    workspace = Workspace(spark, data_dir)
    return maintenance.compact_mirror(
        workspace.snapshot.mirror_lines(), workspace.path("compacted")
    )


COMPACT_MIRROR_SQL = f"""
SELECT feed, file_path, row_number() OVER (PARTITION BY feed, file_path ORDER BY old_line_no)::INT AS line_no,
       old_line_no, copies, text AS line
FROM (SELECT feed, file_path, {sql.stripped("line")} AS text, min(line_no) AS old_line_no, count(*) AS copies
      FROM {sql.STATION_LOGS} WHERE text <> '' GROUP BY ALL)
"""
