"""Queries that deduplicate incoming batches of typed readings, preview merges and apply upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelog.operators import merge
from vanelog.operators.merge import ConflictPolicy, drop_null_keys
from vanelog.operators.rollup import BUCKET_KEY
from vanelog.plans.rollups import (
    build_rollup,
    rollup_table,
    find_affected_buckets,
    update_rollup,
)
from vanelog.plans.upsert import apply_deliveries
from vanelog.queries import sql_parts as sql
from vanelog.queries.workspace import Workspace
from vanelog.schema import KEY, VALUE_COLUMNS
from vanelog.sources.snapshot import Snapshot


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest incoming row per station and timestamp, with the key's original row count in ``copies``."""
    return merge.dedup_latest(
        Snapshot(spark, data_dir).incoming_readings(), count_as="copies"
    )


DEDUP_LATEST_SQL = f"""
SELECT * FROM {sql.deduplicated("incoming_readings", extra="count(*) OVER (PARTITION BY station, dt) AS copies")}
"""


def upsert_source_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming batches in order, overwriting matched rows. Return the table with ``last_batch``."""
    workspace = Workspace(spark, data_dir)
    table = workspace.restore_table()
    incoming = workspace.snapshot.incoming_readings()
    apply_deliveries(table, incoming, ConflictPolicy.SOURCE_WINS)
    last_batches = (
        drop_null_keys(incoming)
        .groupBy(*KEY)
        .agg(F.max("batch_no").alias("last_batch"))
    )
    return merge.left_join_prefiltered(
        drop_null_keys(table.read()), workspace.keep(last_batches)
    )


UPSERT_SOURCE_WINS_SQL = f"""
WITH everything AS (SELECT * FROM incoming_readings UNION ALL BY NAME SELECT * FROM readings)
SELECT * FROM {sql.deduplicated("everything", first="batch_no", extra="batch_no AS last_batch")}
"""


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming batches, ignoring stale updates. Return the table with each row's ``outcome``."""
    workspace = Workspace(spark, data_dir)
    table = workspace.restore_table()
    changes = apply_deliveries(
        table, workspace.snapshot.incoming_readings(), ConflictPolicy.NEWEST_WINS
    )
    return merge.left_join_prefiltered(
        drop_null_keys(table.read()), changes.select(*KEY, "outcome")
    ).fillna({"outcome": "kept"})


_DIFFERS = " OR ".join(
    f"new.{name} IS DISTINCT FROM old.{name}" for name in VALUE_COLUMNS
)

UPSERT_NEWEST_WINS_SQL = f"""
SELECT new.*, CASE WHEN old.dt IS NULL THEN 'inserted' WHEN {_DIFFERS} THEN 'updated' ELSE 'kept' END AS outcome
FROM {sql.NEWEST_READINGS} new LEFT JOIN {sql.STORED_READINGS} old USING (station, dt)
"""


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of the incoming batches, reporting inserts, updates and values overwritten with null."""
    snapshot = Snapshot(spark, data_dir)
    return merge.change_log(snapshot.readings(), snapshot.incoming_readings())


def _matching_columns_sql(condition: str) -> str:
    cases = ", ".join(
        f"CASE WHEN {condition.format(name)} THEN '{name}' END"
        for name in VALUE_COLUMNS
    )
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


MERGE_CHANGE_LOG_SQL = f"""
SELECT station, dt, CASE WHEN old.dt IS NULL THEN 'insert' WHEN {_DIFFERS} THEN 'update' ELSE 'unchanged' END AS change,
       {_matching_columns_sql("old.dt IS NOT NULL AND old.{0} IS DISTINCT FROM new.{0}")} AS changed_columns,
       {_matching_columns_sql("old.{0} IS NOT NULL AND new.{0} IS NULL")} AS wiped_columns,
       old.millis AS old_millis, new.millis AS new_millis
FROM {sql.deduplicated("incoming_readings")} new LEFT JOIN {sql.STORED_READINGS} old USING (station, dt)
"""


def update_rollups_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming batches, incrementally update a stored hourly rollup and return the affected buckets."""
    workspace = Workspace(spark, data_dir)
    bucket_minutes = 60
    table = workspace.restore_table()
    rollups = rollup_table(workspace.table(), workspace.path("hourly"))
    build_rollup(table, rollups, bucket_minutes)
    changes = apply_deliveries(
        table, workspace.snapshot.incoming_readings(), ConflictPolicy.NEWEST_WINS
    )
    update_rollup(table, rollups, changes, bucket_minutes)
    return find_affected_buckets(changes, bucket_minutes).join(
        rollups.read(), BUCKET_KEY
    )


UPDATE_ROLLUPS_AFTER_MERGE_SQL = f"""
SELECT station, {sql.bucket(60)} AS timestamp, count(*) FILTER (outcome <> 'kept') AS changed,
       count(*) AS n_readings, {sql.METRIC_AGGREGATES}
FROM ({UPSERT_NEWEST_WINS_SQL}) GROUP BY 1, 2 HAVING changed > 0
"""
