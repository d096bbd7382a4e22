"""Incremental refresh for frequent polling. Cost scales with new data rather than with the mirror or table size.

Only the first cycle scans both in full. Later cycles use persisted state: the high-water marks and the few files that
can still grow. Two checkpoints record the last sync reflected in that state and the last sync loaded into the table.
Each checkpoint advances only after its step completes, and each step is idempotent, so a cycle can safely be
interrupted at any point.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vanelog.functions.text import file_date
from vanelog.functions.times import OffsetPolicy
from vanelog.operators.manifest import oldest_wanted
from vanelog.operators.marks import high_water_marks
from vanelog.operators.merge import ConflictPolicy
from vanelog.operators.parse import parse_readings, filter_station_logs
from vanelog.plans.load import merge_lines
from vanelog.plans.refresh import RefreshResult
from vanelog.plans.sync import sync_stations
from vanelog.plans.upsert import MergeSummary
from vanelog.schema import KEY, WATERMARKS_SCHEMA, TEXT, struct_of
from vanelog.sources.files import PersistentCounter
from vanelog.sources.host import LogHost
from vanelog.sources.lock import update_lock
from vanelog.sources.mirror import Mirror
from vanelog.sources.outputs import is_published, publish, published
from vanelog.sources.table import TimeTable

_KNOWN_FILES_SCHEMA = struct_of(feed=TEXT, file_path=TEXT, sha256=TEXT)


def run_incremental_load(
    stations: DataFrame,
    host: LogHost,
    mirror: Mirror,
    table: TimeTable,
    offsets: OffsetPolicy | None = None,
) -> RefreshResult:
    """Sync, then merge all lines that have not been loaded yet, including those from interrupted cycles.

    Only new lines are read, so a record replaces the stored row only if it takes precedence under the conflict policy.
    """
    offsets = table.create(offsets)
    with table.lock():
        sync_id = sync_incrementally(stations, host, mirror, table)
        load_checkpoint = PersistentCounter(
            table.spark, f"{_progress_folder(mirror, table)}/loaded"
        )
        last_loaded_id, merge_summary = load_checkpoint.value(), MergeSummary()
        if mirror.has_lines_between(last_loaded_id, sync_id):
            lines = mirror.lines_between(last_loaded_id, sync_id)
            merge_summary = merge_lines(
                lines,
                table,
                ConflictPolicy.NEWEST_WINS,
                offsets,
                load=f"after-sync-{last_loaded_id}",
            )
        load_checkpoint.raise_to(sync_id)
    return RefreshResult(sync_id, merge_summary)


def sync_incrementally(
    stations: DataFrame,
    host: LogHost,
    mirror: Mirror,
    table: TimeTable,
    offsets: OffsetPolicy | None = None,
) -> int:
    """Sync from the persisted high-water marks and return the sync ID. Unchanged files add no lines to the mirror.

    High-water marks are initialized from the table and then advanced from the mirrored lines, so syncs do not have
    to wait for the load.
    """
    spark = table.spark
    offsets = table.create(offsets)
    folder = _progress_folder(mirror, table)
    sync_checkpoint = PersistentCounter(spark, f"{folder}/synced")
    with update_lock(spark, folder):
        if not is_published(spark, folder, "marks"):
            publish(high_water_marks(table.read()), folder, "marks")
        checkpoint_id = sync_checkpoint.value()
        last_sync_id = mirror.last_sync_id()
        if not checkpoint_id or mirror.has_lines_between(checkpoint_id, last_sync_id):
            new_files = _files(mirror.lines_between(checkpoint_id, last_sync_id))
            publish(
                (
                    _upsert_known_files(published(spark, folder, "files"), new_files)
                    if checkpoint_id
                    else new_files
                ),
                folder,
                "files",
            )

        watermarks, known_files = published(
            spark, folder, "marks", WATERMARKS_SCHEMA
        ), published(spark, folder, "files", _KNOWN_FILES_SCHEMA)
        sync_id = sync_stations(
            stations, host, watermarks, mirror, offsets, known_files
        )
        if not checkpoint_id or mirror.has_lines_between(checkpoint_id, sync_id):
            new_keys = parse_readings(
                filter_station_logs(mirror.lines_between(checkpoint_id, sync_id)),
                KEY,
                offsets,
            ).select(*KEY)
            watermarks = publish(
                high_water_marks(new_keys.union(watermarks)), folder, "marks"
            )
            fetched = mirror.sync_log(sync_id).filter(col("outcome") == "ok")
            known_files = _upsert_known_files(
                known_files,
                fetched.select("feed", col("file_name").alias("file_path"), "sha256"),
            )
            publish(
                _prune_known_files(known_files, watermarks, offsets), folder, "files"
            )
        sync_checkpoint.raise_to(sync_id)
    return sync_id


def _progress_folder(mirror: Mirror, table: TimeTable) -> str:
    """Return the checkpoint folder, scoped by table path and mirror so that no other table or mirror shares it."""
    return f"{table.path}/_progress/{mirror.create()}"


def _files(lines: DataFrame) -> DataFrame:
    """Return the distinct source files of lines mirrored by another job. Their checksums are unknown and left null."""
    return (
        lines.select("feed", "file_path")
        .distinct()
        .withColumn("sha256", lit(None).cast("string"))
    )


def _upsert_known_files(known_files: DataFrame, updates: DataFrame) -> DataFrame:
    return known_files.join(updates, ["feed", "file_path"], "left_anti").unionByName(
        updates
    )


def _prune_known_files(
    known_files: DataFrame, watermarks: DataFrame, offsets: OffsetPolicy
) -> DataFrame:
    """Stop tracking files older than their feed's high-water mark. It never decreases, so they are not fetched again."""
    joined = known_files.join(
        watermarks.withColumnRenamed("station", "feed"), "feed", "left"
    )
    return joined.filter(
        file_date(col("file_path")) >= oldest_wanted(col("last_ts"), offsets)
    ).drop("last_ts")
