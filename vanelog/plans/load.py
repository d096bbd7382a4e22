"""Load log lines into the readings table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from vanelog.functions.text import FEED_PREFIX
from vanelog.functions.times import OffsetPolicy
from vanelog.operators.manifest import split_lines, spread_lines
from vanelog.operators.marks import high_water_marks, find_missed_readings
from vanelog.operators.merge import ConflictPolicy, dedup_latest
from vanelog.operators.parse import (
    classify_lines,
    parse_lines,
    rejected_lines,
    filter_station_logs,
)
from vanelog.plans.upsert import MergeSummary, merge_into
from vanelog.schema import COLUMNS, LINES_SCHEMA
from vanelog.sources.files import read_if_present
from vanelog.sources.lock import update_lock
from vanelog.sources.mirror import Mirror
from vanelog.sources.rejects import RejectStore
from vanelog.sources.scratch import ScratchFolder, materialize
from vanelog.sources.table import TimeTable

# Backfilled lines are mirrored under a separate feed so that a sync does not mistake them for a copy of the source file.
BACKFILL_FEED = f"{FEED_PREFIX}backfill"


def load_logs(
    lines: DataFrame, table: TimeTable, offsets: OffsetPolicy | None = None
) -> MergeSummary:
    """Upsert complete log files into the table, creating it if it does not exist.

    Records are deduplicated by station and time and overwrite any stored row. Reloading the same lines writes no
    readings. ``offsets`` defaults to the table's offset policy; a different policy is rejected before any write.
    """
    offsets = table.create(offsets)
    with table.lock():
        return merge_lines(lines, table, ConflictPolicy.SOURCE_WINS, offsets)


def merge_lines(
    lines: DataFrame,
    table: TimeTable,
    policy: ConflictPolicy,
    offsets: OffsetPolicy,
    load: str | None = None,
) -> MergeSummary:
    """Parse lines once, record the rejects, and upsert the valid rows. The caller must hold the table lock.

    Pass a ``load`` name when loading partial files. Omit it for complete files, whose earlier rejects are replaced.
    """
    classified = classify_lines(filter_station_logs(lines), COLUMNS, offsets)
    # Only rejects need the raw text; dropping it from valid rows makes the staged copy several times smaller.
    lineage_columns = (
        "feed",
        "file_path",
        *(f"nvl2(reason, {name}, null) AS {name}" for name in ("line_no", "line")),
    )
    with ScratchFolder(table.spark) as scratch:
        parsed = scratch.keep(
            classified.selectExpr(*COLUMNS, "reason", *lineage_columns)
        )
        reject_store = RejectStore.of_lines(table)
        rejected = parsed.filter(col("reason") != "blank")
        if load is None:
            reject_store.replace_files(
                rejected, parsed.select("feed", "file_path").distinct()
            )
        else:
            reject_store.write(rejected, load)
        return merge_into(
            table, parsed.filter(col("reason").isNull()), policy, from_files=True
        )


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Append rejected lines that are not yet in the quarantine table at ``path``, and return the table.

    Lines are compared on all columns, and duplicates within ``lines`` are preserved.
    """
    spark = lines.sparkSession
    rejected = rejected_lines(lines)
    with update_lock(spark, path):
        rejected.exceptAll(read_if_present(spark, path, rejected.schema)).write.mode(
            "append"
        ).parquet(path)
    return read_if_present(spark, path, rejected.schema)


def backfill(
    logs: DataFrame,
    table: TimeTable,
    mirror: Mirror,
    offsets: OffsetPolicy | None = None,
) -> DataFrame:
    """Insert and return the readings in ``logs`` (feed, file_name, body) that earlier syncs missed.

    These are records behind their station's high-water mark that were never stored. Existing rows and high-water
    marks are unchanged. The raw lines are written to the mirror first, so rebuilding a day from it preserves them.
    """
    offsets = table.create(offsets)
    file_path = concat_ws("/", "feed", "file_name").alias("file_path")
    lines = spread_lines(
        split_lines(logs.select(lit(BACKFILL_FEED).alias("feed"), file_path, "body"))
    )
    with table.lock(), ScratchFolder(table.spark) as scratch:
        stored = table.read()
        records = parse_lines(lines, COLUMNS, offsets).filter("is_record")
        missed = scratch.keep(
            find_missed_readings(
                records, stored, scratch.keep(high_water_marks(stored))
            )
        )
        mirror.adopt(missed.select(*LINES_SCHEMA.names))
        backfilled = materialize(dedup_latest(missed))
        table.append(backfilled)
    return backfilled
