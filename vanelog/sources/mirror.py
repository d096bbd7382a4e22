"""The landing zone: a mirror of the host's log files, partitioned by month, sync ID and feed."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    localtimestamp,
    lpad,
    pmod,
    regexp_extract,
    when,
)

from vanelog.schema import LINES_SCHEMA, LONG, TEXT, TIME, struct_of
from vanelog.sources import files
from vanelog.sources.lock import update_lock
from vanelog.sources.scratch import ScratchFolder

PARTITION_COLUMNS = ["month", "sync_id", "folder"]

# Maximum number of partitions per month that a single sync writes full files to.
FEED_FOLDERS = 16

SYNC_LOG_SCHEMA = struct_of(
    synced_at=TIME,
    feed=TEXT,
    file_name=TEXT,
    url=TEXT,
    action=TEXT,
    outcome=TEXT,
    size_bytes=LONG,
    sha256=TEXT,
    error=TEXT,
    sync_id=LONG,
)

# action records whether a line came from a full-file load. A null line is a tombstone for a replaced file.
_STORED_SCHEMA = struct_of(
    LINES_SCHEMA, action=TEXT, month=TEXT, sync_id=LONG, folder=TEXT
)

_FILE_KEY = ["feed", "file_path"]
_APPEND_FOLDER = "(appended)"


@dataclass(frozen=True)
class Mirror:
    """Log files stored as Parquet, one row per line, with the file name and line number.

    Every write uses the next ``sync_id`` and gets its own partitions under the month in each file's name, so
    incremental reads do not need to list older partitions. Full files are written to their feed's partition, or to
    a shared hash bucket when many feeds are loaded at once; see :func:`feed_folder`. Appended lines go to a single
    partition shared by all feeds, since each poll would otherwise create one file per station.
    """

    spark: SparkSession
    path: str

    def create(self) -> str:
        """Create the mirror if needed and return the ID that distinguishes it from other mirrors at the same path."""
        id_path = f"{self.path}/_sync/name"
        if not files.exists(self.spark, id_path):
            files.write_bytes(self.spark, id_path, uuid.uuid4().hex.encode())
        return files.read_bytes(self.spark, id_path).decode()

    def lines(self) -> DataFrame:
        """Return all mirrored lines."""
        return self.lines_with_sync().drop("sync_id")

    def lines_with_sync(self) -> DataFrame:
        """Return all mirrored lines with their ``sync_id``. Sort by (sync_id, line_no) to restore a file's order."""
        return _drop_null_lines(
            files.read_if_present(self.spark, self.path, _STORED_SCHEMA)
        ).select(*LINES_SCHEMA.names, "sync_id")

    def lines_between(self, after: int, until: int) -> DataFrame:
        """Return lines with ``after < sync_id <= until``. If ``after`` is 0, compacted lines are included too."""
        if not after:
            return (
                self.lines_with_sync().filter(col("sync_id") <= until).drop("sync_id")
            )
        return _drop_null_lines(
            self._read(self._folders_of(range(after + 1, until + 1)))
        ).select(*LINES_SCHEMA.names)

    def has_lines_between(self, after: int, until: int) -> bool:
        """Return whether :meth:`lines_between` has any files to read."""
        return bool(
            self._folders_of(range(after + 1, until + 1))
            if after
            else self._month_folders()
        )

    def landed_by(self, sync_id: int) -> DataFrame:
        """Return the non-empty lines written by one sync, as (feed, file_name, line_no, action, line)."""
        synced_lines = self._read(self._folders_of([sync_id])).filter(col("line") != "")
        return synced_lines.select(
            "feed", col("file_path").alias("file_name"), "line_no", "action", "line"
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the mirrored lines, optionally limiting the number of Parquet files per micro-batch.

        A Parquet file is deleted when a log it contains is replaced. If that happens between listing and reading,
        Spark skips it with a warning, and its remaining lines are read from the rewritten file.
        """
        self.create()
        reader = self.spark.readStream.schema(_STORED_SCHEMA).options(
            ignoreMissingFiles=True, maxFileAge=files.MAX_FILE_AGE
        )
        limited_reader = (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )
        return _drop_null_lines(limited_reader.parquet(self.path)).select(
            *LINES_SCHEMA.names
        )

    def last_sync_id(self) -> int:
        return self._sync_ids().value()

    @contextmanager
    def landing(self) -> Iterator[int]:
        """Acquire the mirror's write lock and yield a newly allocated ``sync_id``."""
        with update_lock(self.spark, self.path):
            sync_id = self.last_sync_id() + 1
            self._sync_ids().raise_to(sync_id)
            yield sync_id

    def sync_log(self, sync_id: int | None = None) -> DataFrame:
        """Return the outcome of each file requested by one sync, or by all. Failed listings have no file name."""
        path = f"{self.path}/_sync/log"
        if sync_id is None:
            return files.read_if_present(self.spark, path, SYNC_LOG_SCHEMA)
        return files.read_folders(
            self.spark,
            path,
            self._existing(path, [f"sync_id={sync_id}"]),
            SYNC_LOG_SCHEMA,
        )

    def record(self, outcomes: DataFrame, sync_id: int) -> None:
        """Append ``outcomes`` to the sync log."""
        log_entries = outcomes.withColumn("synced_at", localtimestamp()).select(
            *SYNC_LOG_SCHEMA.names[:-1]
        )
        log_entries.write.parquet(f"{self.path}/_sync/log/sync_id={sync_id}")

    def adopt(self, lines: DataFrame) -> None:
        """Import lines obtained outside of a sync."""
        with self.landing() as sync_id:
            self.land_append(lines.withColumn("action", lit("full")), sync_id)

    def land_append(self, lines: DataFrame, sync_id: int) -> None:
        """Append lines to the mirror. Empty input writes no data files."""
        self._write(_assign_partitions(lines, sync_id), "append")

    def land_full(
        self, lines: DataFrame, replaced_files: DataFrame, sync_id: int
    ) -> None:
        """Replace the mirrored contents of ``replaced_files`` with ``lines``.

        Only those files' months are scanned, and only the partitions that contain their lines are rewritten.
        """
        is_replaced = col("gone").isNotNull()
        join_keys = ["month", "folder"]
        candidate_folders = array("feed", _pooled_folder(), lit(_APPEND_FOLDER))
        candidate_partitions = replaced_files.select(
            _month().alias("month"), explode(candidate_folders).alias("folder")
        )
        with ScratchFolder(self.spark) as scratch:
            # Dynamic partition pruning only applies if the other side of the join is known to be small and has a filter.
            pruning_keys = scratch.keep(candidate_partitions.distinct()).filter(
                col("folder") > ""
            )
            month_dirs = [
                f"month={month}"
                for (month,) in pruning_keys.select("month").distinct().collect()
            ]
            stored_lines = self._read(self._existing(self.path, month_dirs)).join(
                pruning_keys, join_keys, "left_semi"
            )
            affected_partitions = (
                _drop_null_lines(stored_lines)
                .join(replaced_files, _FILE_KEY, "left_semi")
                .select(*PARTITION_COLUMNS)
                .distinct()
            )
            lines_to_rewrite = stored_lines.join(
                scratch.keep(affected_partitions).filter(col("folder") > ""),
                PARTITION_COLUMNS,
                "left_semi",
            )
            # Keep replaced lines as null tombstones: dynamic overwrite skips partitions that receive no rows.
            updated_lines = lines_to_rewrite.join(
                replaced_files.withColumn("gone", lit(True)), _FILE_KEY, "left"
            ).withColumns(
                {
                    "line": when(~is_replaced, col("line")),
                    "line_no": when(~is_replaced, col("line_no")),
                }
            )
            self._write(
                updated_lines.drop("gone").unionByName(
                    _assign_partitions(lines, sync_id).select(*_STORED_SCHEMA.names)
                ),
                "overwrite",
            )

    def _write(self, lines: DataFrame, mode: str) -> None:
        (
            repartition_for_write(lines.select(*_STORED_SCHEMA.names))
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, partitionBy=PARTITION_COLUMNS)
        )

    def _read(self, folders: list[str]) -> DataFrame:
        return files.read_folders(self.spark, self.path, folders, _STORED_SCHEMA)

    def _month_folders(self) -> list[str]:
        return [
            name
            for name in files.list_child_names(self.spark, self.path)
            if name.startswith("month=")
        ]

    def _folders_of(self, sync_ids: Iterable[int]) -> list[str]:
        month_dirs = self._month_folders()
        return self._existing(
            self.path,
            [
                f"{month_dir}/sync_id={sync_id}"
                for sync_id in sync_ids
                for month_dir in month_dirs
            ],
        )

    def _existing(self, path: str, folders: list[str]) -> list[str]:
        return [
            folder for folder in folders if files.exists(self.spark, f"{path}/{folder}")
        ]

    def _sync_ids(self) -> files.PersistentCounter:
        return files.PersistentCounter(self.spark, f"{self.path}/_sync/last")


def feed_folder(lines: DataFrame) -> Column:
    """Return the ``folder`` partition value for full files: the feed name, or a hash bucket if there are many feeds.

    With a large fleet, one partition per feed would make every read of the mirror list and open many small files.
    """
    feed_count = lines.select("feed").distinct().count()
    return col("feed") if feed_count <= FEED_FOLDERS else _pooled_folder()


def with_partition_columns(
    lines: DataFrame, sync_id: int, full_file_folder: Column
) -> DataFrame:
    """Add the partition columns to lines that have an ``action``. ``full_file_folder`` comes from :func:`feed_folder`."""
    folder = when(col("action") == "append", _APPEND_FOLDER).otherwise(full_file_folder)
    return lines.withColumns(
        {"month": _month(), "sync_id": lit(sync_id).cast(LONG), "folder": folder}
    )


def repartition_for_write(lines: DataFrame) -> DataFrame:
    """Rebalance lines by their partition columns and sort them for writing. Skewed partitions are split across tasks."""
    return lines.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(
        *PARTITION_COLUMNS, *_FILE_KEY, "line_no"
    )


def _assign_partitions(lines: DataFrame, sync_id: int) -> DataFrame:
    return with_partition_columns(
        lines, sync_id, feed_folder(lines.filter(col("action") == "full"))
    )


def _month() -> Column:
    return lpad(regexp_extract("file_path", r"(?:\A|/)([0-9]{6})[^/]*\z", 1), 6, "0")


def _pooled_folder() -> Column:
    return concat(
        lit("(pool-"), pmod(F.hash("feed"), lit(FEED_FOLDERS)).cast("string"), lit(")")
    )


def _drop_null_lines(stored_lines: DataFrame) -> DataFrame:
    return stored_lines.filter(col("line").isNotNull())
