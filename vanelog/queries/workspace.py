"""Scratch storage for running jobs against a snapshot without modifying it."""

from pyspark.sql import DataFrame, SparkSession

from vanelog.operators.merge import (
    dedup_by_duplicate_keys,
    has_key,
    find_duplicate_keys,
)
from vanelog.sources.log_tree import export_logs, scan_logs
from vanelog.sources.mirror import Mirror
from vanelog.sources.scratch import ScratchFolder
from vanelog.sources.snapshot import Snapshot
from vanelog.sources.table import TimeTable


class Workspace(ScratchFolder):
    """A new scratch directory on shared cluster storage for one mirror and one readings table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self.snapshot = Snapshot(spark, data_dir)

    def table(self) -> TimeTable:
        """Return a handle to the readings table, which does not exist initially."""
        return TimeTable(self.snapshot.spark, self.path("readings"))

    def mirror(self) -> Mirror:
        """Return a handle to the mirror, which does not exist initially."""
        return Mirror(self.snapshot.spark, self.path("landing"))

    def restore_table(self) -> TimeTable:
        """Restore the table from the snapshot, deduplicating by key and preserving rows with null keys."""
        table = self.table()
        readings = self.snapshot.readings()
        duplicate_keys = self.keep(find_duplicate_keys(readings))
        if not duplicate_keys.isEmpty():
            readings = dedup_by_duplicate_keys(readings, duplicate_keys).unionByName(
                readings.filter(~has_key())
            )
        table.create()
        table.append(readings)
        return table

    def restore_mirror(self) -> Mirror:
        """Restore the mirror from the snapshot's log lines."""
        self.mirror().adopt(self.snapshot.mirror_lines())
        return self.mirror()

    def restore_log_tree(self) -> str:
        """Restore the plain-text log files from the snapshot and return their root directory."""
        export_logs(
            self.snapshot.mirror_lines(),
            self.path("logs"),
            order=("line_no", "line_id"),
        )
        return self.path("logs")

    def log_tree_lines(self) -> DataFrame:
        """Restore the log tree and read the lines from its files."""
        return scan_logs(self.snapshot.spark, self.restore_log_tree())
