"""Records rejected during loads, stored in a hidden subdirectory of the table that table scans ignore."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vanelog.schema import DELIVERIES_SCHEMA, LINES_SCHEMA, TEXT, struct_of
from vanelog.sources.files import empty_frame, read_if_present
from vanelog.sources.outputs import is_published, publish, published
from vanelog.sources.table import TimeTable


@dataclass(frozen=True)
class RejectStore:
    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def of_lines(cls, table: TimeTable) -> Self:
        """Return the store for log lines that could not be parsed into readings, with the rejection reason."""
        return cls(
            table.spark,
            f"{table.path}/_rejects/lines",
            struct_of(LINES_SCHEMA, reason=TEXT),
        )

    @classmethod
    def of_rows(cls, table: TimeTable) -> Self:
        """Return the store for delivered or imported readings missing a station or timestamp, with the reason."""
        return cls(
            table.spark,
            f"{table.path}/_rejects/rows",
            struct_of(DELIVERIES_SCHEMA, reason=TEXT),
        )

    def write(self, rejects: DataFrame, load_id: str) -> None:
        """Write the rejects of one load. Rerunning the load overwrites them instead of creating duplicates."""
        rejects.select(*self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/load={load_id}"
        )

    def replace_files(self, rejects: DataFrame, loaded_files: DataFrame) -> None:
        """Replace the rejects of the full files in ``loaded_files`` (feed, file_path), preserving all others."""
        retained_rejects = self._of_files().join(
            loaded_files, ["feed", "file_path"], "left_anti"
        )
        publish(
            rejects.select(*self.schema.names).unionByName(retained_rejects),
            self.path,
            "_files",
        )

    def read(self) -> DataFrame:
        """Return all rejects with their ``load`` identifier, which is null for full-file loads."""
        load_rejects = read_if_present(
            self.spark, self.path, struct_of(self.schema, load=TEXT)
        )
        return load_rejects.unionByName(self._of_files().withColumn("load", lit(None)))

    def _of_files(self) -> DataFrame:
        if is_published(self.spark, self.path, "_files"):
            return published(self.spark, self.path, "_files", self.schema)
        return empty_frame(self.spark, self.schema)
