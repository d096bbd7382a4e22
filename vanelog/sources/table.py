"""Parquet tables of station rows, partitioned by calendar day or month, then by station hash bucket."""

import json
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, trunc
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DateType, StructType

from vanelog.functions.times import OffsetPolicy, day_of
from vanelog.schema import INT, READINGS_SCHEMA, struct_of
from vanelog.sources import files
from vanelog.sources.lock import update_lock

STATION_BUCKETS = 4

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EPOCH = date(1970, 1, 1)
# Parquet readers infer a dataset's schema from a file with this name, so inference also works on an empty table.
_DEFINITION_FILE = "_common_metadata"
_DEFINITION_ENTRY = b"vanelog"


class Period(StrEnum):
    """Time granularity of a partition. Monthly partitions avoid hundreds of small files when there are few stations."""

    DAY = "day"
    MONTH = "month"

    def start_of(self, day: date) -> date:
        return day if self is Period.DAY else day.replace(day=1)


class Partition(NamedTuple):
    """The unit of overwrite: one station bucket in the period that begins on ``start``."""

    start: date
    bucket: int


class TableDefinition(NamedTuple):
    """Metadata stored with a table: its schema, key, partitioning and offset policy."""

    schema: StructType
    key: tuple[str, str]
    period: Period
    buckets: int
    offsets: OffsetPolicy


class DefinitionConflict(ValueError):
    """Raised when a job expects a different schema, key, partitioning or offset policy than the table has."""


@dataclass(frozen=True)
class TimeTable:
    """A partitioned table with a ``station`` column and a time column. Defaults to the readings schema.

    A row's partition is derived from its key, so it never changes. The number of partitions is bounded by the date
    range and the bucket count, not by the data volume.
    """

    spark: SparkSession
    path: str
    period: Period = Period.DAY
    schema: StructType = READINGS_SCHEMA
    time_column: str = "dt"
    buckets: int = STATION_BUCKETS

    @property
    def partition_columns(self) -> list[str]:
        return [self.period.value, "bucket"]

    def create(self, offsets: OffsetPolicy | None = None) -> OffsetPolicy:
        """Write the table definition if it is missing, and return the offset policy that loads must use.

        A new table uses ``offsets``, defaulting to wall-clock time. An existing table keeps its rows and definition,
        and rejects a different policy, which would mix two time conventions in one key.
        """
        stored_def = read_definition(self.spark, self.path)
        policy = OffsetPolicy(
            offsets or (stored_def.offsets if stored_def else OffsetPolicy.DROP)
        )
        expected_def = TableDefinition(
            self.schema,
            ("station", self.time_column),
            self.period,
            self.buckets,
            policy,
        )
        if stored_def is None:
            self._refuse_other_layouts()
            _write_definition(self.spark, self.path, expected_def)
        for field, actual, expected in zip(
            expected_def._fields, stored_def or expected_def, expected_def
        ):
            if actual != expected:
                raise DefinitionConflict(
                    f"{self.path} was created with {field} {actual}, not {expected}"
                )
        return policy

    def lock(self, wait_seconds: float = 1.0) -> AbstractContextManager[None]:
        """Return the table's exclusive write lock. Plain Parquet has no transactions, so writes must be serialized."""
        return update_lock(self.spark, self.path, wait_seconds)

    def periods(self) -> set[date]:
        """Return the start dates of the stored periods, using a single listing of the table directory."""
        start_dates = set()
        for name in files.list_child_names(self.spark, self.path):
            period, _, value = name.partition("=")
            if value and period != self.period:
                raise DefinitionConflict(
                    f"{self.path} is partitioned by {period}, not by {self.period}"
                )
            if value and value != _NULL_PARTITION:
                start_dates.add(date.fromisoformat(value))
        return start_dates

    def with_partition(
        self, df: DataFrame, time_column: str | None = None
    ) -> DataFrame:
        """Add the partition columns to ``df``."""
        day = day_of(time_column or self.time_column)
        start = day if self.period is Period.DAY else trunc(day, "month")
        return df.withColumns(
            {
                self.period.value: start,
                "bucket": pmod(F.hash("station"), lit(self.buckets)),
            }
        )

    def partitions_of(
        self, df: DataFrame, time_column: str | None = None
    ) -> set[Partition]:
        """Return the partitions that the rows of ``df`` map to, whether or not they exist yet."""
        partitions_df = (
            self.with_partition(df, time_column)
            .select(*self.partition_columns)
            .dropna()
            .distinct()
        )
        return {Partition(*partition) for partition in partitions_df.collect()}

    def is_in(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate on the partition columns that matches any of ``partitions``."""
        encoded_keys = ", ".join(
            f"{(start - _EPOCH).days * self.buckets + bucket}L"
            for start, bucket in partitions
        )
        return expr(
            f"unix_date({self.period}) * {self.buckets}L + bucket IN ({encoded_keys})"
            if encoded_keys
            else "false"
        )

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in any other period."""
        if partitions is None:
            return self.scan().drop(*self.partition_columns)
        selected = set(partitions)
        return (
            self.scan(start for start, _ in selected)
            .where(self.is_in(selected))
            .drop(*self.partition_columns)
        )

    def read_periods(self, start_dates: Iterable[date]) -> DataFrame:
        """Read all stations for the given periods."""
        return self.scan(start_dates).drop(*self.partition_columns)

    def read_recent(self, days: int) -> DataFrame:
        """Read the periods that may contain rows within ``days`` of the latest row."""
        start_dates = self.periods()
        cutoff = date.fromordinal(
            max(1, max(start_dates, default=date.min).toordinal() - days)
        )
        return self.read_periods(
            start for start in start_dates if start >= self.period.start_of(cutoff)
        )

    def scan(self, start_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table or the given periods, including the partition columns."""
        schema = struct_of(self.schema, **{self.period.value: DateType()}, bucket=INT)
        if start_dates is None:
            return files.read_if_present(self.spark, self.path, schema)
        folders = [
            f"{self.period}={start}"
            for start in sorted(self.periods() & set(start_dates))
        ]
        return files.read_folders(self.spark, self.path, folders, schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self.writer(self._balanced(df)).mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all other files unchanged.

        Old files are deleted only after every task has succeeded, so ``df`` may read from this table.
        """
        self.writer(self._balanced(df)).mode("overwrite").parquet(self.path)

    def replace_period(self, start: date, df: DataFrame) -> None:
        """Overwrite an entire period with ``df``, truncating any bucket that has no rows in ``df``."""
        stale_partitions = self.partitions_of(
            self.read_periods([start])
        ) - self.partitions_of(df)
        self.replace(df)
        for _, bucket in stale_partitions:
            folder = f"{self.path}/{self.period}={start}/bucket={bucket}"
            files.empty_frame(self.spark, self.schema).write.mode("overwrite").parquet(
                folder
            )

    def writer(self, partitioned_df: DataFrame) -> DataFrameWriter:
        """Return a writer for a DataFrame that has the partition columns and is already repartitioned."""
        return (
            partitioned_df.selectExpr(*self.schema.names, *self.partition_columns)
            .sortWithinPartitions(*self.partition_columns, "station", self.time_column)
            .write.partitionBy(*self.partition_columns)
            .option("partitionOverwriteMode", "dynamic")
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        return self.with_partition(df).hint("rebalance", *self.partition_columns)

    def _refuse_other_layouts(self) -> None:
        folder = (
            f"{self.path}/{self.period}={min(start_dates)}"
            if (start_dates := self.periods())
            else self.path
        )
        if any(
            not name.startswith(("_", ".")) and "=" not in name
            for name in files.list_child_names(self.spark, folder)
        ):
            raise DefinitionConflict(
                f"{self.path} holds other files; import its rows into a new table instead"
            )


def ensure_table(
    spark: SparkSession,
    path: str,
    period: Period = Period.DAY,
    offsets: OffsetPolicy | None = None,
    buckets: int = STATION_BUCKETS,
) -> TimeTable:
    """Open the readings table at ``path``, creating it if needed. An existing table keeps its partitioning.

    Choose ``buckets`` so that one bucket of one period is cheap to rewrite: a few gigabytes at most.
    """
    exists = read_definition(spark, path) is not None
    table = (
        open_table(spark, path)
        if exists
        else TimeTable(spark, path, Period(period), buckets=buckets)
    )
    table.create(offsets)
    return table


def open_table(spark: SparkSession, path: str) -> TimeTable:
    """Open a table from its stored definition. Raise if it is missing, so a mistyped path is not read as empty."""
    definition = read_definition(spark, path)
    if definition is None:
        raise FileNotFoundError(f"there is no table at {path}")
    return TimeTable(
        spark,
        path,
        definition.period,
        definition.schema,
        definition.key[1],
        definition.buckets,
    )


def read_definition(spark: SparkSession, path: str) -> TableDefinition | None:
    """Read the definition of the table at ``path``, or return None if it has none."""
    if not files.exists(spark, f"{path}/{_DEFINITION_FILE}"):
        return None
    arrow_schema = pq.read_schema(
        pa.BufferReader(files.read_bytes(spark, f"{path}/{_DEFINITION_FILE}"))
    )
    metadata = json.loads(arrow_schema.metadata[_DEFINITION_ENTRY])
    schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
    return TableDefinition(
        schema,
        tuple(metadata["key"]),
        Period(metadata["period"]),
        metadata["buckets"],
        OffsetPolicy(metadata["offsets"]),
    )


def _write_definition(
    spark: SparkSession, path: str, definition: TableDefinition
) -> None:
    metadata = {
        field: value
        for field, value in definition._asdict().items()
        if field != "schema"
    }
    footer = pa.BufferOutputStream()
    pq.write_metadata(
        to_arrow_schema(definition.schema).with_metadata(
            {_DEFINITION_ENTRY: json.dumps(metadata)}
        ),
        footer,
    )
    files.write_bytes(
        spark, f"{path}/{_DEFINITION_FILE}", footer.getvalue().to_pybytes()
    )
