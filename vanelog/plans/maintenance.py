"""Storage maintenance: compact small files and rebuild a day after a failed write."""

import math
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    floor,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from vanelog.functions.times import OffsetPolicy, date_literal, day_of
from vanelog.operators.log_quality import compact_lines
from vanelog.operators.merge import dedup_latest, has_key, has_duplicate_keys
from vanelog.operators.parse import parse_readings, filter_station_logs
from vanelog.schema import COLUMNS
from vanelog.sources.mirror import (
    PARTITION_COLUMNS,
    repartition_for_write,
    feed_folder,
    with_partition_columns,
)
from vanelog.sources.outputs import publish
from vanelog.sources.scratch import ScratchFolder
from vanelog.sources.table import Partition, TimeTable, open_table, read_definition

ROWS_PER_FILE = 2_000_000

# A partition is compacted only when its file count exceeds this multiple of its target file count.
_MAX_FILE_COUNT_RATIO = 1.5

# Rows are assigned to output files in blocks of this size, keeping adjacent rows together for better compression.
_ROWS_PER_BLOCK = 1_000


class IntegrityError(RuntimeError):
    """Raised when a post-write integrity check fails."""


def describe_partitions(table: TimeTable) -> DataFrame:
    """Return the row count, distinct station count, time range and data file count of each partition."""
    rows = table.scan().withColumn("file", col("_metadata.file_name"))
    return rows.groupBy(table.period.value).agg(
        count("*").alias("stored_rows"),
        count_distinct("station").alias("stations"),
        F.min(table.time_column).alias("first_dt"),
        F.max(table.time_column).alias("last_dt"),
        count_distinct("file").alias("files"),
    )


def describe_columns(spark: SparkSession, path: str) -> DataFrame:
    """Return the schema metadata and non-null count of each column of the table at ``path``."""
    rows = open_table(spark, path).read()
    definition = read_definition(spark, path)
    column_stats = (
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.name in definition.key).alias("in_key"),
            lit(definition.offsets.value).alias("offset_rule"),
            count("*").alias("stored_rows"),
            count(field.name).alias("filled"),
        )
        for position, field in enumerate(definition.schema, start=1)
    )
    return rows.agg(inline(array(*column_stats)))


def compact_table(
    table: TimeTable, rows_per_file: int = ROWS_PER_FILE
) -> dict[Partition, int]:
    """Compact partitions with too many small files, and return the previous file count of each.

    Rows are staged first, and the partitions are overwritten only if the staged row count and checksum match the
    original. Old files are deleted after all new files are written. A second run is a no-op.
    """
    partition_columns = table.partition_columns
    file_name = "_metadata.file_name"
    with table.lock(), ScratchFolder(table.spark) as scratch:
        stored = table.scan()
        totals = count("*").alias("files"), F.sum("count").alias("rows")
        sizes = (
            stored.groupBy(*partition_columns, file_name)
            .count()
            .groupBy(*partition_columns)
            .agg(*totals)
        )
        sizes = sizes.withColumn("needed", ceil(col("rows") / rows_per_file))
        to_compact = (
            sizes.dropna()
            .filter(col("files") > col("needed") * _MAX_FILE_COUNT_RATIO)
            .collect()
        )
        file_counts = {
            Partition(start, bucket): num_files
            for start, bucket, num_files, *_ in to_compact
        }
        if not file_counts:
            return {}
        fragmented = stored.filter(table.is_in(file_counts))
        block_hash = xxhash64(
            file_name, floor(col("_metadata.row_index") / _ROWS_PER_BLOCK)
        )
        assignments, num_tasks = _assign_compaction_tasks(
            table.spark, to_compact, rows_per_file
        )
        staged = scratch.keep(
            _into_files(
                fragmented.withColumn("block", block_hash),
                assignments,
                partition_columns,
            )
        )
        expected = _count_and_checksum(fragmented, table)
        if _count_and_checksum(staged, table) != expected:
            raise IntegrityError(
                f"compacting {table.path} would change its rows; it was left as it was"
            )
        table.writer(staged.repartitionById(num_tasks, "task")).mode(
            "overwrite"
        ).parquet(table.path)
        if _count_and_checksum(table.read(file_counts), table) != expected:
            raise IntegrityError(
                f"{table.path} does not hold the rows that were written to it"
            )
    return file_counts


def compact_mirror(lines: DataFrame, folder: str) -> DataFrame:
    """Publish a copy of the mirror without blank or duplicate lines as ``mirror`` in ``folder``, and return it.

    The copy is a valid mirror, and loading it produces the same table. The original is not modified or deleted.
    """
    logs = filter_station_logs(lines)
    compacted = with_partition_columns(
        compact_lines(logs).withColumn("action", lit("full")), 0, feed_folder(logs)
    )
    return publish(
        repartition_for_write(compacted), folder, "mirror", PARTITION_COLUMNS
    ).drop("action", *PARTITION_COLUMNS)


def rebuild_day(
    table: TimeTable, lines: DataFrame, day: date, offsets: OffsetPolicy | None = None
) -> DataFrame:
    """Rebuild one day of the table from the mirror, and return that day's rows.

    Records are selected by event time, regardless of their source file. Other days are unchanged.
    """
    start = table.period.start_of(day)
    day_filter = has_key() & (day_of("dt") == date_literal(day))
    logs = filter_station_logs(lines)
    offsets = table.create(offsets)
    if offsets is OffsetPolicy.DROP:
        # Prefilter to avoid parsing every line: the date appears verbatim unless it is Unicode-escaped.
        logs = logs.filter(
            col("line").contains(day.isoformat()) | col("line").contains("\\u00")
        )
    with table.lock(), ScratchFolder(table.spark) as scratch:
        rebuilt = scratch.keep(
            dedup_latest(parse_readings(logs, COLUMNS, offsets).filter(day_filter))
        )
        if rebuilt.isEmpty():
            raise ValueError(f"the mirror holds no reading of {day}")
        table.replace_period(
            start, table.read_periods([start]).filter(~day_filter).unionByName(rebuilt)
        )
        repaired = table.read_periods([start]).filter(day_filter)
        if has_duplicate_keys(repaired):
            raise IntegrityError(f"{day} still has repeated keys in {table.path}")
    return repaired


def _assign_compaction_tasks(
    spark: SparkSession, sizes: list[Row], rows_per_file: int
) -> tuple[DataFrame, int]:
    """Bin-pack partitions into write tasks; return the partitions with their ``first_task``, and the task count.

    Small partitions share a task up to its capacity, while each large file gets its own. Hash partitioning could
    cause skew by sending several large files to the same task.
    """
    capacity = min(
        rows_per_file,
        math.ceil(
            sum(size.rows for size in sizes) / spark.sparkContext.defaultParallelism
        ),
    )
    assignments, task_id, task_rows = [], 0, 0
    for size in sizes:
        if task_rows and task_rows + size.rows > capacity:
            task_id, task_rows = task_id + 1, 0
        assignments.append({**size.asDict(), "first_task": task_id})
        task_id = task_id + size.needed - 1
        task_rows = task_rows + size.rows
    return spark.createDataFrame(pa.Table.from_pylist(assignments)), task_id + 1


def _into_files(rows: DataFrame, assignments: DataFrame, place: list[str]) -> DataFrame:
    """Assign each ``block`` of rows to a ``task`` that writes one of its partition's output files."""
    task_id = (col("first_task") + pmod("block", "needed")).cast("int").alias("task")
    return (
        rows.join(broadcast(assignments), place)
        .select(*rows.columns, task_id)
        .drop("block")
    )


def _count_and_checksum(rows: DataFrame, table: TimeTable) -> Row:
    """Return the row count of ``rows`` and an order-independent checksum over the table's columns."""
    checksum = F.sum(xxhash64(*table.schema.names).cast("decimal(20,0)"))
    return rows.agg(count("*").alias("rows"), checksum).first()
