"""Upsert typed readings into a table while minimizing partition rewrites."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from vanelog.operators.merge import (
    ConflictPolicy,
    compute_deduplicated_changes,
    dedup_latest,
    dedup_by_duplicate_keys,
    has_key,
    drop_null_keys,
    overwrite_rows,
    find_duplicate_keys,
)
from vanelog.schema import KEY
from vanelog.sources.rejects import RejectStore
from vanelog.sources.scratch import ScratchFolder, materialize
from vanelog.sources.table import Partition, TimeTable


@dataclass(frozen=True)
class MergeSummary:
    """Counts of readings inserted and updated by a merge."""

    inserted: int = 0
    updated: int = 0

    def __str__(self) -> str:
        return f"{self.inserted} readings inserted, {self.updated} updated"


def merge_into(
    table: TimeTable,
    source: DataFrame,
    policy: ConflictPolicy,
    from_files: bool = False,
) -> MergeSummary:
    """Upsert ``source`` into the table. The caller must hold the table lock.

    ``source`` is read once unless ``from_files`` indicates a direct file scan, in which case rescanning is cheaper
    than a full sort or staging another copy.
    """
    with ScratchFolder(table.spark) as scratch:
        deduplicated = (
            dedup_by_duplicate_keys(source, scratch.keep(find_duplicate_keys(source)))
            if from_files
            else dedup_latest(source)
        )
        if not table.periods():
            write_metrics = Observation()
            table.append(deduplicated.observe(write_metrics, count("*").alias("rows")))
            return MergeSummary(
                inserted=write_metrics.get["rows"] if table.periods() else 0
            )
        if from_files:
            changes = compute_changes(
                table, deduplicated, policy, keys=drop_null_keys(source)
            )
        else:
            changes = compute_changes(table, scratch.keep(deduplicated), policy)
        return apply_changes(table, scratch.keep(changes))


def compute_changes(
    table: TimeTable,
    deduplicated: DataFrame,
    policy: ConflictPolicy,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return the inserts and updates needed to merge rows with unique keys, reading only the affected partitions.

    To evaluate ``deduplicated`` only once, pass ``keys``: another DataFrame with the same keys, duplicates allowed.
    """
    keys = deduplicated if keys is None else keys
    return compute_deduplicated_changes(
        table.read(table.partitions_of(keys)), deduplicated, policy, keys
    )


def apply_changes(table: TimeTable, changes: DataFrame) -> MergeSummary:
    """Apply the materialized output of :func:`compute_changes`, which must not depend on the files being replaced.

    Only partitions with updates are rewritten. Insert-only partitions, the usual case for new readings, have
    files appended, and all other partitions are left untouched.
    """
    partitioned = table.with_partition(changes)
    is_update = col("outcome") == "updated"
    counts = (
        partitioned.groupBy(*table.partition_columns)
        .agg(count_if(~is_update), count_if(is_update))
        .collect()
    )
    to_rewrite = [
        Partition(start, bucket) for start, bucket, _, updates in counts if updates
    ]
    if to_rewrite:
        upserts = partitioned.filter(table.is_in(to_rewrite))
        table.replace(
            overwrite_rows(
                table.read(to_rewrite), upserts, replacing=changes.filter(is_update)
            )
        )
    if len(to_rewrite) < len(counts):
        table.append(partitioned.filter(~table.is_in(to_rewrite)))
    return MergeSummary(
        sum(inserts for *_, inserts, _ in counts),
        sum(updates for *_, updates in counts),
    )


def insert_missing(
    table: TimeTable, rows: DataFrame, keys: Sequence[str] = KEY
) -> None:
    """Append the rows whose keys are not already in the table. Keys must be unique within ``rows``."""
    existing_keys = table.read(table.partitions_of(rows)).select(*keys)
    table.append(rows.join(existing_keys, list(keys), "left_anti"))


def apply_deliveries(
    table: TimeTable, batches: DataFrame, policy: ConflictPolicy
) -> DataFrame:
    """Merge numbered batches into the table, and return the changed rows with their ``outcome``.

    This is equivalent to applying the batches in order, but writes the table only once: under ``SOURCE_WINS``,
    only the last batch for each key matters. Rows with a null key column are written to the reject store.
    """
    order_by = (
        ("batch_no", "millis")
        if ConflictPolicy(policy) is ConflictPolicy.SOURCE_WINS
        else ("millis",)
    )
    first_batch, last_batch = batches.agg(F.min("batch_no"), F.max("batch_no")).first()
    table.create()
    with table.lock(), ScratchFolder(table.spark) as scratch:
        RejectStore.of_rows(table).write(
            _missing_key_rejects(batches), f"deliveries-{first_batch}-{last_batch}"
        )
        changes = materialize(
            compute_changes(
                table, scratch.keep(dedup_latest(batches, order_by)), policy
            )
        )
        apply_changes(table, changes)
    return changes


def import_readings(
    table: TimeTable, readings: DataFrame, load: str = "import"
) -> MergeSummary:
    """Import external readings, deduplicated by key but otherwise unchanged. Newer stored rows are not overwritten.

    Rows with a null key column are written to the reject store under the name ``load``.
    """
    table.create()
    with table.lock():
        RejectStore.of_rows(table).write(
            _missing_key_rejects(
                readings.withColumn("batch_no", lit(None).cast("int"))
            ),
            load,
        )
        return merge_into(table, readings, ConflictPolicy.NEWEST_WINS, from_files=True)


def _missing_key_rejects(rows: DataFrame) -> DataFrame:
    return rows.filter(~has_key()).withColumn(
        "reason", expr("if(station IS NULL, 'no_station', 'no_time')")
    )
