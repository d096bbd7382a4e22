"""Deduplicate readings by (station, dt) key and upsert them into the stored readings."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, when

from vanelog.schema import COLUMNS, KEY, VALUE_COLUMNS

# Maximum number of 64-bit words in a key bitmap, so it is always small enough to broadcast.
_BITMAP_WORDS = 1 << 20


class ConflictPolicy(StrEnum):
    """How to resolve a key conflict between an incoming reading and a stored one."""

    SOURCE_WINS = "source_wins"
    NEWEST_WINS = "newest_wins"


def has_key() -> Column:
    return expr("station IS NOT NULL AND dt IS NOT NULL")


def drop_null_keys(readings: DataFrame) -> DataFrame:
    """Drop rows with a null station or timestamp."""
    return readings.filter(has_key())


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Return the (station, dt) keys that occur more than once."""
    return (
        drop_null_keys(readings)
        .groupBy(*KEY)
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )


def has_duplicate_keys(readings: DataFrame) -> bool:
    """Return whether any key occurs more than once. Only the key columns are read and shuffled."""
    return not find_duplicate_keys(readings).isEmpty()


def split_by_keys(
    df: DataFrame, keys: DataFrame, num_words: int = _BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    Keys are hashed into a bounded bitmap, as in a Bloom filter, so the first result still needs an exact check: its
    false positive rate grows with the number of keys. Rows with the same key end up in the same result.
    """
    key_sql = ", ".join(
        f"cast({name} AS {df.schema[name].dataType.simpleString()})" for name in KEY
    )
    word_index = expr(f"pmod(shiftright(xxhash64({key_sql}), 6), {num_words})")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key_sql}) & 63))")
    bitmap = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def left_join_prefiltered(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on (station, dt), shuffling only those rows of ``left`` that may have a match."""
    candidates, unmatched = split_by_keys(left, right)
    return candidates.join(right, KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def dedup_latest(
    readings: DataFrame, order: Sequence[str] = ("millis",), count_as: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the whole row that ranks highest by ``order`` (default: the device counter).

    Ties go to the greater remaining columns in schema order, with nulls lowest, so the result is independent of
    input order. ``count_as`` names an extra column holding the number of input rows per key.
    """
    output_columns = [
        *VALUE_COLUMNS,
        *(name for name in order if name not in VALUE_COLUMNS),
    ]
    count_exprs = [f"copies AS {count_as}"] if count_as else []
    return best_versions(readings, "best", order).selectExpr(
        *KEY, *(f"best.{name}" for name in output_columns), *count_exprs
    )


def dedup_by_duplicate_keys(
    readings: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Like :func:`dedup_latest`, given :func:`find_duplicate_keys`. Scans twice, but most rows skip sort and shuffle."""
    candidates, unique_rows = split_by_keys(
        drop_null_keys(readings).select(*COLUMNS), duplicate_keys
    )
    return dedup_latest(candidates).unionByName(unique_rows)


def best_versions(
    readings: DataFrame, alias: str, order: Sequence[str] = ("millis",)
) -> DataFrame:
    """Return each key's row count as ``copies`` and its top-ranked values as a struct named ``alias``.

    The structs compare in ranking order. Their maximum supports map-side partial aggregation, so even a heavily
    duplicated key is reduced before the shuffle.
    """
    return (
        drop_null_keys(readings)
        .groupBy(*KEY)
        .agg(
            expr(f"max({_ranking_struct_sql(order)}) AS {alias}"),
            expr("count(*) AS copies"),
        )
    )


def join_with_stored(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Return each ``source`` key with its top-ranked values as ``new`` and its stored values, if any, as ``old``."""
    # When the source keys are small enough to broadcast, Spark applies this semi-join before the shuffle.
    matches = best_versions(stored, "old").join(
        source.select(*KEY).distinct(), KEY, "left_semi"
    )
    return best_versions(source, "new").join(matches, KEY, "left").drop("copies")


def compute_merge_changes(
    stored: DataFrame, source: DataFrame, policy: ConflictPolicy
) -> DataFrame:
    """Return the readings a merge must write, each with an ``outcome`` of inserted or updated."""
    return _select_changes(join_with_stored(stored, source), policy)


def compute_deduplicated_changes(
    stored: DataFrame,
    deduplicated: DataFrame,
    policy: ConflictPolicy,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`compute_merge_changes`, but skips deduplication. Both inputs must have unique keys.

    Pass ``keys`` if the keys of ``deduplicated`` are available in a DataFrame that is cheaper to read.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return drop_null_keys(df).selectExpr(
            *KEY, f"{_ranking_struct_sql(('millis',))} AS {alias}"
        )

    candidates, _ = split_by_keys(stored, deduplicated if keys is None else keys)
    return _select_changes(
        pack_values(deduplicated, "new").join(
            pack_values(candidates, "old"), KEY, "left"
        ),
        policy,
    )


def overwrite_rows(
    target: DataFrame, updates: DataFrame, replacing: DataFrame | None = None
) -> DataFrame:
    """Return ``target`` with ``updates`` added, replacing any rows with the same key. Null keys never match.

    If it is already known which rows of ``updates`` have a match, pass them as ``replacing``.
    """
    keys = (updates if replacing is None else replacing).select(*KEY)
    candidates, unmatched = split_by_keys(target, keys)
    return (
        updates.selectExpr(*target.columns)
        .unionByName(candidates.join(keys, KEY, "left_anti"))
        .unionByName(unmatched)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    policy: ConflictPolicy = ConflictPolicy.SOURCE_WINS,
) -> DataFrame:
    """Return ``target`` with ``source`` merged in. Updates replace the entire row; nothing is deleted."""
    return overwrite_rows(target, compute_merge_changes(target, source, policy))


def change_log(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Preview a source-wins merge, returning the change type and affected columns for each source key."""

    def list_columns_where(condition: str) -> Column:
        cases = ", ".join(
            f"if({condition.format(name)}, '{name}', null)" for name in VALUE_COLUMNS
        )
        return expr(f"array_compact(array({cases}))")

    old, new = col("old"), col("new")
    return join_with_stored(stored, source).select(
        *KEY,
        when(old.isNull(), "insert")
        .when(old != new, "update")
        .otherwise("unchanged")
        .alias("change"),
        list_columns_where(
            "old is not null and old.{0} is distinct from new.{0}"
        ).alias("changed_columns"),
        list_columns_where("old.{0} is not null and new.{0} is null").alias(
            "wiped_columns"
        ),
        old["millis"].alias("old_millis"),
        new["millis"].alias("new_millis"),
    )


def _ranking_struct_sql(order: Sequence[str]) -> str:
    return f"struct({', '.join(dict.fromkeys([*order, *VALUE_COLUMNS]))})"


def _select_changes(joined: DataFrame, policy: ConflictPolicy) -> DataFrame:
    new, old = col("new"), col("old")
    should_update = (
        new != old
        if ConflictPolicy(policy) is ConflictPolicy.SOURCE_WINS
        else new > old
    )
    changes = joined.filter(old.isNull() | should_update)
    values = (f"new.{name}" for name in VALUE_COLUMNS)
    return changes.selectExpr(
        *KEY, *values, "if(old IS NULL, 'inserted', 'updated') AS outcome"
    )
