"""Deterministic hash-based sampling of training data, so reruns and task retries select the same rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from vanelog.llm.columns import literal_array


def bounded_sample(df: DataFrame, max_rows: int, key: Column) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest key hashes, or all rows if there are fewer."""
    key_hash = _uniform_hash(key)
    return (
        df.filter(key_hash < _oversampling_fraction(max_rows, df.count()))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def stratified_sample(
    df: DataFrame, max_rows: int, key: Column, stratum_col: str, sizes: list[int]
) -> DataFrame:
    """Sample up to ``max_rows`` rows per stratum. Strata are numbered from 0, and ``sizes`` holds their row counts.

    Only candidate hashes are collected to the driver, to compute each stratum's cutoff. The rows are not shuffled.
    """
    key_hash = _uniform_hash(key)

    def filter_below(cutoffs: list[float]) -> DataFrame:
        return df.filter(key_hash < literal_array(cutoffs, "double")[col(stratum_col)])

    fractions = [_oversampling_fraction(max_rows, size) for size in sizes]
    stratum_hashes = [[] for _ in sizes]
    for stratum, hash_value, count in sorted(
        filter_below(fractions).groupBy(stratum_col, key_hash).count().collect()
    ):
        stratum_hashes[stratum] += [hash_value] * min(count, max_rows + 1)
    return filter_below(
        [
            hashes[max_rows] if len(hashes) > max_rows else fraction
            for hashes, fraction in zip(stratum_hashes, fractions)
        ]
    )


def _uniform_hash(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key, lit("sample")), 11) / float(1 << 53)


def _oversampling_fraction(target_rows: int, total_rows: int) -> float:
    """Return a fraction almost certain to yield at least ``target_rows``. Prefiltering by it keeps the sort small."""
    return (target_rows + 6 * math.sqrt(target_rows) + 10) / max(total_rows, 1)
