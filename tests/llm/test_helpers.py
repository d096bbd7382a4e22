"""Tests for the batching, sampling and array helpers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import make_df, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, shingles
from vanelog.llm import batches
from vanelog.llm.columns import prefix_scan
from vanelog.llm.sampling import bounded_sample, stratified_sample
from vanelog.llm.words import shingle_sets


@given(st.lists(st.integers(0, 500), max_size=40), st.integers(1, 400))
def test_slices_cover_all_items_and_exceed_budget_by_at_most_one_item(sizes, budget):
    parts = [
        sizes[part]
        for part in batches.balanced_slices(np.array(sizes, np.int64), budget)
    ]
    assert sum(parts, []) == sizes
    assert all(part and sum(part) - max(part) <= budget for part in parts)


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashes_map_one_to_one_to_shingles(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e a b c d e",
        "A B\tc d e",
        "a b c d",
        "b c d e",
        "É b",
        "é b",
    ]
    row_indices, hashes = shingle_sets(
        pa.array(["not part of the slice", *texts])[1:], width
    )
    hash_sets = [set(hashes[row_indices == i]) for i in range(len(texts))]
    exact_sets = [shingles(text, width) for text in texts]
    assert len(row_indices) == sum(map(len, exact_sets))
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_prefix_scan_matches_cumsum_for_any_length(spark):
    arrays = [list(range(1, length + 1)) for length in (0, 1, 2, 3, 4, 5, 8, 9, 33)]
    totals = make_df([(values,) for values in arrays], "numbers array<int>").select(
        prefix_scan(col("numbers"))
    )
    assert rows(totals) == [(np.cumsum(values).tolist(),) for values in arrays]


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    first, second = (
        rows(bounded_sample(spark.range(0, 5000, 1, num_partitions), 50, col("id")))
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 50
    population = spark.range(5003).selectExpr("id", "int(id < 3) AS stratum")
    sample = stratified_sample(population, 20, col("id"), "stratum", [5000, 3])
    assert rows(sample.groupBy("stratum").count()) == [(0, 20), (1, 3)]


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(batches, "LARGEST_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        batches.share(spark, bytes(200))
