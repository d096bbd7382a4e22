"""Tests that check nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pytest

from tests.builders import make_df, rows
from tests.llm.corpus import with_conflicting_columns
from vanelog.llm import neighbours
from vanelog.llm.neighbours import (
    build_index,
    nearest_neighbours,
    estimate_probes_for_recall,
    search_index,
)

pytestmark = pytest.mark.usefixtures("spark")

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(points, query_id, k=10):
    distances = np.sqrt(np.square(points.astype(float) - points[query_id]).sum(1))
    nearest_ids = [
        vec_id for vec_id in np.argsort(distances, kind="stable") if vec_id != query_id
    ][:k]
    return [
        (query_id, rank, vec_id, distances[vec_id])
        for rank, vec_id in enumerate(nearest_ids, start=1)
    ]


def test_full_scan_is_exact_and_tuned_search_meets_target_recall(monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 56))[rng.integers(12, size=3000)]
    points = (centres + rng.normal(size=(3000, 56))).astype("f4")
    # Make a third of the vectors identical, so they span multiple shards and tie on distance.
    points[::3] = points[0]
    vectors = make_df(enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    expected = [
        neighbour
        for query_id in range(0, 3000, 20)
        for neighbour in brute_force_knn(points, query_id)
    ]
    assert index.lists.filter("shards > 1").count() == 1

    assert (
        rows(search_index(index, queries, 10, index.list_count, significance=0))
        == expected
    )
    monkeypatch.setattr(neighbours, "_SECTION_SHARDS", 1)
    probes = estimate_probes_for_recall(index)
    actual = set(
        rows(search_index(index, queries, 10, probes), "query_id", "vec_id", "score")
    )
    assert probes < index.list_count / 2
    assert len(
        actual & {(query_id, vec_id, score) for query_id, _, vec_id, score in expected}
    ) >= 0.95 * len(expected)


def test_meets_target_recall_when_index_is_trained_on_small_sample(monkeypatch):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(500, 64)).repeat(12, 0) + 0.3 * rng.normal(size=(6000, 64))
    ).astype("f4")
    vectors = make_df(enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors, sample_rows=240)
    queries = vectors.filter("vec_id % 13 = 0")
    expected = {
        (query_id, neighbour[2])
        for query_id in range(0, 6000, 13)
        for neighbour in brute_force_knn(points, query_id)
    }
    monkeypatch.setattr(neighbours, "build_index", lambda _: index)

    results = [
        nearest_neighbours(vectors, queries),
        search_index(index, queries, 10, estimate_probes_for_recall(index)),
    ]
    recalls = [
        len(expected & set(rows(result, "query_id", "vec_id"))) / len(expected)
        for result in results
    ]
    assert min(recalls) >= 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k():
    valid = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [4, 4]),
        (2, [1, 5]),
        (3, [2]),
        (4, [1.5 * 2.0**127] * 2),
    ]
    invalid = [None, [], [0, -0.0], [1, None], [1, math.nan], [math.inf, 1]]
    vectors = make_df(
        [*valid, (None, [1, 1]), *enumerate(invalid, start=10)], VECTORS_SCHEMA
    )
    vectors = with_conflicting_columns(vectors, "vector", "list", "score")
    assert rows(
        nearest_neighbours(vectors, vectors.filter("vec_id = 0 OR vec_id >= 10"))
    ) == [
        (0, 1, 3, 1),
        (0, 2, 1, 5),
        (0, 3, 2, 5),
        (0, 4, 4, math.sqrt(4.5 * 2.0**254)),
    ]


def test_empty_input_returns_no_neighbours():
    assert nearest_neighbours(
        make_df([], VECTORS_SCHEMA), make_df([(1, [1.0])], VECTORS_SCHEMA)
    ).isEmpty()
