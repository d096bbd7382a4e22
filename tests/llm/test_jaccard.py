"""Tests that check the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    shingles,
    with_conflicting_columns,
)
from vanelog.llm import jaccard
from vanelog.llm.jaccard import drop_near_duplicates, jaccard_join
from vanelog.llm.tiles import overlap_counts

pytestmark = pytest.mark.usefixtures("spark")


def brute_force_jaccard_join(texts, threshold):
    shingle_sets = list(map(shingles, texts))
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and j != i and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(adjacency[doc_id]),
        )
        for doc_id in range(len(texts))
    ]


def replace_random_words(rng, words, num_edits):
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        random_text(rng, 1) if i in edit_positions else word
        for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def texts():
    """Build duplicates, a large near-duplicate cluster, a chain, a shared passage, and pairs around the threshold."""
    rng = random.Random(13)
    cluster_base, chain, passage, long_base = (
        random_text(rng, num_words).split() for num_words in (70, 300, 40, 3000)
    )
    numbers = [str(number) for number in range(200)]
    texts = [
        replace_random_words(rng, cluster_base, rng.randint(1, 3)) for _ in range(150)
    ]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 240, 6)]
    texts += [
        " ".join(passage) + " " + random_text(rng, rng.randint(1, 40))
        for _ in range(60)
    ]
    texts += [
        replace_random_words(rng, long_base, num_edits) for num_edits in (0, 20, 400)
    ]
    texts += [
        " ".join(numbers[:8]),
        " ".join(numbers[:7]),
        " ".join(numbers[100:131]),
        " ".join(numbers[100:124]),
    ]
    texts += EDGE_CASE_TEXTS * 2 + ["ONE", "Éa b", "éa b"] + [texts[0]] * 30
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "sharing"),
    [
        ("0.75", {}),
        ("0.75", {"block_weight": 6000, "hot_from": 5}),
        ("0.4", {"block_weight": 20_000}),
    ],
)
def test_components_and_link_counts_are_exact_regardless_of_blocking(
    texts, threshold, sharing
):
    assert rows(
        jaccard_join(documents(texts), float(threshold), **sharing)
    ) == brute_force_jaccard_join(texts, Fraction(threshold))


def test_skipping_intra_component_tiles_preserves_components(texts):
    result = jaccard_join(documents(texts), count_links=False, block_weight=3000)
    assert rows(result) == [
        row[:3] for row in brute_force_jaccard_join(texts, Fraction("0.75"))
    ]


def test_similar_texts_below_threshold_produce_no_candidate_pairs(monkeypatch):
    rng = random.Random(5)
    original_multiply = jaccard._BlockMatrixProduct._multiply
    pair_counts = []

    def count_and_multiply(product, blocked, candidate_pairs):
        pair_counts.append(candidate_pairs.count())
        return original_multiply(product, blocked, candidate_pairs)

    def make_variant(doc_id):
        edit_positions = {rng.randrange(start, start + 15) for start in (5, 28, 51, 74)}
        return " ".join(
            f"own{doc_id}" if i in edit_positions else f"word{i}" for i in range(104)
        )

    monkeypatch.setattr(jaccard._BlockMatrixProduct, "_multiply", count_and_multiply)
    texts = list(map(make_variant, range(200)))
    result = jaccard_join(documents(texts), count_links=False, block_weight=3000)
    assert rows(result) == [
        row[:3] for row in brute_force_jaccard_join(texts, Fraction("0.75"))
    ]
    assert pair_counts == [0, 0]


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    random_bits = np.random.default_rng(0).random((2, 300, 400)) < np.geomspace(
        0.002, 0.9, 400
    )
    left, right = (
        pa.chunked_array([list(map(np.flatnonzero, matrix))]) for matrix in random_bits
    )
    assert np.array_equal(
        overlap_counts(left, right), random_bits[0].astype(int) @ random_bits[1].T
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns():
    records = [
        (5, "a b"),
        (-(2**63), "A b"),
        (7, "c"),
        (7, "c"),
        (8, "d"),
        (8, "e"),
        (9, "e"),
        (10, None),
        (11, None),
    ]
    docs = with_conflicting_columns(
        make_df([*records, (None, "a b")], DOCUMENTS_SCHEMA),
        "component_id",
        "size",
        "columns",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [
        (None, "a b"),
        (-(2**63), "A b"),
        (7, "c"),
        (8, "e"),
        (10, None),
        (11, None),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold():
    assert jaccard_join(documents([])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents([]), threshold=0)
