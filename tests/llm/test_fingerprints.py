"""Tests that compare scaled sketches with exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    random_text,
    shingles,
)
from vanelog.llm.fingerprints import (
    sketch_to_hex,
    containment,
    merge,
    jaccard_similarity,
    compute_sketch,
)

pytestmark = pytest.mark.usefixtures("spark")


def estimate_similarities(pairs, scale):
    pairs_df = make_df(
        ((pair_id, *pair) for pair_id, pair in enumerate(pairs)),
        "number int, one string, other string",
    )
    left = compute_sketch(col("one"), scale)
    right = compute_sketch(col("other"), scale)
    return [
        row[1:]
        for row in rows(
            pairs_df.select(
                "number", containment(left, right), jaccard_similarity(left, right)
            )
        )
    ]


def exact_similarities(left, right):
    left, right = shingles(left), shingles(right)
    return len(left & right) / len(left), len(left & right) / len(left | right)


def test_estimates_are_accurate_for_texts_of_very_different_lengths():
    rng = random.Random(11)
    passage, unrelated, long_text = (
        random_text(rng, num_words) for num_words in (2_000, 2_000, 400_000)
    )
    pairs = [
        (passage, f"{long_text} {passage}"),
        (f"{passage} {unrelated}", f"{passage} {long_text}"),
        (passage, unrelated),
    ]
    expected = [exact_similarities(*pair) for pair in pairs]
    assert estimate_similarities(pairs, scale=1) == expected
    assert estimate_similarities(pairs, scale=8) == [
        pytest.approx(similarities, abs=0.05) for similarities in expected
    ]


def test_sketches_can_be_merged_and_downsampled():
    words = random_text(random.Random(12), 900).split()
    parts = make_df(
        [tuple(map(" ".join, (words[:504], words[500:], words)))],
        "front string, back string, whole string",
    )
    front, back, whole = (compute_sketch(col(name)) for name in parts.columns)
    comparisons = parts.select(
        merge(front, back) == whole,
        merge(front, back, scale=32) == compute_sketch(col("whole"), 32),
    )
    assert rows(comparisons) == [(True, True)]


def test_short_and_empty_texts_match_only_if_equal_after_normalization():
    pairs = [
        ("One two", "one\ttwo "),
        ("one two", "one three"),
        (None, " "),
        ("", "one"),
        ("one", None),
    ]
    assert estimate_similarities(pairs, scale=1000) == [
        (1, 1),
        (0, 0),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_equal_texts_have_equal_fingerprints():
    fingerprint = sketch_to_hex(compute_sketch(col("text")))
    actual = collect_column_by_id(
        documents(EDGE_CASE_TEXTS * 2).withColumn("fingerprint", fingerprint),
        "fingerprint",
    )
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert actual[:3] == [""] * 3 and len(set(actual)) == len(EDGE_CASE_TEXTS) - 2
    assert documents([]).select(fingerprint).isEmpty()
