"""Tests for language identification: the lattice against brute-force enumeration, and the model on held-out data."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from vanelog.llm.language import (
    Lattice,
    PieceTrie,
    identify_language,
    train_language_model,
)
from vanelog.llm.vocabularies import MULTILINGUAL_PIECES, read_pieces


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    labelled = [
        (doc_id, random_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30 + ["en"] * 200)
    ]
    edge_cases = [(None, "the", "en"), (1, None, "de"), (2, "unlabelled", None)]
    return train_language_model(
        make_df(labelled + edge_cases, DOCUMENTS_SCHEMA),
        PieceTrie(read_pieces(MULTILINGUAL_PIECES)),
        40,
    )


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie(
        [piece.encode() for piece in ("ab", "aba", "ba", " a", "é", "bab", "abababa")]
    )
    words = [" ababab", "é", "x", "babé"]
    word_counts = np.array([2, 1, 5, 3])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)))
    likelihoods = []
    expected_counts = np.zeros(len(piece_probs))
    for word, count in zip(words, word_counts):
        segmentations = list(enumerate_segmentations(word.encode(), trie.pieces))
        likelihoods.append(
            sum(math.prod(piece_probs[segmentation]) for segmentation in segmentations)
        )
        for segmentation in segmentations:
            np.add.at(
                expected_counts,
                segmentation,
                count * math.prod(piece_probs[segmentation]) / likelihoods[-1],
            )

    lattice = Lattice(trie, pa.array(words))
    assert lattice.log_likelihoods(np.log(piece_probs)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(piece_probs), word_counts) == pytest.approx(
        expected_counts
    )


def test_identifies_held_out_documents_using_full_text(model):
    rng = random.Random(7)
    expected = [*SYLLABLES] * 50
    texts = [
        random_text(rng, 6, lang).upper().replace(" ", "### ") for lang in expected
    ]
    mostly_german = (
        random_text(rng, 5_000, "en") + " " + random_text(rng, 400_000, "de")
    )
    assert collect_column_by_id(
        identify_language(documents([*texts, mostly_german]), model), "lang_pred"
    ) == [*expected, "de"]


def test_only_texts_without_letters_are_undetermined(model):
    docs = with_conflicting_columns(documents(EDGE_CASE_TEXTS), "score", "LANG_PRED")
    predictions = identify_language(docs.union(docs), model).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_ties_resolve_to_first_language_and_untrained_model_returns_undetermined(spark):
    same_text_docs = make_df([(1, "same", "b"), (2, "same", "a")], DOCUMENTS_SCHEMA)
    tied, untrained = (
        train_language_model(labelled, PieceTrie([]), iterations=1)
        for labelled in (same_text_docs, same_text_docs.limit(0))
    )
    assert (
        rows(identify_language(same_text_docs, tied), "lang_pred", "score")
        == [("a", 0.5)] * 2
    )
    assert (
        rows(identify_language(same_text_docs, untrained), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert identify_language(documents([]), tied).isEmpty()
