"""Tests for the quality classifier, based on held-out accuracy. Low-quality texts are deliberately corrupted."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from vanelog.llm.quality import (
    HashedFeatures,
    TrainingConfig,
    score_quality,
    train_quality_model,
)

pytestmark = pytest.mark.usefixtures("spark")

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: (max(text.split(), key=len) + " ") * 60,
]


def test_classifies_held_out_documents_and_training_is_deterministic():
    rng = random.Random(5)
    true_labels = [rng.random() < 0.7 for _ in range(600)]
    texts = [
        (
            random_text(rng, 80)
            if is_good
            else rng.choice(TEXT_CORRUPTIONS)(random_text(rng, 80))
        )
        for is_good in true_labels
    ]
    docs = documents(texts + EDGE_CASE_TEXTS + [random_text(rng, 400_000)])
    config = TrainingConfig(shard_rows=150, steps=2000)
    edge_case_labels = [
        (0, None),
        (1, 7),
        (None, 1),
        (2, int(true_labels[2])),
        (600, 1),
        (9999, 0),
    ]
    labels = make_df(
        [*enumerate(map(int, true_labels[:400])), *edge_case_labels], LABELS_SCHEMA
    )

    model = train_quality_model(docs.union(docs.limit(5)), labels, config)
    scored = (
        score_quality(with_conflicting_columns(docs, "score", "predicted"), model)
        .toPandas()
        .sort_values("doc_id")
    )
    assert (scored.predicted[400:600] == true_labels[400:]).mean() >= 0.98
    assert scored.score.between(0, 1).all() and scored.predicted.iloc[-1] == 1
    assert np.array_equal(
        train_quality_model(docs.repartition(3), labels, config).parameters,
        model.parameters,
    )


def test_scoring_averages_the_same_features_as_training():
    features = HashedFeatures(pa.array(EDGE_CASE_TEXTS), 97)
    values = np.random.default_rng(0).normal(size=97)
    expected_means = [weights @ values[bag] for bag, weights in features.bags()]
    assert features.means(values) == pytest.approx(expected_means, abs=1e-6)


def test_scores_default_to_one_half_without_training_data():
    model = train_quality_model(documents([]), make_df([(1, 1)], LABELS_SCHEMA))
    assert collect_column_by_id(
        score_quality(documents([None, "words"]), model), "score"
    ) == [0.5, 0.5]
    assert score_quality(documents([]), model).isEmpty()
