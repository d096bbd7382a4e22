"""Tests for the corpus pipeline stages. The password used here is fake."""

import random
import string
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import make_df, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    random_text,
    with_conflicting_columns,
)
from vanelog.sources.scratch import materialize


def test_each_stage_applies_its_transformation_and_preserves_clean_documents(spark):
    rng = random.Random(14)
    doc_metadata = enumerate(zip(["en", "de"] * 20, ["b"] * 5 + ["a"] * 35))
    clean = [
        (doc_id, random_text(rng, 100, lang), lang, source, 0)
        for doc_id, (lang, source) in doc_metadata
    ]
    edge_cases = [
        (50, None, "en", "a", None),
        (51, "12 34", "en", "a", 5),
        (52, clean[0][1], "en", "a", 0),
        (53, clean[1][1] + " ei", "de", "a", 0),
        clean[2],
        (54, "thing shed password: made-up-123 thing", None, None, 38),
        (55, random_text(rng, 30_000), "en", "c", 0),
    ]
    docs = with_conflicting_columns(
        make_df(clean + edge_cases, DOCUMENTS_SCHEMA),
        "score",
        "secrets",
        "size",
        "position",
        "component_id",
    )
    stage_outputs, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_outputs[name] = docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes

    def collect_output(name):
        return rows(stage_outputs[name], "doc_id", "text", "lang", "source", "n_chars")

    assert [row[0] for row in collect_output("language_id")] == sorted(
        [*range(40), 2, 52, 53, 54, 55]
    )
    assert [row[0] for row in collect_output("near_duplicates")] == [*range(40), 54, 55]
    assert collect_output("secret_scan") == [
        *clean,
        (54, "thing shed password: [SECRET] thing", "en", None, 35),
        edge_cases[-1],
    ]
    repeat_counts = Counter(collect_output("source_mixing"))
    assert (
        set(repeat_counts) <= set(collect_output("secret_scan"))
        and max(repeat_counts.values()) == 3
    )

    encoded = corpus_pipeline.tokenize(spark, stage_outputs["source_mixing"], "")
    valid = encoded.filter("n_tokens = size(token_ids) AND n_tokens > 0")
    assert rows(valid, "doc_id") == rows(stage_outputs["source_mixing"], "doc_id")
    ids_per_file = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(stage_outputs["source_mixing"].inputFiles())
    ]
    assert rows(encoded, "sequence", "doc_id") == list(
        enumerate(doc_id for ids in ids_per_file for doc_id in ids)
    )


def test_drops_gibberish_mixed_and_unseen_languages_regardless_of_length(spark):
    # The texts, gibberish and hex key are synthetic test data.
    rng = random.Random(15)
    labelled = [(random_text(rng, 100, lang), lang) for lang in ["en", "de"] * 20]
    clean = [
        random_text(rng, num_words, lang)
        for lang in ("en", "de")
        for num_words in (1, 5, 3000)
    ]
    clean += [
        f"{random_text(rng, 90)} {random_text(rng, 10, 'de')}",
        f"{random_text(rng, 5)} {rng.randbytes(64).hex()}",
    ]
    unidentifiable = []
    for num_words in (100, 3000):
        gibberish = " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(num_words)
        )
        mixed = f"{random_text(rng, num_words // 2)} {random_text(rng, num_words // 2, 'de')}"
        unidentifiable += [
            gibberish,
            mixed,
            random_text(rng, num_words, "ru"),
            rng.randbytes(num_words).hex(),
        ]
    texts = labelled + [(text, None) for text in clean + unidentifiable]
    docs = make_df(
        [
            (doc_id, text, lang, "a", len(text))
            for doc_id, (text, lang) in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )
    filtered = corpus_pipeline.keep_known_languages(
        spark, with_conflicting_columns(docs, "coverage"), ""
    )
    assert rows(filtered, "doc_id") == [
        (doc_id,) for doc_id in range(len(labelled) + len(clean))
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
