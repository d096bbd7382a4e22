"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from vanelog.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    redact_secrets,
    train_randomness_model,
)

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP123456"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    return train_randomness_model(
        generate_labelled_samples(documents(random_text(rng, 300) for _ in range(50)))
    )


def brute_force(text):
    spans = [
        (match.start(group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_rule_based_detection_matches_brute_force(model):
    rng = random.Random(3)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "x.y-z",
    ]
    fragments += [HEX, HEX[1:], ACCESS, ACCESS[:-1]]
    texts = [
        *EDGE_CASE_TEXTS,
        'token=secret="longenough"',
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    texts.append(f"é {HEX} " * 20_000)
    findings = collect_column_by_id(
        find_secrets(with_conflicting_columns(documents(texts), "secrets"), model),
        "secrets",
    )
    rule_findings = [
        [tuple(span) for span in spans if span.kind != "random"] for spans in findings
    ]
    assert rule_findings == list(map(brute_force, texts))


def test_distinguishes_random_strings_from_unseen_identifiers(model):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    secrets = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    non_secrets = """
        internationalization AbstractSingletonProxyFactoryBean getElementsByClassName MAXIMUM_RETRY_ATTEMPTS
        Donaudampfschifffahrtsgesellschaft usr/local/share/doc/python3 backup_2024_03_01_final 4111111111111111
        state-of-the-art-results convertUtf8ToUtf16 XMLHttpRequestUpload THERINGANDSHOUWHEALY
    """.split()
    findings = collect_column_by_id(
        find_secrets(
            documents(f"see {word}." for word in secrets + non_secrets), model
        ),
        "secrets",
    )
    assert sum(
        spans == [("random", 4, 36)] for spans in findings[: len(secrets)]
    ) >= 0.95 * len(secrets)
    assert [
        word for word, spans in zip(non_secrets, findings[len(secrets) :]) if spans
    ] == []


def test_markov_chain_scores_reflect_training_labels(spark):
    labelled_rows = [
        ("abab", True),
        ("aab b", False),
        (None, True),
        ("", False),
        ("a", None),
    ]
    samples_df = make_df(labelled_rows, "sample string, is_random boolean")
    tokens_df = make_df([("ababab",), ("aaaaaa",)], "token string")
    [(repeated_score,), (alternating_score,)] = rows(
        tokens_df.select(train_randomness_model(samples_df).score(col("token")))
    )
    assert repeated_score < 0 < alternating_score
    assert set(train_randomness_model(samples_df.limit(0)).log_ratios) == {0}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(model):
    cases = {
        f'😀 token = "{HEX}" and {ACCESS}\ufeff end': '😀 token = "[SECRET]" and [SECRET]\ufeff end',
        f"password=x.{HEX}.{HEX}.y, ok": "password=[SECRET], ok",
        HEX: "[SECRET]",
        "token: short": "token: short",
        "": "",
        None: None,
    }
    assert collect_column_by_id(
        redact_secrets(find_secrets(documents(cases), model)), "text"
    ) == list(cases.values())


def test_handles_empty_input_and_duplicate_documents(model):
    assert find_secrets(
        documents([]), train_randomness_model(generate_labelled_samples(documents([])))
    ).isEmpty()
    assert (
        find_secrets(documents([HEX]).union(documents([HEX])), model)
        .filter("size(secrets) > 0")
        .count()
        == 2
    )
