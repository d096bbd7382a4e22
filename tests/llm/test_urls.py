"""Tests for URL rule matching, checked against a brute-force scan of all rules. All URLs are synthetic."""

import random

import pytest

from tests.builders import make_df, rows
from tests.llm.corpus import with_conflicting_columns
from vanelog.llm.queries import URL_RULES
from vanelog.llm.urls import apply_url_rules

pytestmark = pytest.mark.usefixtures("spark")

RULES_SCHEMA = "host string, path string, verdict string"


def pages(urls):
    return make_df(enumerate(urls), "page_id long, url string")


def test_url_parsing_and_rule_precedence():
    long_path = "/fr/" + "x/" * 50_000
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "x://net/es#://com/": ("net", "/es", None, "allow"),
        f"http://net{long_path}": ("net", long_path, "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages([*cases] * 2), "host", "rule", "short"),
        make_df(URL_RULES, RULES_SCHEMA),
    )
    assert [
        row[1:]
        for row in rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    ] == [*cases.values()] * 2


def test_hash_prefix_collisions_are_resolved_by_full_digest():
    rng = random.Random(8)

    def random_address(max_parts):
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_parts)))
        return host, rng.choice(["", "/"]) and "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, max_parts))
        )

    rules = [(*random_address(4), rng.choice(["allow", "block"])) for _ in range(300)]
    addresses = [random_address(6) for _ in range(400)]

    def brute_force_match(host, path):
        matches = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matches, default=(0, 0, "block", None))[2:]

    invalid_rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("a/x", "", "allow"),
        ("a", ".b", "allow"),
        ("a", "/", None),
    ]
    pages_df = pages(f"s://{host}{path}" for host, path in addresses)
    verdicts_df = apply_url_rules(
        pages_df,
        make_df(rules + invalid_rules, RULES_SCHEMA),
        default="block",
        prefix_bytes=1,
    )
    assert [row[1:] for row in rows(verdicts_df, "page_id", "verdict", "rule")] == [
        brute_force_match(*address) for address in addresses
    ]


def test_handles_empty_rules_and_empty_pages():
    assert rows(
        apply_url_rules(pages(["http://a/"]), make_df([], RULES_SCHEMA)),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    assert apply_url_rules(pages([]), make_df(URL_RULES, RULES_SCHEMA)).isEmpty()
