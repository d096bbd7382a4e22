"""Allow or block URLs using an arbitrarily large list of (host, path) rules.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are equi-joined to
the rules on a SHA-256 digest prefix, and candidate matches are verified against the full digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from vanelog.llm.columns import let, literal_array, unwrap_row, wrap_row
from vanelog.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` (or null), and the ``verdict``.

    ``rules`` has columns (host, path, verdict). A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest rule takes precedence, then the longest host, then ``block``. Unmatched URLs get
    the ``default`` verdict.

    Hosts are ASCII-lowercased but not otherwise normalized. A URL that is null or lacks ``://`` has an empty host
    and path and matches no rule. A null rule path is treated as empty and matches every path. Rules with a missing
    host, a non-empty path that does not start with ``/``, or an unknown verdict are ignored.
    """
    rule_index = materialize(
        _prepare_rules(rules).withColumn(
            "short", _hash_prefix(col("digest"), prefix_bytes)
        )
    )
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = wrap_row(pages, host=_ascii_lower(host), path=path)

    probes = (
        parsed_pages.select("host", "path")
        .distinct()
        .withColumn(
            "expression",
            explode(_lookup_expressions(col("host"), col("path"), rule_index)),
        )
        .select("host", "path", _digest(col("expression")).alias("probe"))
        .withColumn("short", _hash_prefix(col("probe"), prefix_bytes))
    )
    # Both joins have a materialized side, so Spark broadcasts it if it is small and can otherwise split skewed keys.
    best_matches = materialize(
        probes.join(rule_index, "short")
        .filter(startswith("probe", "digest"))
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("best"))
    )
    return unwrap_row(
        parsed_pages.join(best_matches, ["host", "path"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=coalesce("best.verdict", lit(default)),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Return each distinct valid rule's digest, sortable precedence struct, label count, path length and path type."""
    cleaned = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    rule = concat("host", "path")
    precedence = struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return (
        cleaned.filter(is_valid)
        .distinct()
        .select(
            _digest(rule).alias("digest"),
            precedence.alias("precedence"),
            size(split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
            col("path").endswith("/").alias("is_folder"),
        )
    )


def _lookup_expressions(host: Column, path: Column, rule_index: DataFrame) -> Column:
    """Combine host suffixes with path prefixes, using only the label counts and path lengths found in the rules.

    The number of expressions per URL is therefore bounded by the lengths of the rules, however long the URL is.
    """
    label_counts, dir_lengths, other_lengths = rule_index.agg(
        collect_set("labels"),
        collect_set(when(col("is_folder"), col("path_length"))),
        collect_set(when(~col("is_folder"), col("path_length"))),
    ).first()

    def get_path_prefixes(lengths: list[int]) -> Column:
        return transform(
            literal_array(lengths, "int"), lambda length: left(path, length)
        )

    def get_host_suffix(num_labels: Column) -> Column:
        return call_function("substring_index", host, lit("."), -num_labels)

    suffixes = array_distinct(
        transform(literal_array(label_counts, "int"), get_host_suffix)
    )
    dir_prefixes = F.filter(
        get_path_prefixes(dir_lengths), lambda prefix: prefix.endswith("/")
    )
    return let(
        array_union(dir_prefixes, get_path_prefixes(other_lengths)),
        lambda prefixes: flatten(
            transform(
                suffixes,
                lambda suffix: transform(
                    prefixes, lambda prefix: concat(suffix, prefix)
                ),
            )
        ),
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_prefix(digest: Column, prefix_bytes: int) -> Column:
    return substring(digest, 1, prefix_bytes)
