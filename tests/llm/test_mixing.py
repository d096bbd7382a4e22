"""Tests for curriculum source mixing: target sizes, repeat counts and training positions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.builders import make_df, rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_conflicting_columns
from vanelog.llm.mixing import (
    mix_sources,
    add_sequence_numbers,
    assign_schedules_round_robin,
    build_training_order,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_schedules_df(**weights):
    return make_df(weights.items(), "source string, weights array<double>")


def make_sized_docs(**counts):
    rng = random.Random(1)
    sources = [source for source, count in counts.items() for _ in range(count)]
    records = [
        (doc_id, source, rng.randint(5, 15)) for doc_id, source in enumerate(sources)
    ]
    return make_df(records, "doc_id long, source string, n long")


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    docs = make_sized_docs(tiny=10, small=110, large=600, other=280).withColumn(
        "n", lit(10)
    )
    mixed = mix_sources(
        docs, make_schedules_df(tiny=[5], small=[2], large=[2], other=[1]), col("n")
    )
    totals = mixed.groupBy("source").agg(
        F.max("target"), F.sum("taken"), F.max(F.size("positions"))
    )
    # "small" starts with a target of 2,000 and only exceeds its 3x cap once the excess from "tiny" is redistributed.
    assert rows(totals) == [
        ("large", pytest.approx(6400 * 2 / 3), 4270, 1),
        ("other", pytest.approx(6400 / 3), 2130, 1),
        ("small", 3300, 3300, 3),
        ("tiny", 300, 300, 3),
    ]


@pytest.mark.parametrize("budget", [0.45, 0.55, 1.4, 2.6])
def test_budget_is_met_with_skewed_document_sizes(budget):
    sizes = enumerate([3000, 900, 900] + [10] * 520)
    docs = make_df(
        [(doc_id, "web", size) for doc_id, size in sizes],
        "doc_id long, source string, n long",
    )
    mixed = mix_sources(
        docs, make_schedules_df(web=[1, 2]), col("n"), budget
    ).toPandas()
    assert mixed.taken.sum() == pytest.approx(budget * 10_000, abs=5)
    assert (mixed.taken / mixed.n).between(int(budget >= 1), 3).all()
    assert mixed.positions.explode().dropna().between(0, 1).all()


def test_upsampled_source_keeps_all_documents_when_one_is_long():
    docs = make_df(
        [(0, "web", 90), (1, "web", 5), (2, "web", 5)],
        "doc_id long, source string, n long",
    )
    mixed = mix_sources(docs, make_schedules_df(web=[1]), col("n"), budget=1.6)
    assert rows(mixed, "doc_id", "taken") == [(0, 180), (1, 5), (2, 5)]


def test_training_order_follows_schedules_and_is_independent_of_partitioning(spark):
    docs = make_sized_docs(early=500, late=500, ends=500)
    schedules = make_schedules_df(early=[2, 0], late=[0, 2], ends=[3, 0, 0, 3])
    ordered = build_training_order(mix_sources(docs, schedules, col("n"))).toPandas()
    assert (
        ordered.position.is_monotonic_increasing
        and ordered.position.between(0, 1).all()
    )

    def cumulative_fraction(source, position):
        source_rows = ordered[ordered.source == source]
        return (
            source_rows.n[source_rows.position <= position].sum() / source_rows.n.sum()
        )

    for position in np.linspace(0.1, 0.9, 9):
        assert cumulative_fraction("late", position) == pytest.approx(
            position**2, abs=0.005
        )
        assert cumulative_fraction("early", position) == pytest.approx(
            1 - (1 - position) ** 2, abs=0.005
        )
    assert (
        cumulative_fraction("ends", 0.34)
        == cumulative_fraction("ends", 0.66)
        == pytest.approx(0.5, abs=0.005)
    )

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 37)
    try:
        assert (
            build_training_order(mix_sources(docs.repartition(5), schedules, col("n")))
            .toPandas()
            .equals(ordered)
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_sequence_numbers_follow_stored_order_when_larger_files_are_read_first(
    spark, tmp_path
):
    skewed = spark.range(0, 4000, numPartitions=4).where(
        "id % 1000 <= id div 1000 * 300"
    )
    with_conflicting_columns(
        skewed, "_metadata", "file", "place", "sequence"
    ).write.parquet(str(tmp_path / "stream"))
    numbered = add_sequence_numbers(
        spark.read.parquet(str(tmp_path / "stream"))
    ).toPandas()
    assert not numbered.id.is_monotonic_increasing
    assert list(numbered.sort_values("id").sequence) == list(range(1804))
    assert set(numbered.file) == set(numbered["_metadata"]) == {"mine"}


def test_sequence_numbers_follow_row_order_without_input_files(spark):
    numbered = add_sequence_numbers(spark.range(9, 0, -1, numPartitions=3))
    assert [row_id for _, row_id in rows(numbered, "sequence", "id")] == list(
        range(9, 0, -1)
    )


def test_schedules_are_assigned_in_code_point_order_with_nulls_last():
    names = ["B", "a", "src10", "src2", "～", "😀", None]
    assignments = assign_schedules_round_robin(
        make_df([(name,) for name in names * 2], "source string"), [[5], [2], [1]]
    )
    assert dict(assignments.collect()) == dict(zip(names, [[5], [2], [1]] * 3))


def test_handles_edge_case_rows_and_conflicting_columns():
    records = [
        (1, "a b", "", None),
        (1, "a b", "", None),
        (None, "c\x0bd", "", None),
        (2, None, "", "empty"),
    ]
    records += [(3, "w " * 100_000, "", "unlisted"), (4, "x", "", "unwanted")]
    schedules = [
        (None, [1.0]),
        ("empty", [1.0]),
        ("unwanted", [None, -1.0, float("nan")]),
        ("absent", [9.0]),
        ("x", []),
    ]
    docs = with_conflicting_columns(
        make_df(records, DOCUMENTS_SCHEMA), "Size", "weights", "middle"
    )
    mixed = mix_sources(
        docs, make_df(schedules, "source string, weights array<double>")
    )
    assert rows(
        mixed, "doc_id", "size", "source_size", "target", "taken", "weights"
    ) == [
        (None, 2, 6, 18, 6, "mine"),
        (1, 2, 6, 18, 6, "mine"),
        (1, 2, 6, 18, 6, "mine"),
        (2, 0, 0, 0, 0, "mine"),
        (3, 100_000, 100_000, 0, 0, "mine"),
        (4, 1, 1, 0, 0, "mine"),
    ]


def test_empty_input_produces_empty_training_order():
    assert build_training_order(
        mix_sources(documents([]), make_schedules_df(web=[1]))
    ).isEmpty()
