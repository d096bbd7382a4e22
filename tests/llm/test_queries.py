"""Tests for the predefined corpus queries on the sample tables."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

from tests.compare import assert_matches_sql
from tests.llm.corpus import documents
from vanelog.llm import queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["url_verdicts", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, medium_export, query, statement):
    assert_matches_sql(query(spark, medium_export), statement, medium_export)


@pytest.mark.parametrize("query", [queries.curriculum_mix, queries.secret_findings])
def test_query_plan_has_no_python_operators_or_cross_joins(
    spark, small_export, capsys, query
):
    query(spark, small_export).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|CartesianProduct|NestedLoop",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize(
    ("query", "table", "right"),
    [
        (queries.document_languages, "documents", "lang = lang_pred"),
        (queries.quality_scores, "labels", "quality = predicted"),
    ],
)
def test_held_out_accuracy(spark, medium_export, query, table, right):
    labels_df = queries.read_table(spark, medium_export, table)
    predictions_df = (
        query(spark, medium_export).where("held_out").join(labels_df, "doc_id")
    )
    assert predictions_df.agg(avg(expr(right).cast("int"))).first()[0] >= 0.97


def test_embedding_neighbours_recall(spark, medium_export):
    table = pq.read_table(f"{medium_export}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    embeddings = np.array(table["embedding"].to_pylist())
    expected = {
        (ids[query_index], neighbour_id)
        for query_index in np.flatnonzero(ids % 100 == 0)
        for neighbour_id in ids[
            np.square(embeddings - embeddings[query_index]).sum(1).argsort()[1:11]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, medium_export).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_assignment_finding_spans_full_match(spark, tmp_path):
    # These are fake test credentials.
    text = f"😀 Token = '{'0123456789abcdef' * 2}' password: short"
    documents([text]).write.parquet(str(tmp_path / "documents.parquet"))
    [finding] = queries.secret_findings(spark, str(tmp_path)).collect()
    assert (finding.n_assign, finding.n_access, finding.n_hex) == (1, 0, 1)
    assert finding.spans.startswith("assign:2:43,hex:11:43")
    assert finding.base_sha256 == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()
