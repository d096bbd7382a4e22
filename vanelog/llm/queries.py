"""Queries that run each corpus operator with its standard settings. Every query takes ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each as ``NAME.parquet``. Vocabularies
are read from ``$TOKENIZER_DIR``. The ``<NAME>_SQL`` constants are DuckDB reference queries used by the tests.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
)

from vanelog.llm.bpe import encode_and_decode
from vanelog.llm.columns import word_count
from vanelog.llm.jaccard import jaccard_join
from vanelog.llm.language import PieceTrie, identify_language, train_language_model
from vanelog.llm.mixing import mix_sources, assign_schedules_round_robin
from vanelog.llm.neighbours import nearest_neighbours
from vanelog.llm.quality import score_quality, train_quality_model
from vanelog.llm.secret_scan import (
    RANDOM_STRING_RULE,
    RULES,
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)
from vanelog.llm.token_counts import count_tokens
from vanelog.llm.urls import ALLOW, BLOCK, apply_url_rules
from vanelog.llm.vocabularies import (
    BYTE_BPE,
    MULTILINGUAL_PIECES,
    WORD_BPE,
    read_pieces,
    read_tokenizer,
)
from vanelog.sources.scratch import materialize

# Weights at the start, the middle and the end of training. Their means are 5, 2 and 1.
CURRICULUM = ((7, 5, 3), (2, 2, 2), (0, 0.5, 3))
URL_RULES = (
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
)
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 25% of documents held out from all training for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the curriculum, ordered by first position."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mixed_df = mix_sources(
        sizes_df, assign_schedules_round_robin(sizes_df, CURRICULUM), col("size")
    )
    sorted_df = mixed_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    return sorted_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0)
    ).orderBy("query_id", "rank")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts per fixed rule, a hash of those matches, and all rule and model spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    rule_kinds = [rule.kind for rule in RULES]
    return find_secrets(
        docs,
        train_randomness_model(generate_labelled_samples(docs)),
        whole_matches=True,
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(filter_by_kind(*rule_kinds, RANDOM_STRING_RULE.kind)).alias(
            "spans"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(docs, model).select("doc_id", held_out(), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(
        docs.filter(~held_out()), PieceTrie(read_pieces(MULTILINGUAL_PIECES))
    )
    return identify_language(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    rules_df = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), read_tokenizer(BYTE_BPE)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and decoded text, for verifying training files."""
    encoded_df = encode_and_decode(
        read_table(spark, data_dir, "documents"), read_tokenizer(WORD_BPE), packed=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (5-word shingles, Jaccard similarity >= 0.75)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(w) - 3, 2)), lambda i: array_to_string(w[i:i + 4], ' '))) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM common c JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 75 * (a.n + b.n - c.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, any_value(n) AS n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id
"""
