"""Five-stage pipeline that converts raw documents into a token stream in training order.

Every stage takes ``(spark, docs, sf_dir)`` and operates only on ``docs``. All stages except the last preserve the
input schema. Empty input produces empty output, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, length, sha2, size, when

from vanelog.llm.bpe import encode_and_decode
from vanelog.llm.columns import unwrap_row, wrap_row
from vanelog.llm.jaccard import drop_near_duplicates
from vanelog.llm.language import PieceTrie, language_coverage, train_language_model
from vanelog.llm.mixing import (
    mix_sources,
    add_sequence_numbers,
    assign_schedules_round_robin,
    build_training_order,
)
from vanelog.llm.queries import CURRICULUM, read_table
from vanelog.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    redact_secrets,
    train_randomness_model,
)
from vanelog.llm.vocabularies import (
    MULTILINGUAL_PIECES,
    WORD_BPE,
    read_pieces,
    read_tokenizer,
)
from vanelog.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no confidently identified language, and fill null ``lang``.

    Both the language probability and the coverage (the fraction of words that may belong to the language) must be at
    least ``MIN_LANGUAGE_SCORE``. Random letters, mixed-language texts and unseen languages fail the coverage check,
    although it is unreliable for texts of only one or two words.

    The model is trained on the documents that have a ``lang`` label. If none has one, all documents are dropped.
    """
    model = train_language_model(docs, PieceTrie(read_pieces(MULTILINGUAL_PIECES)))
    scored = language_coverage(wrap_row(docs, text=col("text")), model)
    identified = scored.filter(least("score", "coverage") >= MIN_LANGUAGE_SCORE)
    return unwrap_row(
        identified.withColumn(
            "row", col("row").withField("lang", coalesce("row.lang", "lang_pred"))
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No documents are dropped, and those without secrets are unchanged."""
    model = train_randomness_model(generate_labelled_samples(docs))
    redacted = redact_secrets(find_secrets(wrap_row(docs, text=col("text")), model))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return unwrap_row(redacted.withColumn("row", updated_row))


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum, and sort by training position."""
    wrapped = wrap_row(
        docs, doc_id=col("doc_id"), source=col("source"), text=col("text")
    )
    return unwrap_row(
        build_training_order(
            mix_sources(wrapped, assign_schedules_round_robin(docs, CURRICULUM))
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text), a hash of the decoded text and its training sequence number."""
    encoded = encode_and_decode(add_sequence_numbers(docs), read_tokenizer(WORD_BPE))
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", digest, "sequence"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mixing", order_for_training),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to the shared directory for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
