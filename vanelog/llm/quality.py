"""A fastText-style document quality classifier based on averaged subword embeddings.

Words, word bigrams and character n-grams are hashed into a learned embedding table. Each document's embeddings are
mean-pooled, and a softmax layer outputs the probability that it is high quality. See Joulin et al., "Bag of
Tricks for Efficient Text Classification" (2017).

Training runs stochastic gradient descent (SGD) on shards of the sample in parallel and averages the parameters after
each epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from vanelog.llm.batches import (
    BATCH_BYTES,
    balanced_slices,
    byte_sizes,
    share,
    with_batch_columns,
)
from vanelog.llm.sampling import bounded_sample
from vanelog.llm.words import hash_strings, concat_ranges, mix64, split_words
from vanelog.sources.scratch import ScratchFolder

_MAX_NGRAM_LENGTH = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training uses at most ``sample_rows`` labelled documents, about ``shard_rows`` per task.

    In each of the ``passes`` epochs, a task runs ``steps`` single-document updates, cycling over its shard as needed.
    """

    sample_rows: int = 12_000
    shard_rows: int = 2_000
    buckets: int = 1 << 17
    dimensions: int = 8
    passes: int = 2
    steps: int = 6_000
    learning_rate: float = 2.0
    seed: int = 0


class HashedFeatures:
    """Hashed features for a batch: a unigram and character n-grams per distinct word, and a bigram per occurrence."""

    def __init__(self, texts: pa.Array, buckets: int):
        self._rows = len(texts)
        self._words = split_words(texts)
        vocabulary, word_ids, row_ids = self._words
        word_hashes = hash_strings(vocabulary)

        padded_words = "".join(
            f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(padded_words.encode("utf-32-le"), np.uint32)
        char_to_word = np.repeat(
            np.arange(len(vocabulary), dtype=np.int32),
            pc.utf8_length(vocabulary).to_numpy() + 2,
        )
        feature_word_ids = [np.arange(len(vocabulary), dtype=np.int32)]
        features = [_hash_to_bucket(word_hashes, buckets)]
        ngrams = mix64(code_points.astype(np.uint64))
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngrams = mix64(ngrams[:-1] + code_points[offset:])
            within_word = char_to_word[:-offset] == char_to_word[offset:]
            feature_word_ids.append(char_to_word[offset:][within_word])
            features.append(_hash_to_bucket(ngrams[within_word], buckets))
        self._owner = np.concatenate(feature_word_ids)
        self._own = np.concatenate(features)
        self._own_counts = np.bincount(self._owner, minlength=len(vocabulary))

        current = word_hashes[word_ids]
        previous = np.where(np.diff(row_ids, prepend=-1) == 0, np.roll(current, 1), 0)
        # All repeated-word bigrams share one embedding, so repetition is detected even for out-of-vocabulary words.
        self._pairs = _hash_to_bucket(
            np.where(previous == current, 0, mix64(mix64(previous) + current)), buckets
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over each text's features, returning 0 for texts with no features."""
        word_sums = self._words.sum_by_row(
            np.bincount(self._owner, bucket_values[self._own]), self._rows
        )
        bigram_sums = np.bincount(
            self._words.row, bucket_values[self._pairs], self._rows
        )
        return (word_sums + bigram_sums) / np.maximum(
            self._words.sum_by_row(self._own_counts + 1, self._rows), 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct bucket ids and their relative frequencies."""
        features_by_word = self._own[np.argsort(self._owner, kind="stable")]
        offsets = np.cumsum(self._own_counts) - self._own_counts
        for start, stop in pairwise(
            np.searchsorted(self._words.row, np.arange(self._rows + 1))
        ):
            word_ids = self._words.entry[start:stop]
            word_features = features_by_word[
                concat_ranges(offsets[word_ids], self._own_counts[word_ids])
            ]
            bucket_ids, counts = np.unique(
                np.append(word_features, self._pairs[start:stop]), return_counts=True
            )
            yield bucket_ids, (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Model parameters packed into one matrix: an embedding per bucket, a bias, and output weights per label."""

    parameters: np.ndarray

    @property
    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.parameters[:-3], self.parameters[-3], self.parameters[-2:]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return P(label = 1). The logits are linear, so each embedding is reduced to a margin before pooling."""
        embeddings, bias, output_weights = self.layers
        direction = (output_weights[1] - output_weights[0]).astype(np.float64)
        margin = (
            HashedFeatures(texts, len(embeddings)).means(embeddings @ direction)
            + bias @ direction
        )
        return np.exp(-np.logaddexp(0, -margin))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the full text of the ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, quality).

    Null and other label values are ignored, and multiple labels for a document are averaged. With no labelled
    documents, the model scores everything 0.5.
    """
    labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample_df = bounded_sample(labels_df, config.sample_rows, col("doc_id"))
    labelled_docs_df = docs.select("doc_id", "text").join(
        broadcast(sample_df), "doc_id"
    )
    parameters = np.zeros((config.buckets + 3, config.dimensions), np.float32)
    parameters[-2:] = np.random.default_rng(config.seed).normal(
        size=(2, config.dimensions)
    )
    model = QualityModel(parameters)
    with ScratchFolder(docs.sparkSession) as scratch:
        train_df = scratch.keep(
            labelled_docs_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )
        if num_shards := math.ceil(train_df.count() / config.shard_rows):
            sharded_df = train_df.withColumn(
                "shard", pmod(xxhash64("doc_id"), lit(num_shards))
            )
            for epoch in range(config.passes):
                model = _train_epoch(sharded_df, model, config, epoch)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1, over the full ``text``) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Texts that are null or have no words are scored from the model's bias alone.
    """
    model_bc = share(docs.sparkSession, model)
    scored_df = with_batch_columns(
        docs, col("text"), lambda texts: [model_bc.value.predict(texts)], "score double"
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _train_epoch(
    sharded_df: DataFrame, model: QualityModel, config: TrainingConfig, epoch: int
) -> QualityModel:
    model_bc = share(sharded_df.sparkSession, model)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard_model = _run_sgd(model_bc.value, shard.sort_by("doc_id"), config, epoch)
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "parameters": [shard_model.parameters.tobytes()],
            }
        )

    results = sorted(
        sharded_df.groupBy("shard")
        .applyInArrow(fit_shard, "shard long, parameters binary")
        .collect()
    )
    model_bc.unpersist()
    mean_parameters = np.mean(
        [np.frombuffer(parameters, np.float32) for _, parameters in results], axis=0
    )
    return QualityModel(mean_parameters.reshape(model.parameters.shape))


def _run_sgd(
    initial_model: QualityModel, shard: pa.Table, config: TrainingConfig, epoch: int
) -> QualityModel:
    """Run one epoch of SGD on the cross-entropy loss. The learning rate decays linearly to 0 across all epochs."""
    model = QualityModel(initial_model.parameters.copy())
    embeddings, bias, output_weights = model.layers
    labels = shard["label"].to_numpy()
    texts = shard["text"]
    batches = (
        texts[chunk].combine_chunks()
        for chunk in balanced_slices(byte_sizes(texts), BATCH_BYTES)
    )
    bags = [
        bag for batch in batches for bag in HashedFeatures(batch, config.buckets).bags()
    ]
    rng = np.random.default_rng([config.seed, epoch])
    order = np.concatenate(
        [rng.permutation(len(shard)) for _ in range(0, config.steps, len(shard))]
    )
    lr_schedule = config.learning_rate * (
        1 - (epoch + np.arange(config.steps) / config.steps) / config.passes
    )
    for example_idx, lr in zip(order, lr_schedule):
        bucket_ids, frequencies = bags[example_idx]
        active_embeddings = embeddings.take(bucket_ids, 0)
        hidden = frequencies @ active_embeddings + bias
        logits = output_weights @ hidden
        probs = np.exp(logits - np.logaddexp.reduce(logits))
        error = (lr * ([1 - labels[example_idx], labels[example_idx]] - probs)).astype(
            np.float32
        )
        gradient = error @ output_weights
        embeddings[bucket_ids] = active_embeddings + np.outer(frequencies, gradient)
        # These dense parameters get a full update every step and would oscillate at the embeddings' learning rate.
        bias += 0.01 * gradient
        output_weights += 0.01 * np.outer(error, hidden)
    return model


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(
        np.int32
    )
