"""Language identification with unigram models over a single public vocabulary of subword pieces.

Each language has its own probability distribution over pieces. A word's likelihood is the sum over all its
segmentations, computed with the forward algorithm. The probabilities are fitted by expectation maximisation (EM).

A word is a lowercased run of letters and marks, prefixed with a space. Digits and symbols say little about the
language and are ignored. Runs of more than 100 letters are split into several words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from vanelog.llm.batches import (
    BATCH_BYTES,
    balanced_slices,
    byte_sizes,
    share,
    with_batch_columns,
)
from vanelog.llm.sampling import stratified_sample
from vanelog.llm.words import WordBatch, concat_ranges, split_words, utf8_bytes
from vanelog.session import shuffle_partitions
from vanelog.sources.scratch import ScratchFolder

UNDETERMINED_LANGUAGE = "und"

# Fraction of a language's probability mass that is spread uniformly, so no segmentation has zero probability.
_SMOOTHING_WEIGHT = 0.01
# Cell budget for a lattice, which stores one value per byte and language.
_LATTICE_CELLS = 1 << 21
# A word is foreign to a language if an alternative model reaches this likelihood ratio against it.
_FOREIGN_ODDS = 10
# A proportion estimated from few words is noisy, so coverage uses an upper bound of this many standard errors.
_WILSON_Z_SCORE = 2
# Matches keys, hashes and similar tokens, which split into many short words that belong to no language.
_CODE_PATTERN = "^[!-~]*[0-9][!-~]*$"


class PieceTrie:
    """A trie over a vocabulary of byte strings, with vectorised traversal. Missing single bytes are added."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        # A transition is keyed by 256 * state + byte, and its 1-based index is the next state. The root is state 0.
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in self.pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            terminal_states.append(state)
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[terminal_states] = np.arange(len(terminal_states))

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the states after consuming one byte each, or 0 where there is no transition."""
        return self._steps.get_indexer(256 * states + next_bytes) + 1


class Lattice:
    """Segmentation lattice for a batch of words, with an edge per piece match. A word of n bytes has n + 1 nodes."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = utf8_bytes(words)
        lengths = np.diff(offsets)
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + lengths
        self._nodes = len(data) + len(words)
        # (word_ids, start, stop, piece_ids), sorted by start. Word ids are unique per tuple, so updates never collide.
        self._edges = []
        for start in range(lengths.max(initial=0)):
            word_ids = np.flatnonzero(lengths > start)
            stop = start
            states = np.zeros(len(word_ids), np.int64)
            while len(word_ids):
                states = trie.advance(states, data[offsets[word_ids] + stop])
                stop += 1
                piece_ids = trie.piece_at[states]
                self._edges.append(
                    (word_ids[piece_ids >= 0], start, stop, piece_ids[piece_ids >= 0])
                )
                is_active = (states > 0) & (lengths[word_ids] > stop)
                word_ids = word_ids[is_active]
                states = states[is_active]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of ``log_probs``, marginalised over segmentations."""
        return self._forward(log_probs)[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece for one language, weighting words by ``occurrences``."""
        forward = self._forward(log_probs)
        backward = np.full(self._nodes, -np.inf)
        backward[self._last] = np.log(occurrences) - forward[self._last]
        counts = np.zeros(len(log_probs))
        for word_ids, start, stop, piece_ids in reversed(self._edges):
            first = self._first[word_ids]
            outgoing = log_probs[piece_ids] + backward[first + stop]
            backward[first + start] = np.logaddexp(backward[first + start], outgoing)
            np.add.at(counts, piece_ids, np.exp(forward[first + start] + outgoing))
        return counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self._nodes, *log_probs.shape[1:]), -np.inf)
        forward[self._first] = 0
        for word_ids, start, stop, piece_ids in self._edges:
            first = self._first[word_ids]
            incoming = forward.take(first + start, 0) + log_probs.take(piece_ids, 0)
            forward[first + stop] = np.logaddexp(
                forward.take(first + stop, 0), incoming
            )
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models.

    ``log_chances`` holds log probabilities, with a row per piece and a column per language (in code point order).
    """

    pieces: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most probable language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED_LANGUAGE), np.zeros(len(texts))
        words = extract_letter_words(texts)
        word_scores = np.empty((len(self.languages), len(words.vocabulary)), np.float32)
        for chunk in balanced_slices(
            byte_sizes(words.vocabulary), _LATTICE_CELLS // len(self.languages)
        ):
            word_scores[:, chunk] = (
                Lattice(self.pieces, words.vocabulary[chunk])
                .log_likelihoods(self.log_chances)
                .T
            )
        return self._decide(texts, words, word_scores)

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``predict``, plus an upper confidence bound on the fraction of each text's words in any one language."""
        if not self.languages:
            return *self.predict(texts), np.zeros(len(texts))
        words, prose = _extract_words_and_prose(texts)
        word_scores = np.empty((len(self.languages), len(words.vocabulary)), np.float32)
        is_native = np.empty(word_scores.shape, bool)
        uniform = np.full(len(self.log_chances), -np.log(len(self.log_chances)))
        for chunk in balanced_slices(
            byte_sizes(words.vocabulary), _LATTICE_CELLS // len(self.languages)
        ):
            lattice = Lattice(self.pieces, words.vocabulary[chunk])
            word_scores[:, chunk] = lattice.log_likelihoods(self.log_chances).T
            data, offsets = utf8_bytes(words.vocabulary[chunk])
            byte_scores = np.add.reduceat(
                self._log_byte_chances[:, data], offsets[:-1], 1
            )
            max_scores = np.maximum(
                byte_scores,
                np.maximum(
                    word_scores[:, chunk].max(0), lattice.log_likelihoods(uniform)
                ),
            )
            is_native[:, chunk] = max_scores - word_scores[:, chunk] < np.log(
                _FOREIGN_ODDS
            )
        predictions, confidence = self._decide(texts, words, word_scores)
        native_counts = np.max(
            [prose.sum_by_row(mask, len(texts)) for mask in is_native], 0
        )
        upper_bound = _wilson_upper_bound(
            native_counts, np.bincount(prose.row, minlength=len(texts))
        )
        return predictions, confidence, np.where(confidence > 0, upper_bound, 0.0)

    def _decide(
        self, texts: pa.Array, words: WordBatch, word_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        log_joint = (
            np.column_stack(
                [words.sum_by_row(scores, len(texts)) for scores in word_scores]
            )
            + self.log_priors
        )
        confidence = 1 / np.exp(log_joint - log_joint.max(1, keepdims=True)).sum(1)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = np.array(self.languages, object)[log_joint.argmax(1)]
        return np.where(has_letter, predictions, UNDETERMINED_LANGUAGE), np.where(
            has_letter, confidence, 0.0
        )

    @cached_property
    def _log_byte_chances(self) -> np.ndarray:
        """Log probability of each byte, with one row per language."""
        data = np.frombuffer(b"".join(self.pieces.pieces), np.uint8)
        lengths = np.fromiter(map(len, self.pieces.pieces), np.int64)
        counts = np.array(
            [
                np.bincount(data, np.exp(column).repeat(lengths), 256)
                for column in self.log_chances.T
            ]
        )
        return np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def train_language_model(
    labelled: DataFrame,
    trie: PieceTrie,
    docs_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model to (doc_id, text, lang), using at most ``docs_per_language`` full texts per language.

    The id is used only for sampling. Rows with a null language are dropped; if none remain, the model has no languages.
    """
    doc_counts = dict(
        sorted(labelled.dropna(subset="lang").groupBy("lang").count().collect())
    )
    languages = list(doc_counts)
    counts = list(doc_counts.values())
    log_probs = _smoothed_log_probs(np.zeros((len(trie.pieces), len(languages))))
    if languages:
        language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        indexed = labelled.dropna(subset="lang").select(
            "doc_id", "text", language_index.alias("language")
        )
        sample = stratified_sample(
            indexed, docs_per_language, col("doc_id"), "language", counts
        )
        with ScratchFolder(labelled.sparkSession) as scratch:
            word_counts = scratch.keep(_word_counts(sample))
            for _ in range(iterations):
                log_probs = _smoothed_log_probs(
                    _expected_piece_counts(word_counts, trie, log_probs)
                )
    return LanguageModel(trie, languages, np.log(counts), log_probs)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text``, and ``score``, its probability among the model's languages.

    Ties go to the first language in code point order. Texts that are null or have no letters get ``und`` and 0, as
    do all texts if the model has no languages.
    """
    broadcast = share(docs.sparkSession, model)
    return with_batch_columns(
        docs,
        col("text"),
        lambda texts: broadcast.value.predict(texts),
        "lang_pred string, score double",
        4 << 20,
    )


def language_coverage(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Like ``identify_language``, but also add ``coverage``, the fraction of words that may belong to one language.

    Unlike ``coverage``, ``score`` approaches 1 for long texts even if every language fits poorly. A word is foreign if
    it is far more likely under another trained language, the language's byte unigram model, or a uniform distribution
    over pieces. Coverage is the upper bound of its confidence interval, or 0 if the language is undetermined.
    ASCII tokens containing a digit, such as keys and hashes, are counted only if the text has no other words.
    """
    broadcast = share(docs.sparkSession, model)
    schema = "lang_pred string, score double, coverage double"
    return with_batch_columns(
        docs,
        col("text"),
        lambda texts: broadcast.value.coverage(texts),
        schema,
        4 << 20,
    )


def extract_letter_words(texts: pa.Array) -> WordBatch:
    """Extract the words to score. The expensive regexes run only once per distinct whitespace-delimited token."""
    return _split_letter_runs(split_words(texts))


def _extract_words_and_prose(texts: pa.Array) -> tuple[WordBatch, WordBatch]:
    """Return the words of ``extract_letter_words``, both with and without those from keys, hashes and the like.

    A text that has no other words keeps them in both results.
    """
    tokens = split_words(texts)
    words = _split_letter_runs(tokens._replace(row=np.arange(len(tokens.row))))
    row_ids = tokens.row[words.row]
    is_code = pc.match_substring_regex(tokens.vocabulary, _CODE_PATTERN).to_numpy(
        zero_copy_only=False
    )[tokens.entry[words.row]]
    keep_mask = (
        ~is_code | (np.bincount(row_ids[~is_code], minlength=len(texts)) == 0)[row_ids]
    )
    return words._replace(row=row_ids), WordBatch(
        words.vocabulary, words.entry[keep_mask], row_ids[keep_mask]
    )


def _split_letter_runs(tokens: WordBatch) -> WordBatch:
    letters = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+", " "
    )
    words = split_words(pc.replace_substring_regex(letters, "[^ ]{100}", r"\0 "))
    words_per_token = np.bincount(words.row, minlength=len(tokens.vocabulary))
    counts = words_per_token[tokens.entry]
    word_ids = words.entry[
        concat_ranges(
            (np.cumsum(words_per_token) - words_per_token)[tokens.entry], counts
        )
    ]
    return WordBatch(
        pc.utf8_replace_slice(words.vocabulary, 0, 0, " "),
        word_ids,
        np.repeat(tokens.row, counts),
    )


def _word_counts(sample: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in balanced_slices(byte_sizes(batch["text"]), BATCH_BYTES):
                words = extract_letter_words(batch["text"][chunk])
                occurrences = pa.table(
                    {
                        "language": batch["language"][chunk].take(words.row),
                        "entry": words.entry,
                    }
                )
                counts = occurrences.group_by(
                    ["language", "entry"], use_threads=False
                ).aggregate([([], "count_all")])
                decoded = counts.set_column(
                    1, "word", words.vocabulary.take(counts["entry"])
                )
                yield from decoded.rename_columns(
                    ["language", "word", "occurrences"]
                ).to_batches()

    partial_counts = sample.mapInArrow(
        count_words, "language int, word string, occurrences long"
    )
    repartitioned = partial_counts.repartition(shuffle_partitions(sample), "word")
    return repartitioned.groupBy("language", "word").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _expected_piece_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step of EM. The data collected to the driver is no larger than the model."""
    broadcast = share(word_counts.sparkSession, (trie, log_probs))

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_trie, local_log_probs = broadcast.value
        counts = np.zeros(local_log_probs.shape)
        for batch in batches:
            for lang in batch["language"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["language"], lang))
                lattice = Lattice(local_trie, rows["word"])
                counts[:, lang] += lattice.expected_counts(
                    local_log_probs[:, lang], rows["occurrences"].to_numpy()
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "uses": counts.ravel()[nonzero_cells]}
        )

    totals = (
        word_counts.mapInArrow(accumulate_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    broadcast.unpersist()
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), log_probs.size
    ).reshape(log_probs.shape)


def _wilson_upper_bound(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the upper bound of the Wilson score interval."""
    z_squared = _WILSON_Z_SCORE**2
    spread = np.sqrt(
        successes * (trials - successes) / np.maximum(trials, 1) + z_squared / 4
    )
    return (successes + z_squared / 2 + _WILSON_Z_SCORE * spread) / (trials + z_squared)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    frequencies = counts / np.maximum(counts.sum(0), 1)
    return np.log(
        (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT / len(counts)
    ).astype(np.float32)
