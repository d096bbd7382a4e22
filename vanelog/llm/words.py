"""Vectorized word splitting, word hashing and shingling for batches of text."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch(NamedTuple):
    """A batch's words in text order, dictionary-encoded so expensive work runs once per ``vocabulary`` entry."""

    vocabulary: pa.Array
    entry: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, row_indices: np.ndarray) -> Self:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), row_indices)

    def sum_by_row(self, vocab_values: np.ndarray, num_rows: int) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return np.bincount(self.row, vocab_values[self.entry], num_rows)


def split_words(texts: pa.Array) -> WordBatch:
    """Split each text on ASCII whitespace. Nulls yield no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    return WordBatch.of(
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row, 64-bit hash) arrays for the distinct ``width``-word shingles of each ASCII-lowercased text.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.row, minlength=len(texts))
    # Zero-pad each text so windows never span two texts and a short text still fills one window.
    positions = np.arange(len(words.row)) + (width - 1) * words.row
    padded = np.zeros(len(positions) + (width - 1) * (len(texts) + 1), np.uint64)
    padded[positions] = hash_strings(words.vocabulary)[words.entry]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    start_offsets = np.cumsum(word_counts + width - 1) - (word_counts + width - 1)
    hashes = rolling_hashes(padded, width)[concat_ranges(start_offsets, shingle_counts)]
    for text_hashes in np.split(hashes, np.cumsum(shingle_counts)[:-1]):
        text_hashes.sort()
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    is_first_occurrence = np.ones(len(row_indices), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return row_indices[is_first_occurrence], hashes[is_first_occurrence]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` uint64 values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + values[offset : offset + num_windows])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, returning uint64."""
    mixed = values.view(np.uint64) * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated UTF-8 bytes and their offsets. Null is treated as empty."""
    binary = strings.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())
