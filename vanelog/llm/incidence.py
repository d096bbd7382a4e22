"""Sparse document-shingle incidence matrix, pruned to the rows and columns that can contribute to a similar pair.

Most shingles occur in only one document, and most documents consist of such shingles. Pruning them takes one shuffle
of all entries by column and one shuffle of the shared entries by row. For the shuffle, many entries are packed into
each Spark row, at about nine bytes per entry.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from vanelog.llm.batches import (
    BATCH_BYTES,
    balanced_slices,
    byte_sizes,
    limit_arrow_batches,
    share,
)
from vanelog.llm.words import mix64, shingle_sets
from vanelog.session import shuffle_partitions
from vanelog.sources.scratch import materialize

_PACKED_SCHEMA = "block long, entries binary"
_ROWS_SCHEMA = "doc_id long, size long, digest binary, anchor long, columns array<long>"

_ENTRIES_PER_BLOCK = 1 << 20
# Per-batch shingle counts that reach this minimum are summed across batches. The most frequent shingles are salted.
_MIN_BATCH_FREQUENCY = 3
_MAX_SALTED_KEYS = 1 << 18


def build_incidence_rows(
    df: DataFrame, shingle_size: int, threshold: Fraction, min_hot_freq: int
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, n_shingles) for every document, and the matrix rows of documents that could have a match.

    ``doc_id`` must be unique in ``df``. Each matrix row has the ``size`` of the document's shingle set and the IDs of
    its shared ``columns``, which increase with document frequency. Identical sets have the same ``digest``, and
    similar sets are likely to have the same ``anchor``, a MinHash.

    Shingles counted in at least ``min_hot_freq`` documents are salted to avoid skew. This does not affect the results.
    """
    limit_arrow_batches(df.sparkSession)
    counts_df = materialize(_count_shingles(df, shingle_size))
    sizes_df = counts_df.where("is_document").select(
        col("key").alias("doc_id"), col("count").alias("n_shingles"), "slot"
    )
    n_entries = sizes_df.agg(F.sum("n_shingles")).first()[0] or 0
    n_blocks = max(
        math.ceil(n_entries / _ENTRIES_PER_BLOCK), 2 * shuffle_partitions(df)
    )
    freq_df = (
        counts_df.where(~col("is_document"))
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    hot_keys = (
        freq_df.where(col("count") >= min_hot_freq)
        .orderBy(desc("count"), "key")
        .limit(_MAX_SALTED_KEYS)
        .toArrow()
    )
    hot_counts = share(
        df.sparkSession,
        pd.Series(hot_keys["count"].to_numpy(), hot_keys["key"].to_numpy()),
    )

    def to_column_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, row_idx, shingles in _iter_shingle_batches(batches, shingle_size):
            is_hot = hot_counts.value.index.get_indexer(shingles) >= 0
            yield _pack_blocks(
                _non_negative_hashes(np.where(is_hot, ids[row_idx], shingles))
                % n_blocks,
                ids[row_idx],
                shingles,
            )

    def to_row_blocks(key: tuple, packed: pa.Table) -> pa.Table:
        ids, columns = _index_shared_shingles(
            key[0].as_py(), *_unpack_blocks(packed), hot_counts.value
        )
        return pa.table(
            _pack_blocks(_non_negative_hashes(ids) % n_blocks, ids, columns)
        )

    shared_df = (
        df.mapInArrow(to_column_blocks, _PACKED_SCHEMA)
        .groupBy("block")
        .applyInArrow(to_row_blocks, _PACKED_SCHEMA)
    )
    incidence_df = (
        shared_df.groupBy("block")
        .cogroup(
            sizes_df.select(
                "doc_id", "n_shingles", (col("slot") % n_blocks).alias("block")
            ).groupBy("block")
        )
        .applyInArrow(
            lambda packed, doc_sizes: _assemble_rows(
                *_unpack_blocks(packed), doc_sizes, threshold
            ),
            _ROWS_SCHEMA,
        )
    )
    return sizes_df.drop("slot"), materialize(incidence_df)


def _count_shingles(df: DataFrame, shingle_size: int) -> DataFrame:
    """Compute shingle counts per document and per-batch document frequencies of frequent shingles in one pass."""

    def to_record_batch(
        is_document: bool, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        flags = np.full(len(keys), is_document)
        return pa.record_batch(
            {
                "is_document": flags,
                "key": keys,
                "slot": _non_negative_hashes(keys),
                "count": counts,
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, row_idx, shingles in _iter_shingle_batches(batches, shingle_size):
            yield to_record_batch(True, ids, np.bincount(row_idx, minlength=len(ids)))
            unique_shingles, doc_freq = np.unique(shingles, return_counts=True)
            is_frequent = doc_freq >= _MIN_BATCH_FREQUENCY
            yield to_record_batch(
                False, unique_shingles[is_frequent], doc_freq[is_frequent]
            )

    return df.mapInArrow(
        count_partition, "is_document boolean, key long, slot long, count long"
    )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in balanced_slices(byte_sizes(batch["text"]), BATCH_BYTES):
            row_idx, hashes = shingle_sets(batch["text"][chunk], shingle_size)
            yield batch["doc_id"][chunk].to_numpy(), row_idx, hashes.view(np.int64)


def _index_shared_shingles(
    block: int, ids: np.ndarray, shingles: np.ndarray, hot_counts: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Drop shingles that occur in only one document and assign globally unique column IDs to the rest."""
    codes, unique_shingles = pd.factorize(shingles)
    doc_freq = np.bincount(codes)
    hot_idx = hot_counts.index.get_indexer(unique_shingles)
    is_hot = hot_idx >= 0
    is_shared = is_hot | (doc_freq > 1)
    doc_freq[is_hot] = hot_counts.to_numpy()[hot_idx[is_hot]]
    # Bit layout, high to low: 8 bits of log-scaled frequency, 27 of block (0 if salted), 28 of index within the block.
    column_ids = np.where(is_hot, hot_idx, (block + 1) << 28 | np.cumsum(is_shared))
    column_ids[is_shared] |= (4 * np.log2(doc_freq[is_shared])).astype(np.int64) << 55
    keep_mask = is_shared[codes]
    return ids[keep_mask], column_ids[codes[keep_mask]]


def _assemble_rows(
    ids: np.ndarray, columns: np.ndarray, doc_sizes: pa.Table, threshold: Fraction
) -> pa.Table:
    """Group matrix entries into one row per candidate document.

    A match needs an overlap of ``threshold`` times the document's size, so rows with fewer shared columns are dropped.
    """
    doc_ids, sizes = doc_sizes["doc_id"].to_numpy(), doc_sizes["n_shingles"].to_numpy()
    row_idx = pd.Index(doc_ids).get_indexer(ids)
    n_shared = np.bincount(row_idx, minlength=len(sizes))
    is_candidate = (n_shared > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    row_idx, columns = row_idx[is_candidate[row_idx]], columns[is_candidate[row_idx]]
    columns = columns[np.lexsort((columns, row_idx))]
    doc_ids, sizes, offsets = (
        doc_ids[is_candidate],
        sizes[is_candidate],
        np.append(0, np.cumsum(n_shared[is_candidate])),
    )
    # A document with unshared shingles cannot be an exact duplicate, so its ID serves as a unique digest.
    digests = [
        (
            xxhash.xxh3_128_digest(columns[start:stop])
            if stop - start == size
            else doc_id.tobytes()
        )
        for doc_id, size, start, stop in zip(doc_ids, sizes, offsets, offsets[1:])
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "anchor": np.minimum.reduceat(_non_negative_hashes(columns), offsets[:-1]),
            "columns": pa.ListArray.from_arrays(offsets.astype(np.int32), columns),
        }
    )


def _non_negative_hashes(keys: np.ndarray) -> np.ndarray:
    """Hash keys to non-negative integers so that modulo gives the same result in NumPy and Spark."""
    return (mix64(mix64(keys)) >> np.uint64(1)).view(np.int64)


def _pack_blocks(
    blocks: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per block, grouping bytes by significance to improve shuffle compression."""
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    entries = np.column_stack([ids[order], values[order]]).view(np.uint8)
    starts = np.flatnonzero(np.diff(blocks[order], prepend=-1))
    packed = [chunk.T.tobytes() for chunk in np.split(entries, starts)[1:]]
    return pa.record_batch(
        {"block": blocks[order[starts]], "entries": pa.array(packed, pa.binary())}
    )


def _unpack_blocks(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    chunks = [
        np.frombuffer(chunk, np.uint8).reshape(16, -1)
        for chunk in packed["entries"].to_numpy()
    ]
    entries = np.hstack([np.empty((16, 0), np.uint8), *chunks]).T.copy().view(np.int64)
    return entries[:, 0].copy(), entries[:, 1].copy()
