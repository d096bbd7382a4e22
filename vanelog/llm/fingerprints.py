"""Variable-size FracMinHash sketches that keep every shingle hash in the lowest 1/``scale`` of the hash range.

All documents use the same hash threshold, so a shingle sampled from one is sampled from every document containing it.
Unlike fixed-size sketches, these can therefore estimate the containment of a short text in a long one, and the sketch
of a collection is the union of its members' sketches. See Irber et al., "Lightweight compositional analysis of
metagenomes with FracMinHash and minimum metagenome covers" (2022).

This module provides only column functions, so a DataFrame's rows and other columns are unaffected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    concat,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from vanelog.llm.batches import BATCH_BYTES, balanced_slices, byte_sizes
from vanelog.llm.words import shingle_sets

SCALE = 8

_MAX_HASH = (1 << 63) - 1


def compute_sketch(text: Column, scale: int = SCALE, shingle_size: int = 5) -> Column:
    """Return the sampled hashes of the full text's word shingles in ascending order, lowercasing only A-Z.

    If no hash is within the threshold, the minimum hash is kept so that short texts do not all get the same sketch.
    This fallback detects duplicates of the text, but not its containment in a longer one. The sketch is empty only
    if the text is null or has no words.
    """

    def sketch_batch(texts: pa.Array) -> pa.ListArray:
        row_idx, hashes = shingle_sets(texts, shingle_size)
        hashes = (hashes >> np.uint64(1)).view(np.int64)
        keep_mask = (hashes <= _MAX_HASH // scale) | (np.diff(row_idx, prepend=-1) > 0)
        offsets = np.searchsorted(row_idx[keep_mask], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, hashes[keep_mask])

    @arrow_udf("array<long>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        chunks = balanced_slices(byte_sizes(texts), BATCH_BYTES) or [slice(0)]
        return pa.concat_arrays([sketch_batch(texts[chunk]) for chunk in chunks])

    return scaled_sketch(text)


def merge(*sketches: Column, scale: int = SCALE) -> Column:
    """Return the union of the sketches, downsampled if ``scale`` is larger than the one they were built with."""
    hashes = sort_array(array_distinct(concat(*sketches)))
    return F.filter(hashes, lambda value, i: (value <= _MAX_HASH // scale) | (i == 0))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    An empty ``query`` scores 1 if ``reference`` is also empty, otherwise 0.
    """
    return _size_ratio(array_intersect(query, reference), query, size(reference) == 0)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches, returning 1 if both are empty."""
    return _size_ratio(
        array_intersect(left, right), array_union(left, right), size(right) == 0
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Format a sketch as a hexadecimal string with 16 digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _size_ratio(subset: Column, superset: Column, default: Column) -> Column:
    return coalesce(try_divide(size(subset), size(superset)), default.cast("double"))
