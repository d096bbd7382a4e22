"""Count tokens by splitting text at safe boundaries and encoding it in balanced batches, keeping only the lengths."""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from vanelog.llm.batches import balanced_slices, byte_sizes, share, with_batch_columns
from vanelog.llm.segments import SegmentCache, supports_segmentation, split_segments
from vanelog.llm.words import WordBatch

# Keep batches small: an encoding uses on the order of 100x the memory of its text and is held until its length is read.
_ENCODE_BATCH_BYTES = 64 << 10


def count_tokens(
    docs: DataFrame, tokenizer_config: dict, batch_bytes: int = 4 << 20
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full ``text``, using a config from ``read_tokenizer``.

    Counts match the ``tokenizers`` library with no special tokens added; a special token that appears in the text
    counts as one token. Null is treated as empty. Text is not segmented if the tokenizer has no known safe boundaries.
    """
    counter = share(docs.sparkSession, _TokenCounter(tokenizer_config))
    return with_batch_columns(
        docs,
        col("text"),
        lambda texts: (byte_sizes(texts), counter.value.count(texts)),
        "n_bytes long, n_tokens long",
        batch_bytes,
    )


class _TokenCounter:
    def __init__(self, config: dict):
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._can_be_cut = supports_segmentation(config)
        self._memo = SegmentCache(pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        segments = (
            split_segments(texts)
            if self._can_be_cut
            else WordBatch.of(texts.fill_null(""), np.arange(len(texts)))
        )
        lengths = self._memo.results(segments.vocabulary, self._lengths).to_numpy()
        return segments.sum_by_row(lengths, len(texts)).astype(np.int64)

    def _lengths(self, segments: pa.Array) -> list[int]:
        return [
            len(encoding)
            for batch in balanced_slices(byte_sizes(segments), _ENCODE_BATCH_BYTES)
            for encoding in self._tokenizer.encode_batch_fast(
                segments[batch].to_pylist(), add_special_tokens=False
            )
        ]
