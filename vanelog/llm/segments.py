"""Split text at guaranteed token boundaries, so each distinct segment can be tokenized once, independently.

The boundaries are valid for tokenizers that pre-tokenize text into runs of letters, digits or other symbols, each
with at most one leading space. Such a run never continues from a visible character into whitespace, or from a
letter or digit into punctuation, and never depends on the preceding text.
"""

import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vanelog.llm.words import WordBatch, utf8_bytes

# Pre-tokenizer pattern for word-level vocabularies, which discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LONG_SEGMENT_BYTES = 1024
# For text without spaces: matches between a Han character and an ideographic comma or full stop in UTF-8.
_CLAUSE_END = re.compile(
    rb"(?<=[\xe5-\xe9][\x80-\xbf]{2})(?=\xe3\x80[\x81\x82]|\xef\xbc\x8c)"
)


def _build_boundary_flags() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the bytes allowed before and after a boundary, with one bit per boundary type."""
    before, after = np.zeros((2, 256), np.uint8)
    whitespace_last_bytes = {
        char.encode()[-1]
        for char in map(chr, range(0x3001))
        if char.isspace() or char == "\u180e"
    }
    before[sorted(set(range(0x21, 0x100)) - whitespace_last_bytes)] |= 1
    after[list(b" \t\r\n")] |= 1
    before[list((string.ascii_letters + string.digits).encode())] |= 2
    after[list(b'!"#$%&()*+,-./:;=?')] |= 2
    return before, after


_BEFORE_CUT, _AFTER_CUT = _build_boundary_flags()


def supports_segmentation(config: dict) -> bool:
    """Return whether the tokenizer is known to produce the same tokens for segmented and unsegmented text."""
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    normalizers = _steps(config["normalizer"], "normalizers")
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    is_byte_level = (
        len(pre_tokenizers) == 1
        and pre_tokenizers[0].get("use_regex", True)
        and not normalizers
    )
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace]
    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    is_word_level = pre_tokenizers[:-1] == [word_splitter] and all(
        step in safe_normalizers for step in normalizers
    )
    added = config["added_tokens"]
    all_literal = not any(
        token[flag]
        for token in added
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    all_unsplit = len(
        split_segments(pa.array([token["content"] for token in added], pa.string())).row
    ) == len(added)
    return (is_byte_level or is_word_level) and all_literal and all_unsplit


def split_segments(texts: pa.Array) -> WordBatch:
    """Split each text at every safe boundary. Segments concatenate to the original text; nulls yield no segments."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _BEFORE_CUT[data[:-1]] & _AFTER_CUT[data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    oversized = np.flatnonzero(np.diff(bounds) > _LONG_SEGMENT_BYTES)
    if clause_ends := [
        match.start()
        for i in oversized
        for match in _CLAUSE_END.finditer(data, bounds[i], bounds[i + 1])
    ]:
        bounds = np.union1d(bounds, clause_ends)
    segments = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return WordBatch.of(
        segments,
        np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(bounds, offsets))),
    )


class SegmentCache:
    """Cache of results for the first short segments a worker sees, which quickly cover the frequent ones.

    Entries are stored in two Arrow arrays, which use a fifth of the memory of a dict.
    """

    def __init__(
        self, result_type: pa.DataType, capacity: int = 250_000, longest: int = 32
    ):
        self._segments = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)
        self._capacity, self._longest = capacity, longest

    def results(
        self, segments: pa.Array, compute: Callable[[pa.Array], list]
    ) -> pa.Array:
        """Return a result for each of the distinct ``segments``, calling ``compute`` once with the cache misses."""
        indices = (
            pc.index_in(segments.cast(pa.large_string()), self._segments)
            .fill_null(-1)
            .to_numpy()
        )
        is_miss = indices < 0
        uncached = segments.filter(is_miss).cast(pa.large_string())
        computed = pa.array(compute(uncached), self._results.type)
        indices = np.where(
            is_miss, len(self._results) + np.cumsum(is_miss) - 1, indices
        )
        results = pa.concat_arrays([self._results, computed]).take(indices)
        if free_slots := self._capacity - len(self._segments):
            cacheable = np.flatnonzero(
                pc.binary_length(uncached).to_numpy() <= self._longest
            )[:free_slots]
            self._segments = pa.concat_arrays(
                [self._segments, uncached.take(cacheable)]
            )
            self._results = pa.concat_arrays([self._results, computed.take(cacheable)])
        return results


def _steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return [] if stage is None else stage.get(sequence_key, [stage])
