"""Byte-pair encoding (BPE) with a linear-time backtracking encoder and an offset-table decoder.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*, meaning that encoding
the pair's concatenated text yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). The encoder therefore picks the longest compatible match and backtracks when there is none. It never advances
to the same position twice. The ``tokenizers`` library is used only for normalization and pre-tokenization.
"""

import json
import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from vanelog.llm.batches import share, with_batch_columns
from vanelog.llm.segments import SegmentCache, supports_segmentation, split_segments

# Code point offset added to a word's last symbol, so the end-of-word marker needs no extra character.
_WORD_END_SHIFT = 0x1000
_COMPATIBILITY_ENTRIES = 170_000
# Token IDs, decoded text and intermediate results use about 20 times the memory of the input text.
_BATCH_BYTES = 1 << 20


def encode_texts(docs_df: DataFrame, tokenizer: dict) -> DataFrame:
    """Add ``token_ids`` for the full ``text``, using a byte-level BPE config from ``read_tokenizer``.

    The IDs match the ``tokenizers`` library's output with no special tokens added. Null text is treated as empty.
    """
    encoder = share(docs_df.sparkSession, Encoder(tokenizer))
    return with_batch_columns(
        docs_df,
        col("text"),
        lambda texts: [encoder.value.encode(texts)],
        "token_ids array<int>",
        _BATCH_BYTES,
    )


def decode_tokens(df: DataFrame, tokenizer: dict) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens and skipping null and unknown IDs."""
    decoder = share(df.sparkSession, Decoder(tokenizer))
    return with_batch_columns(
        df, col("token_ids"), lambda ids: [decoder.value.decode(ids)], "decoded string"
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer: dict, packed: bool = False
) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``decoded`` in one pass.

    If ``packed`` is set, the IDs use the binary format of training files: little-endian unsigned 32-bit integers.
    """
    codec = share(docs_df.sparkSession, (Encoder(tokenizer), Decoder(tokenizer)))

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return [
            ids.value_lengths(),
            _pack_token_ids(ids) if packed else ids,
            decoder.decode(ids),
        ]

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_batch_columns(
        docs_df, col("text"), round_trip_batch, schema, _BATCH_BYTES
    )


class MergeTable:
    """Stores each token's source pair and merge rank, used to check whether two tokens can be adjacent."""

    def __init__(self, size: int):
        self._size = size
        self._rank = [-1] * size
        self._parts: list[tuple[int, int] | None] = [None] * size
        self._rank_of_pair: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}

    def add(self, token: int, left: int, right: int, rank: int) -> bool:
        """Add the next merge, or return False if an earlier merge across the same boundary makes it unreachable."""
        if not self._seam_holds(left, right):
            return False
        self._rank[token], self._parts[token] = rank, (left, right)
        self._rank_of_pair[left * self._size + right] = rank
        return True

    def compatible(self, left: int, right: int) -> bool:
        """Check whether two tokens can be adjacent. Results are cached lazily because there are billions of pairs."""
        pair_key = left * self._size + right
        is_compatible = self._compatible.get(pair_key)
        if is_compatible is None:
            is_compatible = self._seam_holds(left, right)
            if len(self._compatible) < _COMPATIBILITY_ENTRIES:
                self._compatible[pair_key] = is_compatible
        return is_compatible

    def _seam_holds(self, left: int, right: int) -> bool:
        """Undo the merges at the token boundary, latest first, and check that no merge across it takes priority."""
        rank_limit = math.inf
        while self._rank_of_pair.get(left * self._size + right, math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] >= 0:
                # Equal-rank merges apply left to right, so a merge across the boundary also wins a tie.
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class Encoder:
    """BPE encoder for one vocabulary. Its lookup tables are built once and broadcast to the workers."""

    def __init__(self, config: dict):
        model = config["model"]
        unsupported = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if model["type"] != "BPE" or unsupported or not supports_segmentation(config):
            raise ValueError("the tokenizer is not a plain byte-level BPE")
        hf_tokenizer = Tokenizer.from_str(json.dumps(config))
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})")
        self._word_end = model.get("end_of_word_suffix") or ""
        self._merges = MergeTable(max(model["vocab"].values()) + 1)
        self._memo = SegmentCache(pa.list_(pa.int32()))

        id_to_symbols = self._spellings(model)
        vocab = {symbols: token for token, symbols in id_to_symbols.items()}
        self._length = {token: len(symbols) for token, symbols in id_to_symbols.items()}
        self._next_shorter = {
            token: _longest_prefix(symbols[:-1], vocab)
            for token, symbols in id_to_symbols.items()
        }
        # Aho-Corasick reports match end positions, so index reversed tokens to get their start positions.
        self._automaton = ahocorasick.Automaton()
        for token, symbols in id_to_symbols.items():
            self._automaton.add_word(symbols[::-1], token)
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments = split_segments(texts)
        encoded = self._memo.results(segments.vocabulary, self._encode_segments)
        lengths = segments.sum_by_row(encoded.value_lengths().to_numpy(), len(texts))
        return _to_list_array(lengths, encoded.take(segments.entry).flatten())

    def _encode_segments(self, segments: pa.Array) -> list[list[int]]:
        return list(map(self._encode_segment, segments.to_numpy(zero_copy_only=False)))

    def _encode_segment(self, segment: str) -> list[int]:
        ids = []
        for part in self._around_added.split(segment):
            if part in self._added:
                ids.append(self._added[part])
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                ids.extend(
                    self._encode_word(_mark_word_end(word) if self._word_end else word)
                )
        return ids

    def _encode_word(self, symbols: str) -> list[int]:
        """Encode one word using longest-match search with backtracking.

        Positions count the remaining symbols. The automaton reports the longest match at each position first.
        """
        longest_match = dict(reversed(list(self._automaton.iter(symbols[::-1]))))
        lengths = self._length
        next_shorter = self._next_shorter
        compatible = self._merges.compatible
        tokens, dead_ends, pos = [], set(), len(symbols)
        token = longest_match[pos - 1]
        while True:
            if token is None:
                dead_ends.add(pos)
                pos += lengths[tokens[-1]]
                token = next_shorter[tokens.pop()]
            elif (next_pos := pos - lengths[token]) in dead_ends or (
                tokens and not compatible(tokens[-1], token)
            ):
                token = next_shorter[token]
            else:
                tokens.append(token)
                if not next_pos:
                    return tokens
                pos, token = next_pos, longest_match[next_pos - 1]

    def _spellings(self, model: dict) -> dict[int, str]:
        """Map each reachable token ID to its symbols, populating the merge table as a side effect."""
        vocab, id_to_symbols = model["vocab"], {}
        for text, token in vocab.items():
            if len(text) == 1:
                id_to_symbols[token] = text
            elif text[1:] == self._word_end:
                id_to_symbols[token] = _mark_word_end(text[0])
        for rank, merge in enumerate(model["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            token = vocab[left_text + right_text]
            left = vocab[left_text]
            right = vocab[right_text]
            if (
                left in id_to_symbols
                and right in id_to_symbols
                and self._merges.add(token, left, right, rank)
            ):
                id_to_symbols[token] = id_to_symbols[left] + id_to_symbols[right]
        return id_to_symbols


class Decoder:
    """BPE decoder that stores all token bytes in one buffer, with an offset table indexed by token ID."""

    def __init__(self, config: dict):
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"a {decoder_type} decoder is not supported")
        texts = {token: text for text, token in config["model"]["vocab"].items()}
        # If no decoder is configured, tokens are output verbatim, separated by spaces.
        self._separator = b"" if decoder_type else b" "
        byte_map = _symbol_to_byte_map()
        pieces = {
            token: bytes(map(byte_map.get, text)) if decoder_type else text.encode()
            for token, text in texts.items()
        }
        pieces |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        ordered_pieces = [pieces.get(token, b"") for token in range(max(pieces) + 1)]
        self._offsets = np.cumsum([0, *map(len, ordered_pieces)], dtype=np.int32)
        self._bytes = b"".join(ordered_pieces)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lookup = _to_binary_array(self._offsets, self._bytes)
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(lookup))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        unknown_id_rows = np.searchsorted(
            np.cumsum(lengths), np.flatnonzero(~is_known), "right"
        )
        counts = lengths - np.bincount(unknown_id_rows, minlength=len(ids))
        joined = pc.binary_join(
            _to_list_array(counts, lookup.take(flat_ids[is_known])),
            pa.scalar(self._separator),
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _longest_prefix(symbols: str, vocab: dict[str, int]) -> int | None:
    while symbols and symbols not in vocab:
        symbols = symbols[:-1]
    return vocab.get(symbols)


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)


def _symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level symbols to bytes. Visible Latin-1 bytes represent themselves; the rest count up from U+0100."""
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped)
    }


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    return _to_binary_array(
        ids.offsets.to_numpy() * np.int32(4), ids.values.to_numpy().astype("<u4")
    )
