"""Tests for token counting, encoding and decoding, using the ``tokenizers`` library as the reference."""

import json
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from vanelog.llm.bpe import (
    Decoder,
    Encoder,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from vanelog.llm.segments import SegmentCache, supports_segmentation, split_segments
from vanelog.llm.token_counts import count_tokens
from vanelog.llm.vocabularies import BYTE_BPE, WORD_BPE, read_tokenizer

TEXTS = [*EDGE_CASE_TEXTS, random_text(random.Random(9), 60_000, "de"), "z" * 100_000]
BOUNDARY_FRAGMENTS = [
    *"  \n\t'.,:=aAsé1",
    "'s",
    "the",
    "<|endoftext|>",
    "\u00a0",
    "\u0301",
]
FRAGMENTS = st.sampled_from(BOUNDARY_FRAGMENTS) | st.text(max_size=3)


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def definition(request):
    return read_tokenizer(request.param)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(json.dumps(definition))


@pytest.fixture(scope="module")
def codec(definition):
    return Encoder(definition), Decoder(definition)


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_counts_match_reference(spark, definition, library):
    counts_df = count_tokens(
        with_conflicting_columns(documents(TEXTS * 2), "n_tokens"),
        definition,
        batch_bytes=2000,
    )
    assert (
        collect_column_by_id(counts_df, "n_tokens")
        == [len(ids) for ids in reference_token_ids(library, TEXTS)] * 2
    )
    assert (
        collect_column_by_id(counts_df, "n_bytes")
        == [len((text or "").encode()) for text in TEXTS] * 2
    )
    assert count_tokens(documents([]), definition).isEmpty()


def test_counting_falls_back_to_full_text_when_segmentation_is_unsupported(spark):
    definition = read_tokenizer(BYTE_BPE)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    expected_ids = reference_token_ids(
        Tokenizer.from_str(json.dumps(definition)), EDGE_CASE_TEXTS
    )
    assert not supports_segmentation(definition)
    assert collect_column_by_id(
        count_tokens(documents(EDGE_CASE_TEXTS), definition), "n_tokens"
    ) == list(map(len, expected_ids))
    with pytest.raises(ValueError, match="not a plain"):
        Encoder(definition)


def test_segments_long_texts_without_spaces():
    segments = split_segments(pa.array(["数据需要清洗。" * 1000, "abc1+" * 1000]))
    assert max(map(len, segments.vocabulary.to_pylist())) <= 7


def test_token_ids_and_decoded_texts_match_reference(spark, definition, library):
    expected_ids = reference_token_ids(library, TEXTS)
    docs_df = with_conflicting_columns(documents(TEXTS), "token_ids", "decoded")
    round_trip_pdf = (
        decode_tokens(encode_texts(docs_df, definition), definition)
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(map(list, round_trip_pdf.token_ids)) == expected_ids
    assert list(round_trip_pdf.decoded) == library.decode_batch(
        expected_ids, skip_special_tokens=False
    )
    packed = collect_column_by_id(
        encode_and_decode(docs_df, definition, packed=True), "token_ids"
    )
    assert packed == [
        b"".join(token.to_bytes(4, "little") for token in ids) for ids in expected_ids
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), max_size=5))
def test_codec_matches_reference_on_arbitrary_text(codec, library, texts):
    encoder, decoder = codec
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert decoder.decode(ids).to_pylist() == library.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_encodes_words_that_require_backtracking(codec, library):
    rng = random.Random(10)
    tokens = sorted(
        token.removesuffix("</w>") for token in library.get_vocab() if token.isascii()
    )
    texts = ["".join(rng.choices(tokens, k=4)) for _ in range(5000)]
    texts += ["".join(letters) for letters in product("aho", repeat=7)]
    texts += [char * n for char in "a.-=0" for n in range(70)]
    assert codec[0].encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_byte_bpe_round_trips_and_skips_invalid_ids(spark):
    definition = read_tokenizer(BYTE_BPE)
    assert collect_column_by_id(
        encode_and_decode(documents(TEXTS), definition), "decoded"
    ) == [text or "" for text in TEXTS]
    assert encode_and_decode(documents([]), definition).isEmpty()
    ids_df = make_df(
        enumerate([None, [], [64, None, -1, 10**6, 65], [127]]),
        "doc_id long, token_ids array<int>",
    )
    assert collect_column_by_id(decode_tokens(ids_df, definition), "decoded") == [
        "",
        "",
        "ab",
        "\ufffd",
    ]


def test_segment_cache_recomputes_segments_over_capacity_or_length_limit():
    cache = SegmentCache(pa.string(), capacity=2, longest=3)
    computed = []

    def compute(segments):
        computed.append(segments.to_pylist())
        return [segment.upper() for segment in computed[-1]]

    for batch in (["long", "a"], ["b", "a", "c"], ["c", "long", "b", "a"], []):
        assert cache.results(pa.array(batch, pa.string()), compute).to_pylist() == [
            text.upper() for text in batch
        ]
    assert computed == [["long", "a"], ["b", "c"], ["c", "long"], []]
