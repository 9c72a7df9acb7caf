import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayline.llm import bpe
from quayline.llm.pair_index import MergeTable, merge_words
from quayline.llm.pieces import PieceCache, resolve_tokenizer_path
from quayline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from quayline.llm.texts import sizes_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS,
    documents,
    edge_case_rows,
    read_rows,
)
from tests.support import assert_same_rows, make_df, values


def read_tokenizer_file(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def reference_bpe_merge(word, merges):
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    while candidates := [
        (*ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        _, merged_id, pos = min(candidates)
        word = [*word[:pos], merged_id, *word[pos + 2 :]]
    return word


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def codecs(request):
    return bpe.BytePairCodec(read_tokenizer_file(request.param)), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=5),
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(3, 6)),
        min_size=1,
        max_size=10,
    ),
)
def test_merge_words_matches_reference_for_any_rank_order(words, merges):
    symbols, offsets = np.array(sum(words, []), int), sizes_to_offsets(
        [len(word) for word in words]
    )
    merged, offsets = merge_words(symbols, offsets, MergeTable(*np.array(merges).T))
    expected = [reference_bpe_merge(word, merges) for word in words]
    assert [
        merged[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_codec_matches_reference_tokenizer(codecs, texts):
    codec, tokenizer = codecs
    ids = codec.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        reference_round_trip(tokenizer, text) for text in texts
    ]


def test_encodes_very_long_word_without_splitting(codecs):
    codec, tokenizer = codecs
    text = "a" * 100_001 + "theth" * 20_000
    assert codec.encode(pa.array([text])).to_pylist() == [
        reference_round_trip(tokenizer, text)[0]
    ]


def test_encodes_all_pieces_when_cache_is_full():
    cache_misses = []

    def encode_code_points(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [list(map(ord, piece)) for piece in pieces.to_pylist()],
            pa.list_(pa.int32()),
        )

    cache = PieceCache(encode_code_points, max_bytes=60)
    texts = ["a b a b", *EDGE_CASE_TEXTS[1:], "a b"]
    assert [cache(pa.array([text]))[0].as_py() for text in texts] == [
        list(map(ord, text)) for text in texts
    ]
    assert cache_misses.count(" b") == 1


def test_round_trip_handles_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    tokenizer = Tokenizer.from_str(read_tokenizer_file(WORD_TOKENIZER))
    expected = [
        (doc_id, *reference_round_trip(tokenizer, text))
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(bpe.encode_and_decode(docs, path).collect(), expected)
    assert bpe.encode_and_decode(docs.limit(0), path).count() == 0


def test_byte_level_round_trip_is_lossless(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert values(bpe.decode(bpe.encode(docs, path), path), "decoded") == sorted(
        text or "" for text in EDGE_CASE_TEXTS
    )


def test_decode_skips_null_and_out_of_range_ids(spark):
    encoded = make_df(
        spark,
        "doc_id long, ids array<long>",
        [(1, None), (2, []), (3, [320, None, -1, 1 << 40, 321])],
    )
    assert values(
        bpe.decode(encoded, resolve_tokenizer_path(WORD_TOKENIZER)), "decoded"
    ) == ["", "", "a</w> b</w>"]


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(read_tokenizer_file(WORD_TOKENIZER))
    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.BytePairCodec(json.dumps(spec))


def test_sample_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer_file(WORD_TOKENIZER))
    expected = []
    for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text"):
        ids, decoded = reference_round_trip(tokenizer, text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, small_dir).collect(), expected)
