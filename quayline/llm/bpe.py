"""Byte-pair encoding (BPE) and decoding using the vocabulary and merges from a ``tokenizer.json`` file.

The ``tokenizers`` library is used only for normalization and pre-tokenization, so Unicode handling matches it exactly.
Merges are applied to each partition's distinct words with the pair occurrence index, and decoding uses Arrow.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayline.llm.pair_index import MergeTable, merge_words
from quayline.llm.pieces import (
    PieceCache,
    supports_piecewise_encoding,
    depends_on_context,
    gather_and_concat_lists,
    cache_per_worker,
)
from quayline.llm.texts import (
    MEGABYTE,
    to_list_array,
    filter_list_elements,
    sizes_to_offsets,
    map_texts,
    chunk_by_size,
    to_struct_array,
)
from quayline.sources import files

# Bound task memory by limiting the bytes of text and the symbols of new words that are indexed at a time.
_SLICE_BYTES = 3 * MEGABYTE
_INDEXED_SYMBOLS = 1 << 19
_CACHE_BYTES = 24 * MEGABYTE
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BytePairCodec:
    """BPE codec for Arrow arrays. Matches the ``tokenizers`` library with no special tokens added or skipped."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _validate_tokenizer(spec)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(*np.array(merge_rules, np.int32).reshape(-1, 3).T)
        self._inner = _build_char_id_lookup(vocabulary, "")
        self._final = _build_char_id_lookup(
            vocabulary, model["end_of_word_suffix"] or ""
        )
        tokenizer = Tokenizer.from_str(
            json.dumps({**spec, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._byte_level = spec["decoder"] is not None
        self._spellings = _spellings({**vocabulary, **self._special}, self._byte_level)
        self.encode = (
            PieceCache(self._encode_pieces, _CACHE_BYTES)
            if supports_piecewise_encoding(spec)
            else self._encode_pieces
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode token ID lists. A null list gives an empty string; null and out-of-vocabulary IDs are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        tokens = to_list_array(
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), token_bytes
        )
        if token_bytes.null_count:
            tokens = filter_list_elements(
                tokens, token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )
        if not self._byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode pieces via a lookup table with one token ID list per special token (keyed by ID) and distinct word."""
        row_by_key: dict[int | str, int] = {
            token_id: row for row, token_id in enumerate(self._special.values())
        }
        row_indices, offsets = [], [0]
        for piece in pieces.to_pylist():
            for i, part in enumerate(self._special_pattern.split(piece)):
                for word in [self._special[part]] if i % 2 else self._words(part):
                    row_indices.append(row_by_key.setdefault(word, len(row_by_key)))
            offsets.append(len(row_indices))
        words = list(row_by_key)[len(self._special) :]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        table = [
            pa.array(
                [[token_id] for token_id in self._special.values()],
                pa.list_(pa.int32()),
            )
        ]
        table += [
            self._merge(words[chunk], lengths[chunk])
            for chunk in chunk_by_size(lengths, _INDEXED_SYMBOLS)
        ]
        return gather_and_concat_lists(
            pa.concat_arrays(table), np.array(row_indices, np.int32), np.array(offsets)
        )

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _merge(self, words: list[str], lengths: np.ndarray) -> pa.ListArray:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        offsets = sizes_to_offsets(lengths)
        symbols = self._inner.take(code_points, mode="clip")
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final.take(code_points[last_indices], mode="clip")
        valid_indices = np.flatnonzero(symbols >= 0)
        merged, offsets = merge_words(
            symbols[valid_indices],
            np.searchsorted(valid_indices, offsets),
            self._merges,
        )
        return to_list_array(offsets, merged)


def encode(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, without truncation or padding. Does not shuffle.

    Null or empty text produces no tokens. Pairs of equal rank merge left to right. Null document IDs and duplicate
    rows are preserved, empty input gives an empty result, and other columns are ignored.
    """
    get_codec = _get_worker_codec(docs, tokenizer_path)
    ids = map_texts(
        lambda texts: get_codec().encode(texts), text_col, "array<int>", _SLICE_BYTES
    )
    return docs.select(F.col(id_col).alias("doc_id"), ids.alias("ids"))


def decode(
    encoded: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` text per row. Null lists give empty text; unknown or null IDs are skipped."""
    get_codec = _get_worker_codec(encoded, tokenizer_path)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    decoded = F.arrow_udf(decode_batch, "string")(F.col(ids_col).cast("array<long>"))
    return encoded.select(F.col(id_col).alias("doc_id"), decoded.alias("decoded"))


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the output of ``encode`` plus the ``decoded`` text a model would see, using a single Python UDF."""
    get_codec = _get_worker_codec(docs, tokenizer_path)

    def round_trip(texts: pa.StringArray) -> pa.Array:
        ids = get_codec().encode(texts)
        return to_struct_array(ids=ids, decoded=get_codec().decode(ids))

    result = map_texts(
        round_trip, text_col, "ids array<int>, decoded string", _SLICE_BYTES
    )
    return docs.select(F.col(id_col).alias("doc_id"), result.alias("both")).select(
        "doc_id", "both.*"
    )


def _get_worker_codec(df: DataFrame, tokenizer_path: str):
    tokenizer_json = files.read_text(df.sparkSession, tokenizer_path)
    _validate_tokenizer(json.loads(tokenizer_json))
    return cache_per_worker(df.sparkSession, BytePairCodec, tokenizer_json)


def _validate_tokenizer(spec: dict) -> None:
    """Raise ``ValueError`` if the tokenizer uses unsupported features that would produce incorrect token IDs."""
    unsupported = [
        option for option in _UNSUPPORTED_OPTIONS if spec["model"].get(option)
    ]
    if spec["model"]["type"] != "BPE" or not spec["pre_tokenizer"]:
        unsupported.append("a model other than BPE over words")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the {spec['decoder']['type']} decoder")
    if any(
        depends_on_context(token) or (token["normalized"] and spec["normalizer"])
        for token in spec["added_tokens"]
    ):
        unsupported.append("added tokens that are not matched literally")
    if unsupported:
        raise ValueError(
            f"this tokenizer cannot be used, because it has {', '.join(unsupported)}"
        )


def _build_char_id_lookup(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the ID of that character plus ``suffix``. The last entry is an out-of-range sentinel."""
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(ids, default=0) + 2, -1, np.int32)
    table[list(ids)] = list(ids.values())
    return table


def _spellings(vocabulary: dict[str, int], byte_level: bool) -> pa.BinaryArray:
    """Return the decoded bytes for each token ID, with null for unused IDs."""
    unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }
    token_bytes: list[bytes | None] = [None] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_byte_encoded = byte_level and all(char in char_to_byte for char in token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return pa.array(token_bytes, pa.binary())
