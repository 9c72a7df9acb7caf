"""Cached tokenization: split texts at guaranteed token boundaries and encode each distinct piece once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from quayline.llm.texts import (
    to_list_array,
    sizes_to_offsets,
    lookup_indices,
    utf8_bytes,
)
from quayline.sources import files

Encode = Callable[[pa.StringArray], pa.ListArray]

# Split pattern used by tokenizers that drop whitespace and add end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACES = filter(str.isspace, map(chr, range(0x80, 0x3001)))
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:], "big") for space in _UNICODE_SPACES
]
_PIECES_PER_CALL = 128


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to the local ``$TOKENIZER_DIR``."""
    return files.join(
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}", name
    )


def supports_piecewise_encoding(spec: dict[str, Any]) -> bool:
    """Return whether a tokenizer is known to produce the same ids for a whole text as for its pieces."""
    first_step = (_get_component_steps(spec["pre_tokenizer"], "pretokenizers") or [{}])[
        0
    ]
    normalizers = _get_component_steps(spec["normalizer"], "normalizers")
    is_byte_level = (
        first_step.get("type") == "ByteLevel"
        and first_step["use_regex"]
        and not normalizers
    )
    is_word_level = first_step == {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        ((is_byte_level and not first_step["add_prefix_space"]) or is_word_level)
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and not any(map(depends_on_context, spec["added_tokens"]))
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in spec["added_tokens"]
        )
    )


def depends_on_context(added_token: dict[str, Any]) -> bool:
    return any(added_token[option] for option in ("single_word", "lstrip", "rstrip"))


def split_into_pieces(texts: pa.StringArray) -> pa.ListArray:
    """Split before each whitespace run that starts in ASCII, and between an ASCII letter and a period or comma."""
    data, offsets = utf8_bytes(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    return to_list_array(
        np.searchsorted(starts, offsets), _to_string_array(data, starts)
    )


def encode_joined(
    encode: Encode, id_bytes: np.ndarray, pieces: pa.StringArray
) -> pa.ListArray:
    """Return each piece's token ids, concatenating pieces so that ``encode`` receives far fewer strings.

    Pieces are joined only at guaranteed token boundaries, and ids are mapped back to pieces by byte offset.
    ``id_bytes`` must hold the exact number of text bytes that each id represents.
    """
    data, offsets = utf8_bytes(pieces)
    is_chunk_boundary = ~_find_safe_boundaries(data)[offsets]
    is_chunk_boundary[::_PIECES_PER_CALL] = True
    ids = encode(_to_string_array(data, offsets[is_chunk_boundary])).flatten()
    return to_list_array(
        np.searchsorted(sizes_to_offsets(id_bytes[ids.to_numpy()]), offsets), ids
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of piece boundaries over byte offsets 0 to ``len(data)``. Both ends are always False."""
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    return is_boundary


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def gather_and_concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each range of ``offsets``."""
    gathered = lists.take(indices)
    return to_list_array(gathered.offsets.to_numpy()[offsets], gathered.values)


class PieceCache:
    """Encodes texts, calling ``encode`` only on pieces that are not cached.

    The cache stops accepting entries once it is full, by which point it already holds the frequent pieces.
    """

    def __init__(self, encode: Encode, max_bytes: int):
        self._encode, self._max_bytes = encode, max_bytes
        self._known = pa.schema(
            {"piece": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        pieces = split_into_pieces(texts)
        dict_encoded = pieces.values.dictionary_encode()
        # Look up cached pieces in the batch, since building a hash table of the batch is much cheaper.
        batch_indices = lookup_indices(self._known["piece"], dict_encoded.dictionary)
        hits = batch_indices[batch_indices >= 0]
        misses = np.delete(
            np.arange(len(dict_encoded.dictionary), dtype=np.int32), hits
        )
        new_pieces = dict_encoded.dictionary.take(misses)
        new_ids = self._encode(new_pieces)
        token_ids = pa.concat_arrays(
            [*self._known["ids"].filter(batch_indices >= 0).chunks, new_ids]
        )
        row_indices = np.argsort(np.concatenate([hits, misses])).astype(np.int32)
        new_entries = pa.table([new_pieces, new_ids], self._known.schema.names)
        if (
            len(new_entries)
            and self._known.nbytes + new_entries.nbytes <= self._max_bytes
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        return gather_and_concat_lists(
            token_ids,
            row_indices[dict_encoded.indices.to_numpy()],
            pieces.offsets.to_numpy(),
        )


def cache_per_worker(
    spark: SparkSession, build: Callable[[str], Any], source: str
) -> Callable[[], Any]:
    """Return a getter that lazily runs ``build(source)`` once per Python worker and shares the result across tasks.

    The result is cached in a broadcast value, so Spark releases it when the worker moves on to another job.
    """
    cache = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        if "built" not in cache.value:
            cache.value["built"] = build(cache.value["source"])
        return cache.value["built"]

    return get_or_build


def _get_component_steps(
    component: dict[str, Any] | None, key: str
) -> list[dict[str, Any]]:
    return component.get(key, [component]) if component else []
