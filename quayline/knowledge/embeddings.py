"""Feature-hashed bag-of-words embeddings, which need no model, vocabulary or shuffle."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.text import WHITE_SPACE, or_empty

VECTOR_SIZE = 64

_NON_ASCII_SPACE_PATTERN = "[{}]".format(
    "".join(space for space in WHITE_SPACE if not space.isascii())
)


def with_embedding(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``token_count`` and ``embedding``, an L2-normalized vector of token counts per MD5 hash bucket.

    Text with no tokens gets the zero vector. An Arrow UDF hashes each distinct token once per batch, whereas
    Spark's array functions would hash every occurrence and run without codegen.
    """
    embed_udf = F.arrow_udf(_embed, "token_count bigint, embedding array<double>")
    return df.withColumn("_embedded", embed_udf(F.lower(or_empty(text_col)))).select(
        *df.columns, "_embedded.*"
    )


def _embed(texts: pa.Array) -> pa.Array:
    token_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, _NON_ASCII_SPACE_PATTERN, " ")
    )
    # Leading or trailing whitespace produces an empty token.
    is_non_empty = pc.not_equal(token_lists.flatten(), "")
    tokens = token_lists.flatten().filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
    buckets = np.array(
        [_bucket(token) for token in tokens.dictionary.to_pylist()], dtype=np.int64
    )
    flat_indices = row_indices * VECTOR_SIZE + buckets[tokens.indices.to_numpy()]
    counts = np.bincount(flat_indices, minlength=len(texts) * VECTOR_SIZE).reshape(
        -1, VECTOR_SIZE
    )
    vectors = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    embeddings = pa.FixedSizeListArray.from_arrays(vectors.ravel(), VECTOR_SIZE).cast(
        pa.list_(pa.float64())
    )
    return pa.StructArray.from_arrays(
        [pa.array(counts.sum(axis=1)), embeddings], ["token_count", "embedding"]
    )


def _bucket(token: str) -> int:
    return (
        int.from_bytes(
            hashlib.md5(token.encode(), usedforsecurity=False).digest(), "big"
        )
        % VECTOR_SIZE
    )
