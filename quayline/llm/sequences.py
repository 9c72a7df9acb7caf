"""Extract and count token sequences (n-grams) in texts. An n-gram's name is its tokens joined by spaces.

Hashes are used only for bucketing and Bloom filtering. Counts and lookups compare the full n-gram strings.
"""

from __future__ import annotations

from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.llm.texts import (
    MEGABYTE,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    map_slices,
    split_words,
    utf8_bytes,
)

# Words never contain whitespace, so they cannot collide with these sentinels.
START, END, _SEPARATOR = "\t", "\n", "\r"
SLICE_BYTES = 3 * MEGABYTE

# Buckets target the minimum size until there are many, then grow to the maximum to avoid tiny compressed blobs.
MIN_BUCKET_TOKENS = 1 << 19
_MAX_BUCKET_TOKENS = 1 << 21
_MANY_BUCKETS = 256
# With this seed, the hash of a single token matches Spark's ``xxhash64``.
_SEED = 42
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A Bloom filter has 2 ** 21 to 2 ** 23 64-bit words and is assembled from pages of 2 ** 13 words.
_MIN_FILTER_BITS = 21
_MAX_FILTER_BITS = 23
_PAGE_BITS = 13
_HASHES_PER_WORD = 8


class SequenceCounts(NamedTuple):
    """N-grams with their hashes and counts. ``owners`` holds each occurrence's parent list index, in n-gram order."""

    names: pa.StringArray
    hashes: np.ndarray
    counts: np.ndarray
    owners: np.ndarray


class TokenBatch:
    """Flattened, dictionary-encoded token lists, where ``symbols`` indexes into the ``distinct`` tokens."""

    def __init__(
        self, distinct: pa.StringArray, symbols: np.ndarray, offsets: np.ndarray
    ):
        self.distinct = distinct
        self.symbols = symbols
        self.owners = offsets_to_parent_indices(offsets)
        digests = map(
            xxhash.xxh64_intdigest,
            distinct.cast(pa.binary()).to_numpy(zero_copy_only=False),
            repeat(_SEED),
        )
        self._hashes = np.fromiter(digests, np.uint64, len(distinct))[symbols]

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TokenBatch:
        """Build a batch from each text's ASCII-lowercased words, wrapped in ``START`` and ``END`` sentinels."""
        words = split_words(pc.ascii_lower(texts))
        offsets = words.offsets.to_numpy()
        encoded = words.values.dictionary_encode()
        symbols = np.insert(
            encoded.indices.to_numpy() + 2,
            offsets.repeat(2)[1:-1],
            np.tile([0, 1], len(texts)),
        )
        distinct = pa.concat_arrays([pa.array([START, END]), encoded.dictionary])
        return cls(distinct, symbols, offsets + 2 * np.arange(len(offsets)))

    @classmethod
    def of_names(cls, names: pa.StringArray) -> TokenBatch:
        tokens = pc.split_pattern(names, " ")
        encoded = tokens.values.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        )

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of ``length`` tokens that lies within a single list."""
        hashes = self._hashes
        for offset in range(1, length):
            mixed = hashes[:-1] * _HASH_MULTIPLIER
            hashes = (mixed ^ mixed >> 32) + self._hashes[offset:]
        starts = np.flatnonzero(self.owners[: len(hashes)] == self.owners[length - 1 :])
        return starts, hashes[starts]

    def tally(
        self, starts: np.ndarray, hashes: np.ndarray, length: int
    ) -> SequenceCounts:
        """Count a subset of the n-grams from ``sequences`` and return them in bucket order.

        N-grams are grouped by the upper 32 bits of their hash, so colliding ones may be listed more than once.
        """
        order = (
            np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64))
            & 0xFFFFFFFF
        ).view(np.int64)
        starts, is_run_start = starts[order], np.arange(len(order)) == 0
        symbols = [self.symbols[offset:][starts] for offset in range(length)]
        for column in symbols:
            is_run_start[1:] |= column[1:] != column[:-1]
        run_starts = np.flatnonzero(is_run_start)
        names = pc.binary_join_element_wise(
            *(self.distinct.take(column[run_starts]) for column in symbols), " "
        )
        counts = np.diff(run_starts, append=len(starts)).astype(np.int32)
        return SequenceCounts(
            names, hashes[order[run_starts]], counts, self.owners[starts]
        )


class BloomFilter:
    """A 16-64 MB blocked Bloom filter on ``hash``. False positives rise as it fills; there are no false negatives."""

    def __init__(self, rows: DataFrame):
        def build_page(key: tuple[pa.Scalar], nonzero_words: pa.Table) -> pa.Table:
            words = np.zeros(1 << _PAGE_BITS, np.int64)
            words[nonzero_words["word"].to_numpy() % len(words)] = nonzero_words[
                "bits"
            ].to_numpy()
            return pa.table({"page": [key[0].as_py()], "words": [words.tobytes()]})

        self._bits = min(
            max((rows.count() // _HASHES_PER_WORD).bit_length(), _MIN_FILTER_BITS),
            _MAX_FILTER_BITS,
        )
        bit_mask = F.expr(
            "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
        )
        pages = (
            rows.groupBy(F.shiftrightunsigned("hash", 64 - self._bits).alias("word"))
            .agg(F.bit_or(bit_mask).alias("bits"))
            .withColumn("page", F.shiftright("word", _PAGE_BITS))
            .groupBy("page")
            .applyInArrow(build_page, "page long, words binary")
        )
        self._words = np.zeros(1 << self._bits, np.uint64)
        for page in pages.toArrow().to_pylist():
            self._words.reshape(-1, 1 << _PAGE_BITS)[page["page"]] = np.frombuffer(
                page["words"], np.uint64
            )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        words = self._words[hashes >> 64 - self._bits]
        return (words >> (hashes & 63)) & (words >> (hashes >> 6 & 63)) & 1 == 1


def count_sequences(
    texts: DataFrame,
    length: int,
    min_count: int,
    size: int,
    bloom_filter: BloomFilter | None,
) -> DataFrame:
    """Return ``sequence``, ``count`` and ``hash`` for n-grams of ``length`` tokens seen at least ``min_count`` times.

    An n-gram's prefix and suffix (n-1)-grams are at least as frequent as it is, so both must pass ``bloom_filter``
    if given. Each slice's partial counts are shuffled as one compressed row per bucket. The number of buckets scales
    with ``size``, the total token count of ``texts``.
    """
    buckets = bucket_count(size)

    def compute_partial_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = TokenBatch.of_texts(batch["text"])
        starts, hashes = tokens.sequences(length)
        if bloom_filter:
            subgram_starts, subgram_hashes = tokens.sequences(length - 1)
            in_filter = np.zeros(len(tokens.symbols), bool)
            in_filter[subgram_starts] = bloom_filter.passes(subgram_hashes)
            is_candidate = in_filter[starts] & in_filter[starts + 1]
            starts = starts[is_candidate]
            hashes = hashes[is_candidate]
        ngrams = tokens.tally(starts, hashes, length)
        bucket_ids, bucket_sizes = np.unique(
            assign_buckets(ngrams.hashes, buckets), return_counts=True
        )
        offsets = sizes_to_offsets(bucket_sizes)
        return pa.record_batch(
            {
                "bucket": bucket_ids,
                "names": compress_strings(ngrams.names, offsets),
                "counts": compress_arrays(ngrams.counts, offsets),
            }
        )

    def merge_partial_counts(rows: pa.Table) -> pa.Table:
        partials = pa.table(
            {
                "sequence": decompress_strings(rows["names"]).values,
                "count": decompress_arrays(rows["counts"], np.int32),
            }
        )
        totals = partials.group_by("sequence", use_threads=False).aggregate(
            [("count", "sum")]
        )
        frequent = totals.filter(pc.greater_equal(totals["count_sum"], min_count))
        _, hashes = TokenBatch.of_names(
            frequent["sequence"].combine_chunks()
        ).sequences(length)
        return frequent.select(["sequence", "count_sum"]).append_column(
            "hash", pa.array(hashes.view(np.int64))
        )

    partial_counts = map_slices(
        compute_partial_counts,
        texts,
        "bucket long, names binary, counts binary",
        SLICE_BYTES,
    )
    counts = partial_counts.groupBy("bucket").applyInArrow(
        merge_partial_counts, "sequence string, count_sum long, hash long"
    )
    return counts.withColumnRenamed("count_sum", "count")


def bucket_count(size: int) -> int:
    """Return the number of n-gram hash buckets for a corpus of ``size`` tokens."""
    return (
        max(min(size // MIN_BUCKET_TOKENS, _MANY_BUCKETS), size // _MAX_BUCKET_TOKENS)
        + 1
    )


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * buckets >> 32).view(np.int64)


def bucket_column(buckets: int) -> Column:
    """Return the Spark equivalent of ``assign_buckets`` for the ``hash`` column."""
    return F.shiftright(F.shiftrightunsigned("hash", 32) * buckets, 32)


def compress_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Compress the values between consecutive offsets into blobs, each prefixed with its uncompressed byte size."""
    codec = pa.Codec("zstd")
    chunks = (values[start:stop] for start, stop in pairwise(offsets.tolist()))
    return pa.array(
        [
            chunk.nbytes.to_bytes(4, "big") + codec.compress(chunk, asbytes=True)
            for chunk in chunks
        ],
        pa.binary(),
    )


def decompress_arrays(blobs: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Decompress and concatenate all blobs into one array of dtype ``kind``."""
    return np.frombuffer(b"".join(_decompress_blobs(blobs)), kind)


def compress_strings(names: pa.StringArray, offsets: np.ndarray) -> pa.BinaryArray:
    return compress_arrays(
        *utf8_bytes(pc.binary_join(to_list_array(offsets, names), _SEPARATOR))
    )


def decompress_strings(blobs: pa.ChunkedArray) -> pa.ListArray:
    """Decompress each blob into a list of strings."""
    return pc.split_pattern(
        pa.array(_decompress_blobs(blobs), pa.binary()).view(pa.string()), _SEPARATOR
    )


def _decompress_blobs(blobs: pa.ChunkedArray) -> list[bytes]:
    codec = pa.Codec("zstd")
    return [
        codec.decompress(blob[4:], int.from_bytes(blob[:4], "big"), asbytes=True)
        for blob in blobs.to_pylist()
    ]
