"""Sum term statistics over the n-grams in each text without exploding to one row per occurrence.

Each slice of texts looks up common terms locally. The remaining n-grams are deduplicated and compressed into one
packed row per bucket. Packed rows are cogrouped with the term table by bucket to replace the n-grams with their
statistics, then aggregated by slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayline.llm.sequences import (
    SLICE_BYTES,
    BloomFilter,
    TokenBatch,
    assign_buckets,
    compress_arrays,
    compress_strings,
    decompress_arrays,
    decompress_strings,
)
from quayline.llm.texts import (
    to_list_array,
    sizes_to_offsets,
    map_slices,
    lookup_indices,
)

# Statistics added to a text's totals for each occurrence of an n-gram.
STAT_COLUMNS = ("known", "weight", "gain", "depth")

_SUMS_SCHEMA = ", ".join(["row long", *(f"{name} double" for name in STAT_COLUMNS)])
_PACKED_SCHEMA = "slice long, bucket long, names binary, counts binary, owners binary"
# Row index within a slice. The per-row overhead keeps slices well below 2 ** 16 rows, even for empty texts.
_ROW_INDEX_DTYPE = np.uint16


class CommonTerms:
    """Task-local lookup of common terms. They also remain in the full term table, which handles any misses."""

    def __init__(self, terms: pa.Table):
        hashes = terms["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        # Append a sentinel for misses: an empty string, which matches no n-gram, with all-zero statistics.
        self._names = pa.concat_arrays(
            [*terms["sequence"].cast(pa.string()).take(order).chunks, pa.array([""])]
        )
        self.figures = np.column_stack(
            [np.append(terms[name].to_numpy()[order], 0) for name in STAT_COLUMNS]
        )

    def find(self, ngrams: pa.StringArray, hashes: np.ndarray) -> np.ndarray:
        """Return each n-gram's row index in ``figures``, or -1 if not found."""
        indices = np.searchsorted(self._hashes, hashes)
        return np.where(
            pc.equal(self._names.take(indices), ngrams).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )


def sum_common_terms(
    texts_df: DataFrame,
    common_terms: CommonTerms,
    bloom_filter: BloomFilter,
    max_length: int,
    num_buckets: int,
) -> DataFrame:
    """Sum common-term statistics per text and pack the remaining n-grams for a bucketed lookup.

    The input needs ``doc_id``, ``text`` and a ``row`` number that is contiguous within each partition.

    The output has two kinds of rows. Each text gets one with its ``row``, ``n_tokens`` and common-term sums. Packed
    rows have a ``bucket`` and hold all remaining unigrams plus the remaining longer n-grams that pass ``bloom_filter``.
    """

    def process_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = TokenBatch.of_texts(batch["text"])
        ngram_counts = []
        for length in range(1, max_length + 1):
            starts, hashes = tokens.sequences(length)
            candidates = (
                np.flatnonzero(bloom_filter.passes(hashes))
                if length > 1
                else slice(None)
            )
            ngram_counts.append(
                tokens.tally(starts[candidates], hashes[candidates], length)
            )
        ngrams, *numeric_arrays = zip(*ngram_counts)
        ngrams, (hashes, counts, row_indices) = pa.concat_arrays(ngrams), map(
            np.concatenate, numeric_arrays
        )
        term_indices = common_terms.find(ngrams, hashes)
        bucket_ids = assign_buckets(hashes, num_buckets)
        sums = _sum_by_row(
            common_terms.figures.take(term_indices, axis=0), counts, row_indices
        )
        doc_columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.bincount(tokens.owners) - 1,
            "row": batch["row"],
            **sums,
        }

        rare_indices = np.flatnonzero(term_indices < 0)
        rare_indices = rare_indices[np.argsort(bucket_ids[rare_indices], kind="stable")]
        nonempty_buckets, bucket_sizes = np.unique(
            bucket_ids[rare_indices], return_counts=True
        )
        bucket_offsets = sizes_to_offsets(bucket_sizes)
        postings = to_list_array(
            sizes_to_offsets(counts), row_indices.astype(_ROW_INDEX_DTYPE)
        ).take(rare_indices)
        packed_columns = {
            "slice": np.full(len(nonempty_buckets), batch["row"][0].as_py()),
            "bucket": nonempty_buckets,
            "names": compress_strings(ngrams.take(rare_indices), bucket_offsets),
            "counts": compress_arrays(counts[rare_indices], bucket_offsets),
            "owners": compress_arrays(
                postings.values.to_numpy(), postings.offsets.to_numpy()[bucket_offsets]
            ),
        }
        combined = pa.concat_tables(
            [pa.table(doc_columns), pa.table(packed_columns)], promote_options="default"
        )
        return combined.combine_chunks().to_batches()[0]

    output_schema = StructType(
        [
            texts_df.schema["doc_id"],
            *StructType.fromDDL(f"n_tokens long, {_SUMS_SCHEMA}, {_PACKED_SCHEMA}"),
        ]
    )
    return map_slices(process_slice, texts_df, output_schema.toNullable(), SLICE_BYTES)


def sum_rare_terms(packs: DataFrame, terms: DataFrame) -> DataFrame:
    """Look up packed n-grams in ``terms``, cogrouped by ``bucket`` and ``lane``, and sum statistics per ``row``."""
    grouped_packs = packs.select(
        "bucket", "lane", "slice", "names", "counts", "owners"
    ).groupBy("bucket", "lane")
    grouped_terms = terms.select("bucket", "lane", "sequence", *STAT_COLUMNS).groupBy(
        "bucket", "lane"
    )
    stats_df = grouped_packs.cogroup(grouped_terms).applyInArrow(
        _lookup_term_stats, "slice long, counts binary, owners binary, figures binary"
    )
    return stats_df.groupBy("slice").applyInArrow(_aggregate_slice, _SUMS_SCHEMA)


def _lookup_term_stats(packs: pa.Table, terms: pa.Table) -> pa.Table:
    ngrams = decompress_strings(packs["names"])
    vocabulary = terms["sequence"].cast(pa.string()).combine_chunks()
    # An n-gram may match several terms, so sum their statistics at the first match. Index -1 selects trailing zeros.
    first_indices, term_indices = np.split(
        lookup_indices(pa.concat_arrays([vocabulary, ngrams.values]), vocabulary),
        [len(vocabulary)],
    )
    sums = [
        np.bincount(
            first_indices, terms[name].fill_null(0).to_numpy(), len(vocabulary) + 1
        )
        for name in STAT_COLUMNS
    ]
    stats = compress_arrays(
        np.stack(sums, axis=1, dtype=np.float64).take(term_indices, axis=0),
        ngrams.offsets.to_numpy(),
    )
    return packs.select(["slice", "counts", "owners"]).append_column("figures", stats)


def _aggregate_slice(answers: pa.Table) -> pa.Table:
    stats = decompress_arrays(answers["figures"], np.float64).reshape(
        -1, len(STAT_COLUMNS)
    )
    sums = _sum_by_row(
        stats,
        decompress_arrays(answers["counts"], np.int32),
        decompress_arrays(answers["owners"], _ROW_INDEX_DTYPE),
    )
    return pa.table(
        {"row": answers["slice"][0].as_py() + np.arange(len(sums["gain"])), **sums}
    )


def _sum_by_row(
    stats: np.ndarray, counts: np.ndarray, row_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Sum statistics per text, given each n-gram's statistics and count, and the row index of every occurrence."""
    ngram_indices, row_indices = np.repeat(
        np.arange(len(counts)), counts
    ), row_indices.astype(np.intp)
    return {
        name: np.bincount(row_indices, column[ngram_indices])
        for name, column in zip(STAT_COLUMNS, stats.T)
    }
