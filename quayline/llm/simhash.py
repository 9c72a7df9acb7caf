"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles.

Fingerprints within Hamming distance d agree on at least one of any d + 1 disjoint bit masks. Each distinct
fingerprint is therefore assigned to d + 1 buckets (cells), and oversized cells are split recursively on the bits that
still vary within them, without losing any matches. Tasks search their cells with a Gray-order index, and the
resulting edges are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import ColumnOrName, row_count
from quayline.llm.components import connected_components
from quayline.llm.gray_index import link_within_cells
from quayline.llm.selection import document_key, filter_documents
from quayline.llm.texts import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    map_texts,
    split_words,
    utf8_bytes,
)
from quayline.operators.combine import broadcast_if_small, join_skewed, union_by_name
from quayline.sources.workspace import materialize

SEED = 42
MAX_CELL_SIZE = 16_384
_INDEX_BATCH_SIZE = 32_768
# Masking the low bit of each byte packs eight counters into one word. Each can count to 255 without overflowing.
_BYTE_LANES = np.uint64(0x0101010101010101)
_MAX_LANE_COUNT = 255


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.StringArray) -> pa.Array:
        return pa.array(_majority_bits(*_shingle_hashes(texts, shingle_words)))

    return map_texts(compute_fingerprints, text, "long")


def group_near_copies(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_cell_size: int = MAX_CELL_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``identity``, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched like any other, and long texts are not truncated. Tied fingerprint bits are 0.
    ``component_id`` is null only if all ids in the component are null. Duplicate rows are preserved, empty input
    gives empty output, and other columns are ignored. No text is shuffled.
    """
    doc_nodes = materialize(
        docs.select(
            document_key(id_col, text_col),
            fingerprint(text_col, shingle_words).alias("node"),
        )
    )
    nodes = materialize(
        doc_nodes.groupBy("node").agg(F.min("identity.doc_id").alias("first_id"))
    )
    roots = connected_components(
        build_hamming_edges(nodes.select("node"), max_distance, max_cell_size)
    )
    connected = nodes.join(roots, "node")
    components = join_skewed(
        connected,
        connected.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    singletons = nodes.join(roots, "node", "left_anti").withColumnRenamed(
        "first_id", "component_id"
    )
    return doc_nodes.join(
        components.select(*singletons.columns).union(singletons), "node"
    ).selectExpr("identity.doc_id", "node AS fingerprint", "component_id", "identity")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each ``group_near_copies`` group, preserving all columns.

    Null ids sort last, and ties are broken by text hash.
    """
    sort_key = F.struct(
        F.col(id_col).isNull().alias("unnamed"), document_key(id_col, text_col)
    )
    keyed_docs = docs.select(sort_key.alias("doc_id"), F.col(text_col).alias("text"))
    groups = group_near_copies(keyed_docs, shingle_words, max_distance)
    decisions = groups.selectExpr("doc_id.identity", "doc_id = component_id AS kept")
    return filter_documents(docs, decisions, id_col, text_col)


def build_hamming_edges(
    nodes: DataFrame, max_distance: int, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return (``high``, ``low``) edges between distinct ``node`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance`` bits.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, fingerprints in _rebatch_by_cell(batches):
            yield pa.record_batch(
                list(link_within_cells(cells, fingerprints, max_distance)),
                ["high", "low"],
            )

    cells = _partition_into_cells(nodes, max_distance, max_cell_size)
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "high long, low long")
    )


def _partition_into_cells(
    nodes: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Return (``cell``, ``node``) rows with bounded cell sizes, where any pair within ``max_distance`` shares a cell."""
    # Distribute the varying bits round-robin across max_distance + 1 masks.
    bit_masks = F.expr(f"""transform(sequence(0, {max_distance}), turn -> aggregate(
            filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1), (bit, n) -> n % {max_distance + 1} = turn),
            0L, (bits, bit) -> bits | shiftleft(1L, bit)))""")
    initial_masks = (
        nodes.sparkSession.range(1)
        .selectExpr("-1L AS varying")
        .select(bit_masks)
        .first()[0]
    )
    pending = nodes.select(
        "node", F.lit(0).alias("cell"), F.lit(initial_masks).alias("bit_sets")
    )
    finalized = []
    while True:
        assignments = pending.selectExpr(
            "node", "cell", "explode(bit_sets) AS bits"
        ).selectExpr("xxhash64(cell, bits, node & bits) AS cell", "node")
        cell_stats = assignments.groupBy("cell").agg(
            row_count().alias("size"), F.expr("bit_or(node) ^ bit_and(node) AS varying")
        )
        oversized = cell_stats.where(
            (F.col("size") > max_cell_size) & (F.bit_count("varying") > max_distance)
        )
        cells_to_split = broadcast_if_small(
            oversized.select("cell", bit_masks.alias("bit_sets"))
        )
        if cells_to_split.isEmpty():
            return union_by_name([*finalized, assignments])
        finalized.append(assignments.join(cells_to_split, "cell", "left_anti"))
        pending = assignments.join(cells_to_split, "cell")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell into arrays of cells and nodes, never splitting a cell across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["node"].to_numpy()]]
        )
        if buffer.shape[1] > _INDEX_BATCH_SIZE and (
            last_cell_start := np.searchsorted(buffer[0], buffer[0, -1])
        ):
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer


def _shingle_hashes(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and each text's offset into it."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes, word_starts = utf8_bytes(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    word_offsets = words.offsets.to_numpy()
    word_counts = np.diff(word_offsets)
    offsets = sizes_to_offsets(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    text_indices = offsets_to_parent_indices(offsets)
    start_word = np.arange(offsets[-1]) + (word_offsets - offsets)[text_indices]
    stop_word = np.minimum(start_word + shingle_words, word_offsets[1:][text_indices])
    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        memoryview(word_starts[start_word]), memoryview(word_starts[stop_word] - 1)
    )
    return (
        np.fromiter(
            (digest(data[start:stop], SEED) for start, stop in spans),
            np.uint64,
            len(start_word),
        ),
        offsets,
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each range of ``offsets``, return the bits that are set in more than half of its hashes."""
    starts = np.union1d(
        offsets[offsets < len(hashes)], np.arange(0, len(hashes), _MAX_LANE_COUNT)
    )
    partial_counts = np.zeros((len(starts) + 1, 64), np.int32)
    for bit in range(8):
        packed_counts = np.add.reduceat(hashes >> bit & _BYTE_LANES, starts).astype(
            "<u8"
        )
        partial_counts[1:, bit::8] = packed_counts.view(np.uint8).reshape(-1, 8)
    counts = np.diff(
        partial_counts.cumsum(axis=0)[np.searchsorted(starts, offsets)], axis=0
    )
    return (
        np.packbits(2 * counts > np.diff(offsets)[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
