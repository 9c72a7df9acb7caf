"""Top-k similarity joins. Tasks score blocks of probes against blocks of items and emit each probe's top matches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from quayline.functions.core import row_count
from quayline.operators.combine import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    size_in_bytes,
)
from quayline.operators.ranking import top_n_per_group

PROBES_PER_TILE = 5_000
ITEMS_PER_TILE = 20_000
# Maximum number of scores a task holds in memory at once.
_MAX_SCORES_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class Matcher:
    """Scoring function and column configuration for a similarity join.

    ``score`` takes Arrow tables of probes and items and returns probe-by-item matrices: one for each of
    ``outputs``, plus the integer ranking score ``merit``, which is negative for ineligible items. Ties are broken
    by the smallest ``item_key``. The ``carried`` item columns are passed through to the result.
    """

    score: Callable[[pa.Table, pa.Table], Mapping[str, np.ndarray]]
    outputs: Sequence[str]
    probe_key: str
    item_key: Sequence[str]
    carried: Sequence[str] = ()


def top_k_matches(
    probes_df: DataFrame,
    items_df: DataFrame,
    matcher: Matcher,
    k: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each probe's exact top ``k`` matches among all items, with their ``rank``.

    If the probes fit within ``max_broadcast_bytes``, they are broadcast to avoid shuffling the items. Larger probe
    sets are matched tile by tile.
    """
    if probes_df.agg(size_in_bytes(probes_df)).first()[0] > max_broadcast_bytes:
        return top_k_matches_in_cells(
            *(df.withColumn("cell", F.lit(0)) for df in (probes_df, items_df)),
            matcher,
            k,
        )

    broadcast_probes = probes_df.sparkSession.sparkContext.broadcast(
        probes_df.toArrow()
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matches in _block_top_k(
                broadcast_probes.value, pa.Table.from_batches([batch]), matcher, k
            ):
                yield from matches.to_batches()

    return _global_top_k(
        items_df.mapInArrow(
            match_batches, _result_schema(probes_df, items_df, matcher)
        ),
        matcher,
        k,
    )


def top_k_matches_in_cells(
    probes_df: DataFrame,
    items_df: DataFrame,
    matcher: Matcher,
    k: int,
    probes_per_tile: int = PROBES_PER_TILE,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return each probe's top ``k`` matches among items in the same ``cell``. A probe may be in several cells.

    Large cells are split into tiles of roughly the given size and distributed across the cluster. Both DataFrames
    are read twice, so they should be materialized or cheap to recompute.
    """
    split_counts_df = _count_splits_per_cell(probes_df, probes_per_tile, "blocks").join(
        _count_splits_per_cell(items_df, items_per_tile, "shards"), "cell"
    )
    split_lookup_df = broadcast_if_small(split_counts_df)
    tiled_probes_df = (
        probes_df.join(split_lookup_df, "cell")
        .withColumn("block", _hash_to_split("blocks", [matcher.probe_key]))
        .withColumn("shard", _explode_splits("shards"))
        .drop("blocks", "shards")
    )
    tiled_items_df = (
        items_df.join(split_lookup_df, "cell")
        .withColumn("shard", _hash_to_split("shards", matcher.item_key))
        .withColumn("block", _explode_splits("blocks"))
        .drop("blocks", "shards")
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    tiled_items_df = tiled_items_df.toDF(*tiled_items_df.columns)
    schema = _result_schema(probes_df, items_df, matcher)
    tile_keys = ("cell", "block", "shard")
    empty_table = to_arrow_schema(schema).empty_table()

    def match_tile(tile_probes: pa.Table, tile_items: pa.Table) -> pa.Table:
        return pa.concat_tables(
            list(_block_top_k(tile_probes, tile_items, matcher, k)) or [empty_table]
        )

    candidates_df = (
        tiled_probes_df.groupBy(*tile_keys)
        .cogroup(tiled_items_df.groupBy(*tile_keys))
        .applyInArrow(match_tile, schema)
    )
    return _global_top_k(candidates_df, matcher, k)


def _count_splits_per_cell(
    df: DataFrame, rows_per_split: int, output_col: str
) -> DataFrame:
    return df.groupBy("cell").agg(
        F.ceil(row_count() / rows_per_split).alias(output_col)
    )


def _hash_to_split(split_count_col: str, keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.col(split_count_col))


def _explode_splits(split_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(split_count_col) - 1))


def _result_schema(
    probes_df: DataFrame, items_df: DataFrame, matcher: Matcher
) -> StructType:
    input_fields = [
        probes_df.schema[matcher.probe_key],
        *(items_df.schema[name] for name in (*matcher.item_key, *matcher.carried)),
    ]
    score_fields = [StructField(name, DoubleType()) for name in matcher.outputs]
    return StructType(
        [*input_fields, *score_fields, StructField("merit", LongType())]
    ).toNullable()


def _global_top_k(candidates_df: DataFrame, matcher: Matcher, k: int) -> DataFrame:
    return top_n_per_group(
        candidates_df, [matcher.probe_key], [F.desc("merit"), *matcher.item_key], k
    ).drop("merit")


def _block_top_k(
    probes: pa.Table, items: pa.Table, matcher: Matcher, k: int
) -> Iterator[pa.Table]:
    """Yield each probe's top ``k`` matches among ``items``, one table per block of probes."""
    if not len(items):
        return
    # Sort items by key so that argmax, which returns the first maximum, breaks ties by the smallest key.
    items = items.sort_by([(name, "ascending") for name in matcher.item_key])
    block_size = max(1, _MAX_SCORES_PER_BLOCK // len(items))
    for offset in range(0, len(probes), block_size):
        probe_block = probes.slice(offset, block_size)
        scores = matcher.score(probe_block, items)
        probe_indices, item_indices = top_k_indices_per_row(scores["merit"], k)
        columns = {
            matcher.probe_key: probe_block[matcher.probe_key].take(probe_indices)
        }
        columns |= {
            name: items[name].take(item_indices)
            for name in (*matcher.item_key, *matcher.carried)
        }
        columns |= {
            name: scores[name][probe_indices, item_indices].astype(np.float64)
            for name in matcher.outputs
        }
        yield pa.table(
            {**columns, "merit": scores["merit"][probe_indices, item_indices]}
        )


def top_k_indices_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's ``k`` largest non-negative values. Ties go to the lowest index."""
    remaining = values.copy()
    all_row_indices = np.arange(len(values))
    row_indices, col_indices = [], []
    for _ in range(k):
        max_indices = remaining.argmax(axis=1)
        eligible = remaining[all_row_indices, max_indices] >= 0
        row_indices.append(all_row_indices[eligible])
        col_indices.append(max_indices[eligible])
        remaining[all_row_indices, max_indices] = -1
    return np.concatenate(row_indices), np.concatenate(col_indices)
