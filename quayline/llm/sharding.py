"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts form a group that goes to one shard. Each group is placed where the dot product of its demand and the
shard's residual capacity is highest (Panigrahy et al., 2011). The few large groups are placed first. The rest are
hashed into buckets of bounded size (lanes), each packed independently into its share of the residual capacity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import or_zero, row_count, total
from quayline.llm.texts import text_or_empty
from quayline.operators.ranking import number_rows
from quayline.sources.literals import literal_frame
from quayline.sources.workspace import materialize

DIMENSIONS = ("bytes", "tokens", "rows")
GROUPS_PER_LANE = 8192
# A group is large if it exceeds this fraction of a shard in any dimension, so there are fewer than 96 per shard.
_LARGE_GROUP_FRACTION = 1 / 32
_GOLDEN_RATIO = (1 + 5**0.5) / 2
_PLACEMENT_SCHEMA = "group long, shard int"


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tokens: Column | None = None,
    groups_per_lane: int = GROUPS_PER_LANE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``tokens``, ``text_crc32``, ``shard`` and gapless per-shard ``slot``.

    ``size`` is the text's UTF-8 byte length plus 1. ``tokens`` defaults to the word count; null counts as 0. Null
    texts are treated as empty. A group exceeding a shard's byte capacity is split by id, and a single text that long
    produces an oversized shard. Ties go to the lowest shard, and slots are ordered by id, nulls first. Duplicate rows
    each get a slot, empty input gives empty output, and other columns are ignored. No text is shuffled.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = text_or_empty(text_col)
    doc_stats = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            or_zero(F.regexp_count(text, F.lit(r"\S+")) if tokens is None else tokens)
            .cast("long")
            .alias("tokens"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        )
    )
    demand_aggs = [
        total("size").alias("bytes"),
        total("tokens").alias("tokens"),
        row_count().alias("rows"),
    ]
    totals = doc_stats.agg(*demand_aggs).first()
    capacity = np.maximum(totals, 1) / num_shards

    # Safe to collect: fewer than num_shards groups can exceed a shard's byte capacity.
    oversized = [
        row.group
        for row in doc_stats.groupBy("group")
        .agg(*demand_aggs)
        .where(F.col("bytes") > capacity[0])
        .collect()
    ]
    group = F.col("group")
    doc_stats = doc_stats.withColumn(
        "group",
        F.when(group.isin(oversized), F.xxhash64(group, "doc_id")).otherwise(group),
    )

    num_lanes = totals["rows"] // groups_per_lane + 1
    placement = materialize(
        _place(
            doc_stats.groupBy("group").agg(*demand_aggs),
            capacity,
            num_shards,
            num_lanes,
        )
    )
    numbered = number_rows(
        doc_stats.join(placement, "group"), ["doc_id", "group"], ["shard"], "slot"
    )
    return numbered.selectExpr(
        "doc_id", "size", "tokens", "text_crc32", "shard", "slot - 1 AS slot"
    )


def write_shards(
    docs: DataFrame,
    assignment: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` to a new path partitioned by shard, with consecutive slots per file."""
    text = text_or_empty(text_col)
    texts = docs.select(
        F.struct(F.col(id_col).alias("doc_id"), F.crc32(text).alias("text_crc32")), text
    )
    slots = assignment.select(
        F.struct("doc_id", "text_crc32").alias("key"), "doc_id", "shard", "slot"
    )
    sharded_docs = slots.join(texts.toDF("key", "text").distinct(), "key").drop("key")
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def pack_bins(demands: np.ndarray, residual_capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each demand to a bin, updating ``residual_capacity`` in place.

    Capacity in the first dimension is exceeded only if a demand fits in no bin. It then goes to the bin with the
    most capacity left in that dimension.
    """
    bins = np.empty(len(demands), np.int32)
    for i, demand in enumerate(demands):
        scores = np.where(
            residual_capacity[:, 0] >= demand[0],
            np.maximum(residual_capacity, 0) @ demand,
            -1,
        )
        best_bin = scores.argmax()
        bins[i] = best_bin = (
            best_bin if scores[best_bin] >= 0 else residual_capacity[:, 0].argmax()
        )
        residual_capacity[best_bin] -= demand
    return bins


def packing_order(num_groups: int) -> np.ndarray:
    """Return the placement order for groups sorted by descending size.

    The smallest groups must come last to balance bytes. But placing all long texts first would leave a row count
    skew that nothing could offset, so two thirds of the groups are moved forward by evenly distributed amounts.
    """
    ranks = np.arange(num_groups)
    return np.argsort(
        ranks * np.minimum(1.5 * (ranks * _GOLDEN_RATIO % 1), 1), kind="stable"
    )


def _place(
    groups: DataFrame, capacity: np.ndarray, num_shards: int, num_lanes: int
) -> DataFrame:
    """Assign each group to a shard."""

    def sort_and_normalize(table: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray]:
        table = table.sort_by([("bytes", "descending"), ("group", "ascending")]).take(
            packing_order(len(table))
        )
        return (
            table["group"],
            np.column_stack([table[name].to_numpy() for name in DIMENSIONS]) / capacity,
        )

    is_large = (
        F.greatest(
            *(F.col(name) / size for name, size in zip(DIMENSIONS, capacity.tolist()))
        )
        > _LARGE_GROUP_FRACTION
    )
    keys, demands = sort_and_normalize(groups.where(is_large).toArrow())
    residual_capacity = np.ones((num_shards, len(DIMENSIONS)))
    large_placement = pa.table(
        {"group": keys, "shard": pack_bins(demands, residual_capacity)}
    )
    clamped_capacity = np.maximum(residual_capacity, np.finfo(float).eps)
    capacity_shares = clamped_capacity / clamped_capacity.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        keys, demands = sort_and_normalize(lane)
        return pa.table(
            {
                "group": keys,
                "shard": pack_bins(demands, capacity_shares * demands.sum(axis=0)),
            }
        )

    small_groups = groups.where(~is_large).withColumn(
        "lane", F.pmod("group", F.lit(num_lanes))
    )
    small_placement = small_groups.groupBy("lane").applyInArrow(
        pack_lane, _PLACEMENT_SCHEMA
    )
    return small_placement.union(
        literal_frame(
            groups.sparkSession, large_placement.to_pylist(), _PLACEMENT_SCHEMA
        )
    )
