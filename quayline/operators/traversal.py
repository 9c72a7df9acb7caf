"""Breadth-first search as a sequence of joins."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.operators.combine import union_by_name
from quayline.sources.workspace import materialize


def find_shortest_paths(edges_df: DataFrame, start_nodes_df: DataFrame) -> DataFrame:
    """Return all nodes reachable from the start nodes, treating edges as undirected.

    ``edges_df`` needs ``source_id`` and ``target_id`` columns, and ``start_nodes_df`` needs ``node_id``. In the
    result, ``hops`` is the shortest path length and ``via_node`` is the smallest predecessor on a shortest path.
    The search runs until no new nodes are found, materializing each level to truncate lineage.
    """
    undirected_edges_df = materialize(
        edges_df.select("source_id", "target_id")
    ).selectExpr(
        "stack(2, source_id, target_id, target_id, source_id) AS (via_node, node_id)"
    )
    initial_level_df = start_nodes_df.distinct().selectExpr(
        "node_id", "0 AS hops", "CAST(NULL AS STRING) AS via_node"
    )
    levels = [materialize(initial_level_df)]
    for hops in count(1):
        frontier_df = levels[-1].select(F.col("node_id").alias("via_node"))
        neighbours_df = (
            undirected_edges_df.join(frontier_df, "via_node", "left_semi")
            .groupBy("node_id")
            .agg(F.lit(hops).alias("hops"), F.min("via_node").alias("via_node"))
        )
        # In an undirected graph, an already visited neighbour can only be in one of the last two levels.
        level_df = materialize(
            neighbours_df.join(
                union_by_name(levels[-2:]).select("node_id"), "node_id", "left_anti"
            )
        )
        if level_df.isEmpty():
            break
        levels.append(level_df)
    return union_by_name(levels)
