"""Answer questions by joining the nodes and node types they mention to the graph's connections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import round_to_cents
from quayline.functions.sales import late_sales
from quayline.graph.build import (
    NODE_COLUMNS,
    join_customer_segment,
    node_id,
    get_node_type,
)
from quayline.graph.mentions import (
    NODE_TYPE_PATTERNS,
    find_mentioned_nodes,
    find_mentioned_types,
)
from quayline.operators.combine import union_by_name
from quayline.operators.ranking import first_per_group, number_rows
from quayline.sources.workspace import materialize


def answer_from_graph(
    questions_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the nodes relevant to each ``question``, ranked by the late revenue on their connections.

    - If it mentions nodes (reported in ``about``), return their neighbors of the requested types. If no type is
      requested, return the connections among the mentioned nodes, falling back to all their neighbors.
    - If it mentions only types, return all connections between them or, for a single type, all its nodes.
    - If it mentions neither, return the node with the highest late revenue for each type.

    Suppliers and segments are connected ``via`` warehouses. A mentioned node with no connections yields a row with
    a null ``node_id``.
    """
    flows_df = _aggregate_late_revenue_flows(tables)
    connections_df = materialize(_build_connections(flows_df))
    nodes_df = _aggregate_node_totals(flows_df)
    question_types_df = materialize(
        questions_df.select("case_id", find_mentioned_types("question").alias("types"))
    )
    mentions_df = materialize(
        question_types_df.join(find_mentioned_nodes(questions_df, tables), "case_id")
    )
    unmatched_df = question_types_df.join(mentions_df, "case_id", "left_anti")
    types = F.col("types")
    late_revenue_desc = round_to_cents("late_revenue").desc()

    # "warehouse" sorts last among the types, so array_max selects it as about_type whenever it is mentioned.
    type_pairs_df = unmatched_df.where(F.size(types) > 1).select(
        "case_id",
        F.array_max(types).alias("about_type"),
        F.explode(types).alias("node_type"),
    )
    single_type_df = unmatched_df.where(F.size(types) == 1).select(
        "case_id", types[0].alias("node_type")
    )
    untyped_df = unmatched_df.where(F.size(types) == 0).select(
        "case_id", F.explode(F.lit(list(NODE_TYPE_PATTERNS))).alias("node_type")
    )
    answers_df = union_by_name(
        [
            _get_mentioned_node_connections(mentions_df, connections_df),
            type_pairs_df.join(
                connections_df.withColumn("about_type", get_node_type("about")),
                ["about_type", "node_type"],
            ),
            single_type_df.join(nodes_df, "node_type"),
            untyped_df.join(
                first_per_group(
                    nodes_df, ["node_type"], [late_revenue_desc, "node_id"]
                ),
                "node_type",
            ),
        ]
    ).select(
        "case_id",
        "about",
        "node_id",
        "node_type",
        "late_revenue",
        F.coalesce("via", F.array()).alias("via"),
    )
    return number_rows(
        answers_df, [late_revenue_desc, "node_id", "about"], ["case_id"]
    ).select("case_id", "rank", *answers_df.columns[1:])


def _get_mentioned_node_connections(
    mentions_df: DataFrame, connections_df: DataFrame
) -> DataFrame:
    requested_types_df = mentions_df.withColumn(
        "types", F.array_remove("types", get_node_type("about"))
    )
    neighbors_df = requested_types_df.join(connections_df, "about")
    untyped_df = neighbors_df.where(F.size("types") == 0)
    co_mentioned_df = untyped_df.join(
        mentions_df.selectExpr("case_id", "about AS node_id"),
        ["case_id", "node_id"],
        "left_semi",
    )
    matched_df = union_by_name(
        [
            neighbors_df.where(F.array_contains("types", F.col("node_type"))),
            co_mentioned_df.where("about < node_id"),
            untyped_df.join(co_mentioned_df, "case_id", "left_anti"),
        ]
    )
    return union_by_name(
        [matched_df, mentions_df.join(connections_df, "about", "left_anti")]
    )


def _aggregate_late_revenue_flows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate late revenue by supplier, warehouse and segment. This is the only scan of the order lines."""
    grouped_lines = join_customer_segment(tables).groupBy(
        *(NODE_COLUMNS[node_type] for node_type in NODE_TYPE_PATTERNS)
    )
    node_id_cols = (
        node_id(node_type, NODE_COLUMNS[node_type]).alias(node_type)
        for node_type in NODE_TYPE_PATTERNS
    )
    return materialize(
        grouped_lines.agg(late_sales().alias("late_revenue")).select(
            *node_id_cols, "late_revenue"
        )
    )


def _aggregate_node_totals(flows_df: DataFrame) -> DataFrame:
    exploded_df = flows_df.select(
        F.explode(F.array_compact(F.array(*NODE_TYPE_PATTERNS))).alias("node_id"),
        "late_revenue",
    )
    return exploded_df.groupBy(
        "node_id", get_node_type("node_id").alias("node_type")
    ).agg(_sum_late_revenue())


def _build_connections(flows_df: DataFrame) -> DataFrame:
    """Build each node's one-hop and two-hop connections. Two-hop connections use the second hop's late revenue."""
    supplier_edges_df, segment_edges_df = (
        flows_df.dropna(subset=[node_type, "warehouse"])
        .groupBy(F.col(node_type).alias("node_id"), "warehouse")
        .agg(_sum_late_revenue())
        for node_type in ("supplier", "segment")
    )
    connection_dfs = []
    for first_hop_df, second_hop_df in (
        (supplier_edges_df, segment_edges_df),
        (segment_edges_df, supplier_edges_df),
    ):
        connection_dfs += [
            first_hop_df.selectExpr("warehouse AS about", "node_id", "late_revenue"),
            first_hop_df.selectExpr(
                "node_id AS about", "warehouse AS node_id", "late_revenue"
            ),
            first_hop_df.selectExpr("node_id AS about", "warehouse")
            .join(second_hop_df, "warehouse")
            .groupBy("about", "node_id")
            .agg(
                _sum_late_revenue(),
                F.sort_array(F.collect_list("warehouse")).alias("via"),
            ),
        ]
    return union_by_name(connection_dfs).withColumn(
        "node_type", get_node_type("node_id")
    )


def _sum_late_revenue() -> Column:
    return F.sum("late_revenue").alias("late_revenue")
