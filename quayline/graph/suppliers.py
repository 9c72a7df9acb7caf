"""Supplier analysis on the entity graph. Edges indicate exposure, not the cause of a delay."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import (
    round_to_cents,
    is_set,
    or_zero,
    percent_of,
    row_count,
)
from quayline.functions.sales import late_sales
from quayline.graph.build import (
    ORDERS_FROM,
    SUPPLIES,
    build_graph,
    join_customer_segment,
    links,
    node_id,
    get_node_type,
)
from quayline.operators.ranking import number_rows, top_n
from quayline.operators.traversal import find_shortest_paths

TOP_SUPPLIERS_LIMIT = 8


def rank_suppliers_by_late_revenue(
    orders_df: DataFrame, limit: int = TOP_SUPPLIERS_LIMIT
) -> DataFrame:
    """Return the top suppliers by late revenue, each with its warehouses in descending order of late revenue."""
    supplier_warehouse_df = (
        orders_df.where("vendor_key IS NOT NULL")
        .groupBy("vendor_key", "warehouse_key")
        .agg(
            late_sales().alias("late_there"),
            F.count_if(is_set("is_otif")).alias("otif_lines"),
            row_count().alias("lines"),
        )
    )
    warehouse_sort_key = F.when(
        F.col("warehouse_key").isNotNull(),
        F.struct(-round_to_cents("late_there"), "warehouse_key"),
    )
    suppliers_df = supplier_warehouse_df.groupBy("vendor_key").agg(
        F.sum("late_there").alias("late_revenue"),
        percent_of(F.sum("otif_lines"), F.sum("lines")).alias("otif_pct"),
        F.sort_array(F.collect_list(warehouse_sort_key))["warehouse_key"].alias(
            "warehouse_keys"
        ),
    )
    top_suppliers_df = top_n(
        suppliers_df, [round_to_cents("late_revenue").desc(), "vendor_key"], limit
    )
    return top_suppliers_df.select(
        "vendor_key", "rank", "late_revenue", "otif_pct", "warehouse_keys"
    )


def find_exposed_segments(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the segments that order from each supplier's warehouses, with their late revenue and order counts.

    Both hops are aggregated before the join, to supplier-warehouse and segment-warehouse grain respectively.
    """
    supplier_warehouse_df = (
        tables["fact_orders"].select(*SUPPLIES.columns).dropna().distinct()
    )
    return (
        supplier_warehouse_df.join(
            links(join_customer_segment(tables), ORDERS_FROM), "warehouse_key"
        )
        .groupBy("vendor_key", "segment")
        .agg(
            F.sum("late_revenue").alias("late_revenue"),
            F.sum("orders").alias("orders"),
            F.sort_array(F.collect_list("warehouse_key")).alias("via_warehouses"),
        )
    )


def rank_suppliers_per_warehouse(
    orders_df: DataFrame, warehouses_df: DataFrame
) -> DataFrame:
    """Rank each warehouse's suppliers by late revenue. A warehouse with no suppliers still yields one row."""
    sort_cols = [round_to_cents("late_revenue").desc(), "vendor_key"]
    ranked_df = number_rows(
        links(orders_df, SUPPLIES),
        sort_cols,
        by=["warehouse_key"],
        size="supplier_count",
    )
    return warehouses_df.join(ranked_df, "warehouse_key", "left").select(
        "warehouse_key",
        "vendor_key",
        "warehouse_name",
        "late_revenue",
        "orders",
        "rank",
        or_zero("supplier_count").alias("supplier_count"),
    )


def find_nodes_reachable_from_worst_supplier(
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Find shortest paths from the top supplier by late revenue, following only edges with positive late revenue."""
    late_edges_df = build_graph(tables).edges.where(round_to_cents("late_revenue") > 0)
    start_node_df = rank_suppliers_by_late_revenue(tables["fact_orders"], 1).select(
        node_id("supplier", "vendor_key").alias("node_id")
    )
    reachable_df = find_shortest_paths(late_edges_df, start_node_df)
    return reachable_df.select(
        "node_id", get_node_type("node_id").alias("node_type"), "hops", "via_node"
    )
