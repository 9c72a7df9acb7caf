"""Build the entity graph from the fact tables. Customers appear only as segments, so no individual is identified."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import (
    ColumnOrName,
    as_column,
    is_set,
    percent_of,
    row_count,
)
from quayline.functions.sales import late_sales
from quayline.operators.combine import join_dimension, union_by_name

# Order line key column for each node type.
NODE_COLUMNS = {
    "supplier": "vendor_key",
    "warehouse": "warehouse_key",
    "segment": "segment",
    "product": "product_key",
    "region": "market_code",
}
# Target partition size when counting orders. Each task holds up to one aggregation entry per line and relation.
LINES_PER_TASK = 250_000


class Relation(NamedTuple):
    source: str
    name: str
    target: str

    @property
    def columns(self) -> list[str]:
        return [NODE_COLUMNS[self.source], NODE_COLUMNS[self.target]]


SUPPLIES = Relation("supplier", "SUPPLIES_WAREHOUSE", "warehouse")
ORDERS_FROM = Relation("segment", "ORDERS_FROM", "warehouse")
ORDER_RELATIONS = (
    SUPPLIES,
    ORDERS_FROM,
    Relation("segment", "BUYS", "product"),
    Relation("product", "SOURCED_FROM", "supplier"),
    Relation("warehouse", "SERVES", "region"),
)


@dataclass(frozen=True)
class EntityGraph:
    """A graph of ``nodes`` with late revenue and OTIF rates, and ``edges`` with late revenue and order counts."""

    nodes: DataFrame
    edges: DataFrame

    def node(self, node: str) -> DataFrame:
        return self.nodes.where(F.col("node_id") == node)

    def nodes_of_type(self, node_type: str) -> DataFrame:
        return self.nodes.where(F.col("node_type") == node_type)

    def edges_from(self, node: str) -> DataFrame:
        return self.edges.where(F.col("source_id") == node)

    def edges_into(self, node: str) -> DataFrame:
        return self.edges.where(F.col("target_id") == node)


def node_id(node_type: str, value: ColumnOrName) -> Column:
    """Return a node ID such as 'supplier:7', or null if ``value`` is null."""
    return F.concat(F.lit(f"{node_type}:"), as_column(value).cast("string"))


def get_node_type(node_id_col: ColumnOrName) -> Column:
    return F.substring_index(node_id_col, ":", 1)


def join_customer_segment(tables: Mapping[str, DataFrame]) -> DataFrame:
    return join_dimension(
        tables["fact_orders"],
        tables["dim_customer"],
        "customer_key",
        "segment",
        how="left",
    )


def links(lines_df: DataFrame, relation: Relation) -> DataFrame:
    """Aggregate one relation's edges by its two key columns, for queries that do not need the full graph."""
    grouped_lines = lines_df.dropna(subset=relation.columns).groupBy(*relation.columns)
    return grouped_lines.agg(
        late_sales().alias("late_revenue"), F.count_distinct("order_id").alias("orders")
    )


def build_graph(tables: Mapping[str, DataFrame]) -> EntityGraph:
    """Build the full graph, using one scan of the order lines for all order edges and another for all nodes."""
    inventory_warehouses_df = (
        tables["fact_inventory"].select("warehouse_key").dropna().distinct()
    )
    inventory_edges_df = inventory_warehouses_df.select(
        node_id("warehouse", "warehouse_key").alias("source_id"),
        F.lit("HOLDS").alias("rel"),
        node_id("inventory", "warehouse_key").alias("target_id"),
        F.lit(0.0).alias("late_revenue"),
        F.lit(0).alias("orders"),
    )
    min_partitions = tables["fact_orders"].count() // LINES_PER_TASK + 1
    return EntityGraph(
        _build_nodes(tables, inventory_edges_df),
        union_by_name(
            [
                _build_order_edges(join_customer_segment(tables), min_partitions),
                inventory_edges_df,
            ]
        ),
    )


def _build_order_edges(lines_df: DataFrame, min_partitions: int) -> DataFrame:
    """Build edges for all order relations. Partitioning by order makes distinct order counts additive across tasks."""
    key_cols = list(NODE_COLUMNS.values())
    partition_cols = ["order_id", "lot"]
    # Salt null order IDs to avoid skew. They are excluded from order counts, so they need not share a partition.
    salted_df = lines_df.withColumn(
        "lot", F.when(F.col("order_id").isNull(), F.xxhash64(*key_cols))
    )
    partitioned_df = salted_df.repartition(
        max(min_partitions, lines_df.sparkSession.sparkContext.defaultParallelism),
        *partition_cols,
    )
    endpoint_structs = (
        F.struct(
            *(
                F.when(F.lit(key in relation.columns), F.col(key)).alias(key)
                for key in key_cols
            )
        )
        for relation in ORDER_RELATIONS
    )
    edge_totals_df = (
        partitioned_df.select(
            *partition_cols,
            "net_sales",
            "is_late",
            F.inline(F.array(*endpoint_structs)),
        )
        .groupBy(*partition_cols, *key_cols)
        .agg(late_sales().alias("late_revenue"))
        .groupBy(*key_cols)
        .agg(
            F.sum("late_revenue").alias("late_revenue"),
            F.count("order_id").alias("orders"),
        )
    )
    # Key columns outside a row's relation are null, so at most one relation has two non-null endpoints.
    edge_exprs = []
    for relation in ORDER_RELATIONS:
        source_id, target_id = (
            node_id(node_type, NODE_COLUMNS[node_type])
            for node_type in (relation.source, relation.target)
        )
        edge = F.struct(
            source_id.alias("source_id"),
            F.lit(relation.name).alias("rel"),
            target_id.alias("target_id"),
        )
        edge_exprs.append(F.when(source_id.isNotNull() & target_id.isNotNull(), edge))
    edges_df = edge_totals_df.withColumn("edge", F.coalesce(*edge_exprs))
    return edges_df.where("edge IS NOT NULL").select("edge.*", "late_revenue", "orders")


def _build_nodes(
    tables: Mapping[str, DataFrame], inventory_edges_df: DataFrame
) -> DataFrame:
    """Build all nodes, aggregating by customer before the segment lookup to avoid a line-level join."""
    key_cols = [
        "customer_key" if column == "segment" else column
        for column in NODE_COLUMNS.values()
    ]
    grouped_lines = tables["fact_orders"].groupingSets(
        [[key] for key in key_cols], *key_cols
    )
    totals_df = grouped_lines.agg(
        late_sales().alias("late_revenue"),
        F.count_if(is_set("is_otif")).alias("otif"),
        row_count().alias("lines"),
    )
    order_nodes_df = join_dimension(
        totals_df, tables["dim_customer"], "customer_key", "segment", how="left"
    ).select(
        F.coalesce(*(node_id(*node_spec) for node_spec in NODE_COLUMNS.items())).alias(
            "node_id"
        ),
        "late_revenue",
        "otif",
        "lines",
    )
    inventory_nodes_df = inventory_edges_df.select(
        F.explode(F.array("source_id", "target_id")).alias("node_id"), "late_revenue"
    )
    return (
        union_by_name([order_nodes_df.where("node_id IS NOT NULL"), inventory_nodes_df])
        .groupBy("node_id", get_node_type("node_id").alias("node_type"))
        .agg(
            F.sum("late_revenue").alias("late_revenue"),
            percent_of(F.sum("otif"), F.sum("lines")).alias("otif_pct"),
        )
    )
