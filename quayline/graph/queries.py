"""Graph queries over a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.graph import suppliers
from quayline.graph.answers import answer_from_graph
from quayline.graph.build import build_graph
from quayline.operators.concurrency import run_concurrently
from quayline.sources import files
from quayline.sources.stored import StoredTable
from quayline.sources.tables import open_tables, read_table
from quayline.sources.workspace import resolve_output_dir


def entity_graph_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the graph's ``nodes`` and ``edges`` under ``out_dir`` and return the edges."""
    graph = build_graph(open_tables(spark, data_dir))
    graph_dir = resolve_output_dir(spark, "entity_graph", out_dir)
    nodes_table, edges_table = (
        StoredTable(spark, files.join(graph_dir, name)) for name in ("nodes", "edges")
    )
    run_concurrently(
        spark,
        lambda: nodes_table.replace(graph.nodes),
        lambda: edges_table.replace(graph.edges),
    )
    return edges_table.read()


def entity_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every graph node with its type, late revenue and line-level OTIF rate."""
    return build_graph(open_tables(spark, data_dir)).nodes


def suppliers_responsible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 8 suppliers by late revenue and the warehouses they supply."""
    return suppliers.rank_suppliers_by_late_revenue(
        read_table(spark, data_dir, "fact_orders")
    )


def supplier_disruption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer segments exposed to a disruption at each supplier."""
    return suppliers.find_exposed_segments(open_tables(spark, data_dir))


def warehouse_supplier_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each warehouse's suppliers by late revenue."""
    tables = open_tables(spark, data_dir)
    return suppliers.rank_suppliers_per_warehouse(
        tables["fact_orders"], tables["dim_warehouse"]
    )


def supplier_graph_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes reachable from the top supplier by late revenue, following edges with late revenue."""
    return suppliers.find_nodes_reachable_from_worst_supplier(
        open_tables(spark, data_dir)
    )


def graph_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers, segments and warehouses relevant to each graph test question."""
    tables = open_tables(spark, data_dir)
    return answer_from_graph(tables["graph_questions"], tables)
