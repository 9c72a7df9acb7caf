import re

import pytest

from quayline.graph import queries
from quayline.graph.answers import answer_from_graph
from quayline.graph.build import build_graph
from quayline.sources.stored import StoredTable
from quayline.sources.tables import open_tables
from tests.support import (
    executed_plan,
    make_df,
    make_star_tables,
    values,
    write_extracts,
)

# Expected answer rows for each question, in rank order: (subject node, related node, late revenue).
EXPECTED_ANSWERS = {
    "Which customers are hit if supplier 1 is disrupted?": [
        ("supplier:1", "segment:Home: office", 70),
        ("supplier:1", "segment:Trade", 50),
    ],
    "  CUSTOMERS of\tVENDOR 2? ": [("supplier:2", "segment:Home: office", 70)],
    "Which warehouses depend on suppliers 2 and 3?": [
        ("supplier:2", "warehouse:20", 40),
        ("supplier:3", "warehouse:30", 0),
    ],
    "Which sites does émile & sons feed?": [
        ("supplier:2", "warehouse:20", 40),
        ("supplier:3", "warehouse:30", 0),
    ],
    "Which suppliers feed Dock, Gate 2?": [
        ("warehouse:20", "supplier:2", 40),
        ("warehouse:20", "supplier:1", 30),
    ],
    "Which suppliers are behind late trade orders?": [
        ("segment:Trade", "supplier:1", 50)
    ],
    "How is supplier 1 linked to dock gate 2?": [("supplier:1", "warehouse:20", 30)],
    "Where do the late dollars of vendor 2 land?": [
        ("supplier:2", "segment:Home: office", 70),
        ("supplier:2", "warehouse:20", 40),
    ],
    "Who is hit if supplier 99 stops?": [("supplier:99", None, None)],
    "List each warehouse with its suppliers.": [
        ("warehouse:10", "supplier:1", 50),
        ("warehouse:20", "supplier:2", 40),
        ("warehouse:20", "supplier:1", 30),
        ("warehouse:30", "supplier:3", 0),
    ],
    "Which SUPPLIERS are late?": [
        (None, "supplier:1", 80),
        (None, "supplier:2", 40),
        (None, "supplier:3", 0),
    ],
    "": [
        (None, "supplier:1", 80),
        (None, "segment:Home: office", 70),
        (None, "warehouse:20", 70),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the graph test extracts and return their directory.

    Supplier 1 has the most late revenue and supplies two warehouses. Supplier 3 is never late,
    and one order line is all nulls.
    """
    columns = ("vendor_key", "warehouse_key", "customer_key", "net_sales", "is_late")
    order_lines = [
        (1, 10, 7, 50.0, 1),
        (1, 20, 8, 30.0, 2),
        (2, 20, 8, 40.0, 1),
        (3, 30, 9, 99.0, 0),
        (None,) * 5,
    ]
    # All names are fictitious.
    customers = [
        {"customer_key": 7, "segment": "Trade", "customer_name": "Pat Example"}
    ] * 2
    return write_extracts(
        tmp_path_factory.mktemp("graph"),
        fact_orders=[dict(zip(columns, line)) for line in order_lines],
        fact_inventory=[{"warehouse_key": key} for key in (10, 40, None)],
        dim_customer=[*customers, {"customer_key": 8, "segment": "Home: office"}],
        dim_vendor=[
            {"vendor_key": 1},
            *({"vendor_key": key, "vendor_name": "Émile & Sons"} for key in (2, 3)),
        ],
        dim_warehouse=[{"warehouse_key": 20, "warehouse_name": "Dock, Gate 2"}],
        graph_questions=[
            {"case_id": question, "question": question} for question in EXPECTED_ANSWERS
        ],
    )


def test_stored_nodes_match_edge_endpoints_and_exclude_customer_names(
    spark, tmp_path, folder
):
    edges_df = queries.entity_graph_build(spark, folder, str(tmp_path))
    node_ids = values(StoredTable(spark, str(tmp_path / "nodes")).read(), "node_id")
    assert set(node_ids) == {
        endpoint
        for edge in values(edges_df, "source_id", "target_id")
        for endpoint in edge
    }
    assert "Pat" not in " ".join(node_ids)


def test_partition_count_scales_with_input_without_double_counting_orders(
    spark, monkeypatch
):
    monkeypatch.setattr("quayline.graph.build.LINES_PER_TASK", 2)
    base_line = {"vendor_key": 1, "warehouse_key": 10, "net_sales": 1.0, "is_late": 1}
    order_lines = [
        {**base_line, "order_id": order_id, "product_key": key}
        for order_id in (*range(99), None)
        for key in (5, 5, 6)
    ]
    edges_df = build_graph(make_star_tables(spark, fact_orders=order_lines)).edges
    assert values(edges_df, "source_id", "target_id", "late_revenue", "orders") == [
        ("product:5", "supplier:1", 200.0, 99),
        ("product:6", "supplier:1", 100.0, 99),
        ("supplier:1", "warehouse:10", 300.0, 99),
    ]
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*order_id[^)]*, (\d+)\)", executed_plan(edges_df)
    )
    assert min(map(int, partition_counts)) > 150


def test_node_and_edge_lookups(spark, folder):
    graph = build_graph(open_tables(spark, folder))
    assert values(graph.node("supplier:1"), "late_revenue", "otif_pct") == [(80.0, 0.0)]
    assert values(graph.nodes_of_type("inventory"), "node_id") == [
        "inventory:10",
        "inventory:40",
    ]
    assert values(graph.edges_from("supplier:1"), "target_id") == [
        "warehouse:10",
        "warehouse:20",
    ]
    assert values(graph.edges_into("warehouse:10"), "source_id") == [
        "segment:Trade",
        "supplier:1",
    ]


def test_traversal_follows_only_edges_with_late_revenue(spark, folder):
    assert values(
        queries.supplier_graph_reach(spark, folder),
        "hops",
        "node_id",
        "node_type",
        "via_node",
    ) == [
        (0, "supplier:1", "supplier", None),
        (1, "warehouse:10", "warehouse", "supplier:1"),
        (1, "warehouse:20", "warehouse", "supplier:1"),
        (2, "segment:Home: office", "segment", "warehouse:20"),
        (2, "segment:Trade", "segment", "warehouse:10"),
        (2, "supplier:2", "supplier", "warehouse:20"),
    ]


def test_questions_return_relevant_nodes(spark, folder):
    rows = queries.graph_question_answers(spark, folder).orderBy("rank").collect()
    answers_by_question = {}
    for row in rows:
        answers_by_question.setdefault(row.case_id, []).append(
            (row.about, row.node_id, row.late_revenue)
        )
    assert answers_by_question == EXPECTED_ANSWERS
    assert {tuple(row.via) for row in rows if row.about == "segment:Trade"} == {
        ("warehouse:10",)
    }


def test_dependency_question_covers_all_warehouses(spark):
    tables = make_star_tables(
        spark,
        fact_orders=[
            {"vendor_key": key % 3, "warehouse_key": key % 20} for key in range(60)
        ],
    )
    questions_df = make_df(
        spark,
        "case_id string, question string",
        [("q", "Which suppliers does each site depend on?")],
    )
    assert answer_from_graph(questions_df, tables).count() == 60
