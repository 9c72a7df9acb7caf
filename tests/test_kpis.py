"""Check every KPI query against expected values calculated by hand from ``worked_example``."""

import math
import re
from datetime import date
from statistics import correlation

import pytest

from quayline.decisions.queries import value_at_stake
from quayline.kpis import queries
from quayline.kpis.dictionary import list_entries
from tests.support import (
    assert_same_rows,
    by_key,
    executed_plan,
    read_json,
    write_extracts,
)
from tests.worked_example import STAR_SCHEMA_TABLES

MARCH_1 = date(2017, 3, 1)
MARCH_4 = date(2017, 3, 4)
A_YEAR_EARLIER = date(2016, 3, 2)
MICRO = 1e-6

# Query name -> (columns to compare, expected rows). An empty string compares all columns.
EXPECTED = {
    "exec_kpis": ("", [(550 * MICRO, 33 * MICRO, 6, 2, 275, 75)]),
    "finance_growth": (
        "",
        [(2016, 0, 0, 0, None), (2017, 550 * MICRO, 33 * MICRO, 2, 550 * MICRO)],
    ),
    "late_revenue_share": ("", [(50 * MICRO, 100 / 11)]),
    "top_category_revenue": (
        "",
        [(1, "Tools", 500 * MICRO, 100), (2, "Toys", 50 * MICRO, 0)],
    ),
    "demand_weekly": (
        "",
        [
            (date(2016, 2, 29), "Toys", 2, 2016, 9, 0, 0, 1),
            (date(2017, 2, 27), "Tools", 1, 2017, 9, 9, 500, 2),
            (date(2017, 2, 27), "Toys", 2, 2017, 9, 3, 50, 1),
        ],
    ),
    "order_otif": ("orders otif_orders otif_pct perfect_order_pct", [(4, 1, 25, 25)]),
    "product_otif_intervals": (
        "product_key trials successes otif_rate",
        [(1, 2, 2, 1), (2, 2, 0, 0), (9, 1, 0, 0)],
    ),
    "warehouse_scorecard": (
        "",
        [(None, 1, 0, 30 * MICRO), (1, 2, 100, 500 * MICRO), (2, 2, 0, 120 * MICRO)],
    ),
    "service_root_cause": (
        "member line_count orders late_pct otif_pct revenue_m",
        [
            *(
                (member, 3, 2, 0, 100, 500 * MICRO)
                for member in ("North", "Tools", "A")
            ),
            *((member, 2, 2, 50, 0, 50 * MICRO) for member in ("South", "Toys", "C")),
        ],
    ),
    "logistics_kpis": ("", [(4, 75, 50, 50, 25, 60 * MICRO, 20, 0.055)]),
    "transport_mode_mix": (
        "",
        [
            ("FIR", 1, 25, 0, 30),
            ("SAM", 1, 25, 100, 0),
            ("SEC", 1, 25, 100, 20),
            ("STD", 1, 25, 0, 10),
        ],
    ),
    "carrier_scorecard": ("", [(1, 2, 0, 40, 6), (2, 1, 100, 20, 6)]),
    "procurement_kpis": ("", [(3, 160 * MICRO, 10.5, 100 / 3)]),
    "inventory_kpis": ("", [(4, 50, 1.5, 2, 180 * MICRO)]),
    "inventory_latest": ("", [(20170308, 80 * MICRO, 8, 50)]),
    "stockout_risk_ranking": (
        "rank product_key stockout_pct coverage_ratio unfilled_units",
        [(1, 1, 50, 1.5, 2), (2, 2, 50, None, 2)],
    ),
    "customer_ltv": (
        "",
        [
            (1, "Trade", 1, 150, MARCH_1, MARCH_1),
            (2, "Home", 1, 400, MARCH_4, MARCH_4),
            (3, None, 1, 0, A_YEAR_EARLIER, A_YEAR_EARLIER),
        ],
    ),
    "customer_retention_kpis": ("", [(3, 550 / 3, 200 / 3, 100 / 3)]),
    "customer_segmentation": (
        "",
        [
            (None, 1, 0, 0, 0),
            ("Home", 1, 400 * MICRO, 100, 0),
            ("Trade", 1, 150 * MICRO, 50, 50),
        ],
    ),
    "metric_dictionary": (
        "metric_id member value",
        [
            ("revenue", "all", 550 * MICRO),
            ("profit", "all", 33 * MICRO),
            ("margin", "all", 6),
            ("growth", "2016", 0),
            ("growth", "2017", 550 * MICRO),
            ("otif", "all", 25),
            ("perfect_order", "all", 25),
            ("fill_rate", "all", 75),
            ("inventory_turns", "all", 2),
            ("coverage", "all", 1.5),
            ("stockout_risk", "1", 50),
            ("stockout_risk", "2", 50),
            ("retention", "all", 200 / 3),
            ("churn", "all", 100 / 3),
            ("lifetime_value", "all", 550 / 3),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("worked"), **STAR_SCHEMA_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_kpi_query_returns_expected_rows(spark, folder, name):
    result_df, (columns, expected_rows) = (
        getattr(queries, name)(spark, folder),
        EXPECTED[name],
    )
    assert_same_rows(
        result_df.select(*columns.split() or result_df.columns).collect(), expected_rows
    )


def test_on_hand_histogram_covers_full_value_range(spark, folder):
    bins_df = queries.on_hand_histogram(spark, folder)
    assert [row[-1] for row in bins_df.orderBy(bins_df.columns[0]).collect()] == [
        2,
        *[0] * 19,
        1,
        *[0] * 18,
        1,
    ]


def test_lateness_correlates_with_shipping_days(spark, folder):
    result_values = [
        value
        for row in queries.order_correlations(spark, folder).collect()
        for value in row
    ]
    assert pytest.approx(correlation([0, 1, 0, 0], [2, 6, 1, 1])) in result_values


def test_late_sales_welch_test_uses_revenue_lines_with_non_null_sales(spark, tmp_path):
    late = {"is_revenue": 1, "is_late": 2}
    on_time = {"is_revenue": 1, "is_on_time": 1}
    sales = [
        (late, 1.0),
        (late, 3.0),
        (late, None),
        (on_time, 5.0),
        (on_time, 7.0),
        ({"is_late": 1}, 99.0),
    ]
    data_dir = write_extracts(
        tmp_path, fact_orders=[{**flags, "net_sales": value} for flags, value in sales]
    )
    stats_by_arm = by_key(queries.late_sales_welch_test(spark, data_dir), "arm")
    # Student's t-distribution has closed forms for one and two degrees of freedom.
    ci_margin = math.tan(0.475 * math.pi)
    p_value = 1 - math.sqrt(0.8)
    for arm, mean in {"late": 2, "on_time": 6}.items():
        expected = (
            arm,
            2,
            mean,
            math.sqrt(2),
            mean - ci_margin,
            mean + ci_margin,
            -math.sqrt(8),
            2,
            p_value,
            False,
        )
        assert tuple(stats_by_arm[arm]) == pytest.approx(expected)


def test_mode_ab_test_includes_only_warehouses_with_both_modes(spark, tmp_path):
    otif_flags = {
        (1, "STD"): [1, 1, 2, 0],
        (1, "SEC"): [1, 0, -1, None],
        (1, "FIR"): [1],
        (3, "STD"): [1],
    }
    otif_flags |= {
        (warehouse, mode): [1] for warehouse in (2, None) for mode in ("STD", "SEC")
    }
    shipments = [
        {"warehouse_key": warehouse, "mode_code": mode, "is_otif": flag}
        for (warehouse, mode), outcomes in otif_flags.items()
        for flag in outcomes
    ]
    result_df = queries.mode_otif_ab_test(
        spark, write_extracts(tmp_path, fact_shipments=shipments)
    )
    warehouse_stats = by_key(
        result_df.select(*"warehouse_key n_a n_b p_a p_b lift z p_value".split()),
        "warehouse_key",
    )
    assert sorted(warehouse_stats) == [1, 2]
    assert tuple(warehouse_stats[1]) == pytest.approx(
        (1, 4, 4, 0.75, 0.25, -0.5, math.sqrt(2), math.erfc(1))
    )
    assert tuple(warehouse_stats[2]) == pytest.approx((2, 1, 1, 1, 1, 0, 0, 1))


def test_kpi_bundle_scans_fact_orders_twice(spark, folder, scans):
    metric_rows = by_key(
        queries.kpi_bundle(spark, folder), "section", "period", "metric"
    )
    metric_keys = [
        ("executive", "all", "aov"),
        ("otif", "all", "orders"),
        ("growth", "2017", "orders"),
    ]
    assert [metric_rows[key].metric_value for key in metric_keys] == [275, 4, 2]
    assert len(scans("fact_orders")) == 2


def test_value_at_stake_scans_fact_orders_twice(spark, folder, scans):
    (row,) = value_at_stake(spark, folder).collect()
    columns = "revenue late_revenue late_profit otif_gap_pp expedite_freight unfilled_value ltv_at_risk yoy_delta_m"
    assert [row[name] for name in columns.split()] == pytest.approx(
        [550, 50, 5, 67, 30, 25, 550 / 3, 550 * MICRO]
    )
    assert len(scans("fact_orders")) == 2


def test_inventory_latest_pushes_down_date_filter(spark, folder):
    plan = executed_plan(queries.inventory_latest(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(date_key", plan)


def test_metric_dictionary_records_date_range_and_lists_entries_without_data(
    spark, tmp_path, folder
):
    queries.metric_dictionary(spark, folder, str(tmp_path))
    output = read_json(tmp_path / "dictionary.json")
    assert (output["window_start"], output["window_end"], len(output["rows"])) == (
        "2016-03-02",
        "2017-03-04",
        13,
    )
    entries = by_key(list_entries(spark), "metric_id")
    assert all(
        entries[name].limitations
        for name in ("revenue", "growth", "inventory_turns", "churn")
    )
    assert (entries["otif"].grain, entries["lifetime_value"].unit) == ("order", "USD")
    assert entries["margin"].assumptions == []
