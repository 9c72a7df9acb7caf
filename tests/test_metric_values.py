"""Check every metric against an expected value calculated by hand from ``worked_example`` for March 1-10, 2017."""

import math
from datetime import date

import pytest

from quayline.metrics import queries, reports
from quayline.metrics.catalogue import METRICS, Alias
from quayline.sources.tables import open_tables
from tests.support import by_key, make_star_tables, write_extracts
from tests.worked_example import STAR_SCHEMA_TABLES

TEN_DAYS = (date(2017, 3, 1), date(2017, 3, 10))
# Baseline for year-over-year metrics: a second prior-year order, this one with revenue.
EARLIER_SALE = {
    "order_id": 6,
    "order_date_key": 20160310,
    "is_revenue": 1,
    "net_sales": 500.0,
    "line_profit": 66.0,
}
LEAD_TIME_STD = math.sqrt(7)
VENDOR_RISK = 0.5 * 2 / 3 + 0.15 * LEAD_TIME_STD / 6

EXECUTIVE = {
    "revenue": 550,
    "revenue_share": 1,
    "gross_sales": 600,
    "discount": 50,
    "discount_rate": 50 / 600,
    "profit": 33,
    "margin": 0.06,
    "cogs": 517,
    "order_volume": 2,
    "order_lines": 4,
    "units_sold": 12,
    "aov": 275,
    "asp": 550 / 12,
    "active_customers": 2,
    "revenue_per_customer": 275,
    "profit_per_order": 16.5,
    "return_value": 33,
    "return_units": 3,
    "return_orders": 2,
    "fraud_value": 0,
    "freight": 60,
    "delay_cost": 12,
    "cost_to_serve": 155,
    "cost_to_serve_rate": 155 / 550,
    "contribution": -27,
    "lost_sales": 25,
    "total_cost": 647,
    "receivables": 400,
    "payables": 40,
    "working_capital": 440,
    "working_capital_days": 8,
    "inventory_days": 900 / 517,
    "dso": 400 / 55,
    "dpo": 400 / 517,
    "cash_cycle": 400 / 55 + 500 / 517,
    "revenue_yoy_rate": 0.1,
    "profit_yoy_rate": -0.5,
    "order_volume_yoy_rate": 0,
    "revenue_yoy_label": "+10.0%",
    "profit_yoy_label": "-50.0%",
    "order_volume_yoy_label": "0.0%",
    "revenue_target": 525,
    "revenue_vs_target": 550 / 525,
    "at_risk_revenue": 450,
    "otif_rate": 2 / 3,
    "on_time_rate": 2 / 3,
    "perfect_order_rate": 1 / 3,
    "fill_rate": 12 / 14,
    "stockout_rate": 1 / 3,
    "vendor_sla_rate": 1,
    "health_score": 20 + 20 / 3 + 15 * 12 / 14 + 7.5 + 20 / 3 + 10,
}
SUPPLY_CHAIN = {
    "in_full_rate": 2 / 3,
    "line_fill_rate": 1,
    "perfect_revenue": 400,
    "stockout_events": 1,
    "service_level": 2 / 3,
    "turnover": 517 / 90,
    "annual_turnover": 36.5 * 517 / 90,
    "weeks_of_supply": 900 / 517 / 7,
    "gmroi": 33 / 90,
    "backorder_units": 2,
    "backorder_value": 20,
    "backorder_rate": 0.2,
    "lead_time": 3,
    "lead_time_median": 2,
    "lead_time_variance": 7,
    "lead_time_std": LEAD_TIME_STD,
    "scheduled_lead_time": 2,
    "late_rate": 2 / 3,
    "advance_rate": 1 / 3,
    "predicted_late_rate": 2 / 3,
    "late_line_rate": 0.25,
    "cancel_rate": 0,
    "on_hold_rate": 0.5,
    "processing_rate": 0.5,
    "backlog": 2,
    "selling_days": 2,
    "daily_units_mean": 6,
    "daily_units_std": math.sqrt(8),
    "demand_cv": math.sqrt(8) / 6,
}
VENDOR = {
    "vendor_reliability": 1,
    "vendor_perfect_order_rate": 0.5,
    "vendor_defect_rate": 0,
    "vendor_quality": 1,
    "vendor_return_rate": 1,
    "vendor_lead_time": 2.5,
    "vendor_risk": VENDOR_RISK,
    "vendor_score": 40 + 25 + 20 * (1 - VENDOR_RISK) + 7.5,
    "vendor_score_rank": 1,
    "vendor_count": 2,
    "top_vendor_share": 10 / 11,
    "preferred_share": 10 / 11,
    "single_source_share": 0.5,
    "price_variance": (12 - 10) * 8 + (0 - 4) * 3,
    "receipts_vs_demand": 1,
}
LOGISTICS = {
    "shipment_volume": 3,
    "orders_shipped": 2,
    "freight_shipped": 60,
    "cost_per_shipment": 20,
    "cost_per_unit": 5,
    "distance_km": 600,
    "cost_per_km": 0.1,
    "freight_share_of_sales": 60 / 550,
    "delay_rate": 1 / 3,
    "avg_delay_days": 0.75,
    "failed_delivery_rate": 1 / 3,
    "route_score": 40 + 25 * 2 / 3 + 6,
    "mode_mix": 1,
    "same_day_on_time_rate": 0,
    "first_class_on_time_rate": 1,
    "second_class_on_time_rate": 0,
    "standard_class_on_time_rate": 1,
    "expedite_rate": 2 / 3,
    "countries_served": 1,
    "regions_served": 2,
    "billing_countries": 3,
}
WAREHOUSING = {
    "on_hand_value": 80,
    "on_hand_units": 8,
    "safety_stock_units": 4,
    "reorder_point_units": 7,
    "avg_inventory": 90,
    "unfilled_value": 25,
    "unfilled_units": 2,
    "receipts_units": 9,
    "issues_units": 10,
    "throughput_units": 12,
    "median_daily_volume": 1.5,
    "capacity_strain": 0.2,
    "utilization": 0.5,
    "turns_vs_target": 36.5 * 517 / 90 / 8,
    "slow_mover_share": 0.25,
    "fast_mover_share": 0.75,
    "class_a_share": 10 / 11,
    "dead_products": 1,
    "dead_stock_share": 0.25,
    "inventory_quality": 0.75,
}
RISK = {
    "return_rate": 0.5,
    "fraud_rate": 0,
    "pending_rate": 0.5,
    "complete_rate": 0,
    "cash_rate": 0.5,
    "transfer_rate": 0.5,
    "exception_count": 1,
    "exception_rate": 0.5,
    "sla_breaches": 2,
    "cost_of_returns": 53,
    "cost_of_stockout": 26.5,
    "total_cost_rate": 647 / 550,
}
PROCUREMENT = {
    "po_spend": 160,
    "po_value_promised": 120,
    "po_lines": 3,
    "po_count": 2,
    "spend_per_po": 80,
    "po_cycle_time": 10.5,
    "po_on_time_rate": 1 / 3,
    "po_ordered_units": 15,
    "po_received_units": 11,
    # Snapshots are taken at month end, so none fall within this date range.
    "vendor_snapshot_reliability": None,
    "vendor_snapshot_risk": None,
}
SUSTAINABILITY = {
    "co2_kg": 55,
    "co2_tonnes": 0.055,
    "co2_per_shipment": 55 / 3,
    "co2_intensity": 0.1,
    "air_share": 1 / 3,
    "ground_share": 1 / 3,
    "sustainability_score": 50 / 3 + 15 + 20 / 3,
    "co2_if_shifted": 55 * 0.85,
}
EXPECTED = (
    EXECUTIVE
    | SUPPLY_CHAIN
    | VENDOR
    | LOGISTICS
    | WAREHOUSING
    | RISK
    | PROCUREMENT
    | SUSTAINABILITY
)
EXPECTED |= {
    name: EXPECTED[entry.metric]
    for name, entry in METRICS.items()
    if isinstance(entry, Alias)
}
MONTHLY_REPORTS = {
    name: report
    for name, report in vars(reports).items()
    if isinstance(report, reports.Report)
    and (list(report.by), report.period) == (["site"], "month")
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = STAR_SCHEMA_TABLES | {
        "fact_orders": [*STAR_SCHEMA_TABLES["fact_orders"], EARLIER_SALE]
    }
    return write_extracts(tmp_path_factory.mktemp("worked"), **tables)


def test_every_metric_has_expected_value_and_metadata(spark, folder):
    rows = by_key(
        queries.metric_catalogue(spark, folder, by=[], period=None, between=TEN_DAYS),
        "metric",
    )
    actual = {name: row.metric_text or row.metric_value for name, row in rows.items()}
    assert actual == pytest.approx(EXPECTED)
    assert all(row.unit and row.definition for row in rows.values())
    assert (rows["dso"].unit, rows["vendor_spend"].unit) == ("days", "USD")


def test_report_without_date_range_includes_undated_and_earlier_lines(spark, folder):
    rates = dict.fromkeys(["cancel_rate", "fraud_rate", "complete_rate"], 0.2)
    expected = {
        **rates,
        "vendor_defect_rate": 0.4,
        "fraud_value": 70,
        "lost_sales": 125,
        "line_fill_rate": 5 / 7,
    }
    expected |= {
        "vendor_snapshot_reliability": 1 / 3,
        "vendor_snapshot_risk": (0.025 / math.sqrt(3) + 0.5 + 0.25) / 3,
    }
    (row,) = (
        reports.Report(list(expected), by=[], period=None)
        .run(open_tables(spark, folder))
        .collect()
    )
    assert row.asDict() == pytest.approx(expected)


@pytest.mark.parametrize("name", MONTHLY_REPORTS)
def test_monthly_report_columns_match_expected_values(spark, name):
    report = MONTHLY_REPORTS[name]
    single_site_tables = make_star_tables(
        spark,
        **{
            table: [row | {"warehouse_key": 1} for row in STAR_SCHEMA_TABLES[table]]
            for table in STAR_SCHEMA_TABLES
        }
    )
    (row,) = report.run(single_site_tables, between=TEN_DAYS).collect()
    metrics_by_column = dict(
        (column, column) if isinstance(column, str) else column
        for column in report.columns
    )
    expected = {
        column: EXPECTED[metric]
        for column, metric in metrics_by_column.items()
        if isinstance(metric, str)
    }
    assert (row.month_start, row.warehouse_key) == (date(2017, 3, 1), 1)
    assert {column: row[column] for column in expected} == pytest.approx(expected)


def test_monthly_report_is_filtered_to_date_range(spark, folder):
    rows = by_key(
        queries.sales_metrics(
            spark, folder, between=(date(2017, 3, 1), date(2017, 3, 3))
        ),
        "warehouse_key",
    )
    assert {
        warehouse_key: (row.month_start, row.revenue)
        for warehouse_key, row in rows.items()
    } == {
        1: (date(2017, 3, 1), 100),
        2: (date(2017, 3, 1), 50),
    }
