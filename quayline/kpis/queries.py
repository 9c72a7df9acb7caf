"""KPI queries over a directory of extracts. Queries that produce a report write it under ``out_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.kpis import (
    customers,
    dictionary,
    experiments,
    finance,
    inventory,
    logistics,
    service,
    views,
)
from quayline.operators.quantiles import histogram
from quayline.sources import files
from quayline.sources.reports import collect_records, write_snapshot, write_summary
from quayline.sources.tables import open_tables, read_table
from quayline.sources.workspace import resolve_output_dir


def exec_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall revenue, profit, margin, order count, average order value and line-level OTIF."""
    return finance.executive_summary(read_table(spark, data_dir, "fact_orders"))


def finance_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and order count per calendar year."""
    return finance.yearly_growth(read_table(spark, data_dir, "fact_orders"))


def late_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from late lines and its share of total revenue."""
    return finance.late_revenue_pool(read_table(spark, data_dir, "fact_orders"))


def top_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by revenue, with their OTIF rates."""
    tables = open_tables(spark, data_dir)
    return finance.get_top_categories(tables["fact_orders"], tables["dim_product"])


def demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per week, category and warehouse."""
    tables = open_tables(spark, data_dir)
    return finance.weekly_demand(tables["fact_orders"], tables["dim_product"])


def order_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-level OTIF and perfect-order rates. An order qualifies only if all of its lines do."""
    return service.order_service(read_table(spark, data_dir, "fact_orders"))


def product_otif_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's OTIF rate with a Wilson confidence interval, which is suitable for small samples."""
    return service.compute_product_otif(read_table(spark, data_dir, "fact_orders"))


def warehouse_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, line-level OTIF and net sales per warehouse key."""
    return service.compute_warehouse_metrics(read_table(spark, data_dir, "fact_orders"))


def service_root_cause(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return late and OTIF rates broken down by warehouse, category and ABC class."""
    tables = open_tables(spark, data_dir)
    breakdowns = service.compute_service_breakdowns(
        tables["fact_orders"], tables["dim_warehouse"], tables["dim_product"]
    )
    return write_snapshot(
        breakdowns, resolve_output_dir(spark, "service_root_cause", out_dir)
    )


def logistics_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide shipment service rates, freight cost and emissions."""
    return logistics.network_logistics(read_table(spark, data_dir, "fact_shipments"))


def transport_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment share, late rate and freight cost for each transport mode."""
    return logistics.mode_mix(read_table(spark, data_dir, "fact_shipments"))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment count, late rate, freight cost and delay cost for each carrier."""
    return logistics.compute_carrier_metrics(
        read_table(spark, data_dir, "fact_shipments")
    )


def procurement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide purchase spend, mean SLA lead time and on-time receipt rate."""
    return logistics.purchasing_summary(read_table(spark, data_dir, "fact_procurement"))


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout rate, coverage, turns proxy and stock value over all snapshots."""
    return inventory.stock_summary(read_table(spark, data_dir, "fact_inventory"))


def inventory_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock totals for the latest snapshot date."""
    return inventory.latest_stock(read_table(spark, data_dir, "fact_inventory"))


def stockout_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by stockout rate."""
    tables = open_tables(spark, data_dir)
    return inventory.rank_stockouts(tables["fact_inventory"], tables["dim_product"])


def on_hand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of on-hand units with 40 equal-width bins."""
    return histogram(
        read_table(spark, data_dir, "fact_inventory"), "on_hand_units", bins=40
    )


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, lifetime revenue, and first and last order dates."""
    tables = open_tables(spark, data_dir)
    return customers.lifetime_values(tables["fact_orders"], tables["dim_customer"])


def customer_retention_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean lifetime value, 90-day retention rate and 180-day churn rate."""
    tables = open_tables(spark, data_dir)
    return customers.retention_summary(tables["fact_orders"], tables["dim_customer"])


def customer_segmentation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the size, revenue and service levels of each customer segment."""
    tables = open_tables(spark, data_dir)
    segments = customers.build_segment_profiles(
        tables["fact_orders"], tables["dim_customer"]
    )
    return write_snapshot(
        segments, resolve_output_dir(spark, "customer_segmentation", out_dir)
    )


def order_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the correlations of service flags with shipping days, profit and discount."""
    correlations = experiments.compute_service_correlations(
        read_table(spark, data_dir, "fact_orders")
    )
    return write_summary(
        correlations,
        files.join(
            resolve_output_dir(spark, "order_correlations", out_dir),
            "correlations.json",
        ),
    )


def late_sales_welch_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test whether late and on-time lines differ in mean net sales, then write and return the result."""
    result = experiments.compare_late_sales(read_table(spark, data_dir, "fact_orders"))
    return write_summary(
        result,
        files.join(
            resolve_output_dir(spark, "late_sales_welch_test", out_dir),
            "welch_test.json",
        ),
    )


def mode_otif_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether standard and second-class shipments differ in OTIF rate within each warehouse."""
    return experiments.compare_modes(
        read_table(spark, data_dir, "fact_shipments"), "STD", "SEC"
    )


def kpi_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard metrics in long format and register each section as a ``kpi_<section>`` temp view."""
    return views.build_dashboard_metrics(open_tables(spark, data_dir))


def metric_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the metric dictionary with the date range covered, and return its entries with their current values."""
    tables = open_tables(spark, data_dir)
    path = files.join(
        resolve_output_dir(spark, "dictionary", out_dir), "dictionary.json"
    )
    (date_range,) = collect_records(finance.get_order_date_range(tables["fact_orders"]))
    write_summary(dictionary.list_entries(spark), path, lambda _: date_range)
    return dictionary.with_current_values(spark, tables)
