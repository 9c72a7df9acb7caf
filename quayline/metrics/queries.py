"""Entry points for running the metric layer's standard reports on a directory of extracts.

``between`` limits a report to a date range. Only that range and its comparison periods are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.metrics import reports
from quayline.metrics.catalogue import METRICS
from quayline.metrics.evaluation import Filters, MetricSelection, evaluate_by_dimension
from quayline.metrics.reports import Days
from quayline.metrics.security import summarize_visibility
from quayline.metrics.variants import Pick
from quayline.metrics.vendor_months import vendor_months
from quayline.sources.tables import open_tables, read_table

DASHBOARD_METRICS = {
    "revenue": "revenue",
    "profit": "profit",
    "order_volume": "order_volume",
    "reliability": "vendor_reliability",
    "sla_rate": "vendor_sla_rate",
    "revenue_share": "revenue_share",
}
DASHBOARD_DIMENSIONS = (
    "market region vendor carrier mode warehouse category abc_class segment".split()
)


def sales_metrics(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return sales, discount, profit, volume and per-order and per-customer averages by month and warehouse."""
    return reports.SALES.run(open_tables(spark, data_dir), between=between)


def cost_to_serve_metrics(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return cost to serve and lost sales by month and warehouse."""
    return reports.COST_TO_SERVE.run(open_tables(spark, data_dir), between=between)


def working_capital_metrics(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return working capital and cash conversion cycle metrics by month and warehouse."""
    return reports.WORKING_CAPITAL.run(open_tables(spark, data_dir), between=between)


def order_risk_metrics(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return cancellation, fraud, pending payment, backlog and return metrics by month and warehouse."""
    return reports.ORDER_RISK.run(open_tables(spark, data_dir), between=between)


def health_score(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return a composite score of service, fill rate, margin, stockouts and vendor SLA by month and warehouse."""
    return reports.HEALTH.run(open_tables(spark, data_dir), between=between)


def revenue_time_intelligence(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return monthly revenue by warehouse with prior-period, year-to-date and rolling comparisons."""
    return reports.REVENUE_OVER_TIME.run(open_tables(spark, data_dir), between=between)


def active_customer_windows(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return exact distinct customer counts by month and market for prior, year-to-date and rolling windows."""
    return reports.CUSTOMERS_OVER_TIME.run(
        open_tables(spark, data_dir), between=between
    )


def delivery_service_metrics(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return delivery rates and lead-time statistics by order month and warehouse."""
    return reports.DELIVERY_SERVICE.run(open_tables(spark, data_dir), between=between)


def route_performance(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return service metrics, costs and a score for each lane (warehouse, destination region and shipping mode)."""
    return reports.ROUTES.run(open_tables(spark, data_dir), between=between)


def sustainability_metrics(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return emissions, mode shares and projected emissions with less air freight by month and warehouse."""
    return reports.SUSTAINABILITY.run(open_tables(spark, data_dir), between=between)


def capacity_strain(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return the ratio of mean to median daily shipment volume by month and warehouse."""
    return reports.CAPACITY.run(open_tables(spark, data_dir), between=between)


def date_role_volumes(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return monthly shipment and purchase totals by order date and by ship or promised date."""
    return reports.DATE_ROLES.run(open_tables(spark, data_dir), between=between)


def inventory_position(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return closing stock levels and stock movements by month and warehouse."""
    return reports.INVENTORY_POSITION.run(open_tables(spark, data_dir), between=between)


def dead_stock_mix(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return the dead, slow-moving and fast-moving shares of stock value by month and warehouse."""
    return reports.DEAD_STOCK.run(open_tables(spark, data_dir), between=between)


def demand_variability(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return the mean, standard deviation and coefficient of variation of daily demand by product."""
    return reports.DEMAND_VARIABILITY.run(open_tables(spark, data_dir), between=between)


def vendor_scorecard(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Score and rank vendors on reliability, quality, risk and margin."""
    return reports.VENDOR_SCORECARD.run(open_tables(spark, data_dir), between=between)


def vendor_concentration(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return the revenue shares of the top vendor, preferred vendors and class A products by month and warehouse."""
    return reports.VENDOR_CONCENTRATION.run(
        open_tables(spark, data_dir), between=between
    )


def procurement_metrics(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return spend, on-time rate, price variance and receipts versus demand by vendor."""
    return reports.PROCUREMENT.run(open_tables(spark, data_dir), between=between)


def inventory_turnover(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Return inventory turnover, days of supply and gross margin return on inventory (GMROI) by year and product."""
    turnover_df = reports.TURNOVER.run(open_tables(spark, data_dir), between=between)
    return turnover_df.select(
        F.year("year_start").alias("calendar_year"), *turnover_df.columns[1:]
    )


def revenue_variance_view(
    spark: SparkSession, data_dir: str, between: Days | None = None
) -> DataFrame:
    """Compare monthly net revenue, gross sales and returns with the prior year and the revenue target."""
    return reports.variance_by_basis(open_tables(spark, data_dir), between=between)


def metric_explorer(
    spark: SparkSession,
    data_dir: str,
    metrics: MetricSelection = DASHBOARD_METRICS,
    dimensions: Sequence[str] = DASHBOARD_DIMENSIONS,
    filters: Filters | None = None,
    between: Days | None = None,
) -> DataFrame:
    """Evaluate the selected metrics by each dimension separately. Defaults match the dashboard's selectors."""
    return evaluate_by_dimension(
        open_tables(spark, data_dir),
        metrics,
        dimensions,
        filters=filters,
        between=between,
    )


def metric_catalogue(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("site",),
    period: str | None = "year",
    filters: Filters | None = None,
    variant: str = "current",
    basis: str = "net",
    view: str = "actual",
    between: Days | None = None,
) -> DataFrame:
    """Evaluate all catalogue metrics in long format for the given grouping, filters, period variant, basis and view."""
    metric_specs = {name: Pick(name, variant, basis, view) for name in METRICS}
    return reports.evaluate_long_format(
        open_tables(spark, data_dir), metric_specs, by, period, filters, between
    )


def vendor_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each vendor's volume, reliability, quality and risk."""
    return vendor_months(read_table(spark, data_dir, "fact_orders"))


def row_level_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, order count and revenue visible to each user in each role."""
    tables = open_tables(spark, data_dir)
    return summarize_visibility(tables["fact_orders"], tables["dim_warehouse"])
