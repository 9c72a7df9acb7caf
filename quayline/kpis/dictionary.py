"""Dictionary of governed business metrics, with their definitions, assumptions and limitations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.kpis.views import KpiViewCache
from quayline.operators.combine import union_by_name
from quayline.sources.literals import literal_frame


class MetricEntry(NamedTuple):
    """A metric definition. Values come from ``column`` of a KPI ``view``, for the whole extract or per ``member``."""

    metric_id: str
    domain: str
    view: str
    column: str
    unit: str
    definition: str
    assumptions: Sequence[str] = ()
    limitations: Sequence[str] = ()
    grain: str = "extract total"
    member: str | None = None


_REVENUE_LINES_NOTE = "Only lines flagged as revenue count, which leaves out canceled and fraudulent ones."
_RECENCY_NOTE = (
    "Days are counted back from the newest order in the extract, not from today."
)

METRIC_ENTRIES = (
    MetricEntry(
        "revenue",
        "finance",
        "kpi_executive",
        "revenue_m",
        "USD millions",
        "Sales after discounts.",
        assumptions=[_REVENUE_LINES_NOTE],
        limitations=[
            "Returns are not taken off.",
            "A line that was delivered twice counts twice until it is staged.",
        ],
    ),
    MetricEntry(
        "profit",
        "finance",
        "kpi_executive",
        "profit_m",
        "USD millions",
        "The profit that the order system records on each line, added up.",
        assumptions=[_REVENUE_LINES_NOTE],
        limitations=["Freight, delay costs and returns are not taken off."],
    ),
    MetricEntry(
        "margin",
        "finance",
        "kpi_executive",
        "margin_pct",
        "percent",
        "Profit as a share of revenue.",
    ),
    MetricEntry(
        "growth",
        "finance",
        "kpi_growth",
        "revenue_m",
        "USD millions",
        "Revenue by the calendar year of the order.",
        assumptions=["Lines without a valid order date belong to no year."],
        limitations=["The first and last year may be covered only in part."],
        grain="calendar_year",
        member="calendar_year",
    ),
    MetricEntry(
        "otif",
        "operations",
        "kpi_otif",
        "otif_pct",
        "percent",
        "The share of orders that arrived on time and in full.",
        assumptions=[
            "One line that falls short fails its whole order.",
            "Canceled lines count like any other.",
        ],
        limitations=[
            "It is lower than the OTIF of lines or of shipments, and must not be compared with those."
        ],
        grain="order",
    ),
    MetricEntry(
        "perfect_order",
        "operations",
        "kpi_otif",
        "perfect_order_pct",
        "percent",
        "The share of orders whose every line is flagged as perfect.",
        grain="order",
    ),
    MetricEntry(
        "fill_rate",
        "operations",
        "kpi_logistics",
        "fill_rate_pct",
        "percent",
        "The share of shipments that left complete.",
        limitations=[
            "A shipment that lacks one unit weighs as much as one that lacks all."
        ],
        grain="shipment",
    ),
    MetricEntry(
        "inventory_turns",
        "inventory",
        "kpi_inventory",
        "turns_proxy",
        "ratio",
        "All units issued, over the mean units on hand in one stock count of one product.",
        limitations=[
            "It grows with the number of products, sites and counts, so it is not turns per year."
        ],
    ),
    MetricEntry(
        "coverage",
        "inventory",
        "kpi_inventory",
        "coverage_ratio",
        "ratio",
        "Units on hand for each unit of demand, averaged over the stock counts.",
        assumptions=["Counts without demand are left out."],
        limitations=["Slow sellers pull the mean up."],
    ),
    MetricEntry(
        "stockout_risk",
        "inventory",
        "kpi_stockout_risk",
        "stockout_pct",
        "percent",
        "The share of a product's stock counts that found it out of stock.",
        limitations=["It describes the past, and misses stockouts between counts."],
        grain="product",
        member="product_key",
    ),
    MetricEntry(
        "retention",
        "customer",
        "kpi_customer",
        "retained_90d_pct",
        "percent",
        "The share of customers with orders who ordered in the last 90 days.",
        assumptions=[_RECENCY_NOTE],
    ),
    MetricEntry(
        "churn",
        "customer",
        "kpi_customer",
        "churn_180d_pct",
        "percent",
        "The share of customers with orders who have not ordered for more than 180 days.",
        assumptions=[_RECENCY_NOTE],
        limitations=[
            "Silence stands in for leaving, so customers who buy once a year look lost."
        ],
    ),
    MetricEntry(
        "lifetime_value",
        "customer",
        "kpi_customer",
        "avg_ltv",
        "USD",
        "The mean revenue so far of the customers with orders.",
        limitations=["It is neither profit nor a forecast."],
    ),
)

_ENTRY_SCHEMA = (
    "metric_id string, domain string, grain string, unit string, definition string, assumptions array<string>, "
    "limitations array<string>"
)


def list_entries(spark: SparkSession) -> DataFrame:
    """Return the metric definitions without reading any tables."""
    return literal_frame(spark, map(MetricEntry._asdict, METRIC_ENTRIES), _ENTRY_SCHEMA)


def with_current_values(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each metric definition with its ``value`` per ``member`` (or 'all'), computing each view once."""
    view_cache, value_dfs = KpiViewCache(tables), []
    for view, member in dict.fromkeys(
        (entry.view, entry.member) for entry in METRIC_ENTRIES
    ):
        metric_cols = (
            F.col(entry.column).alias(entry.metric_id)
            for entry in METRIC_ENTRIES
            if entry.view == view
        )
        member_col = F.col(member).cast("string") if member else F.lit("all")
        wide_df = view_cache.view(view).select(member_col.alias("member"), *metric_cols)
        value_dfs.append(wide_df.unpivot("member", None, "metric_id", "value"))
    return (
        union_by_name(value_dfs)
        .join(list_entries(spark), "metric_id")
        .select(
            "metric_id",
            "member",
            "domain",
            "grain",
            "unit",
            "value",
            "definition",
            "assumptions",
            "limitations",
        )
    )
