"""Findings for each KPI label, with a recommended action when a finding's trigger condition is met."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.decisions.attribution import with_warehouse_name
from quayline.decisions.economics import OTIF_TARGET_PCT
from quayline.functions.core import is_set, percent_of, row_count
from quayline.kpis import finance, inventory
from quayline.kpis.views import KpiViewCache, build_kpi_view
from quayline.operators.concurrency import map_concurrently
from quayline.plans.statements import render_sentence
from quayline.sources.literals import literal_frame
from quayline.sources.reports import collect_records


class Finding(NamedTuple):
    """Templates for a single-row source: a ``sentence``, plus ``advice`` if the SQL predicate ``concern`` is true."""

    label: str
    source: str
    sentence: str
    metric_id: str
    concern: str
    advice: str


def _highest_late_rate(df: DataFrame, group_col: str) -> DataFrame:
    """Return the group with the highest late rate and its excess late row count relative to the overall rate."""
    counts_df = df.dropna(subset=[group_col]).groupBy(group_col)
    counts_df = counts_df.agg(
        F.count_if(is_set("is_late")).alias("late"), row_count().alias("rows")
    )
    overall_late_pct = percent_of(
        *(F.sum(name).over(Window.partitionBy()) for name in ("late", "rows"))
    )
    rates_df = counts_df.withColumns(
        {"late_pct": percent_of("late", "rows"), "usual_pct": overall_late_pct}
    )
    rates_df = rates_df.withColumn(
        "excess", F.expr("round(late - rows * usual_pct / 100)")
    )
    return rates_df.orderBy(F.desc("late_pct"), group_col).limit(1)


def _top_category(shared: KpiViewCache) -> DataFrame:
    return finance.get_top_categories(
        shared.tables["fact_orders"], shared.tables["dim_product"], limit=1
    )


def _riskiest_product(shared: KpiViewCache) -> DataFrame:
    return (
        build_kpi_view(shared.tables, "kpi_stockout_risk")
        .orderBy(*inventory.stockout_sort_order())
        .limit(1)
    )


def _worst_warehouse_by_late_rate(shared: KpiViewCache) -> DataFrame:
    order_lines_df = with_warehouse_name(
        shared.tables["fact_orders"], shared.tables["dim_warehouse"]
    )
    return _highest_late_rate(order_lines_df, "warehouse_name")


# Sources not listed here resolve to the KPI view of the same name.
_SOURCES: dict[str, Callable[[KpiViewCache], DataFrame]] = {
    "warehouse": _worst_warehouse_by_late_rate,
    "carrier": lambda shared: _highest_late_rate(
        shared.tables["fact_shipments"], "carrier_key"
    ),
    "category": _top_category,
    "product": _riskiest_product,
}

FINDINGS = (
    Finding(
        "otif",
        "kpi_otif",
        "{otif_pct:.1f}% of orders were OTIF and {perfect_order_pct:.1f}% perfect.",
        "otif",
        f"otif_high < {OTIF_TARGET_PCT}",
        f"Plan to close the gap to {OTIF_TARGET_PCT:.0f}% OTIF: even the upper bound is only {{otif_high:.1f}}%.",
    ),
    Finding(
        "late_by_warehouse",
        "warehouse",
        "{warehouse_name} is late most often, at {late_pct:.1f}%.",
        "late_revenue",
        "excess > 0",
        "Bring {warehouse_name} to the network's {usual_pct:.1f}%, which means {excess:,.0f} fewer late lines.",
    ),
    Finding(
        "late_by_carrier",
        "carrier",
        "Carrier {carrier_key} is late most often, at {late_pct:.1f}%.",
        "delay_cost",
        "excess > 0",
        "Hold carrier {carrier_key} to the usual {usual_pct:.1f}%, which means {excess:,.0f} fewer late shipments.",
    ),
    Finding(
        "logistics",
        "kpi_logistics",
        "{delay_rate_pct:.1f}% of shipments were late; freight cost ${freight_m:,.2f}M and {co2_tonnes:,.1f} t of CO2.",
        "expedite_freight",
        "expedite_pct > 0 AND delay_rate_pct > expedite_pct",
        "Check which shipments get expedited: {expedite_pct:.1f}% are, yet {delay_rate_pct:.1f}% arrive late.",
    ),
    Finding(
        "fill_rate",
        "kpi_logistics",
        "{fill_rate_pct:.1f}% of shipments left complete.",
        "otif",
        f"fill_rate_pct < {OTIF_TARGET_PCT}",
        "Cut short shipments: at {fill_rate_pct:.1f}% complete, punctuality alone cannot reach the OTIF target.",
    ),
    Finding(
        "inventory_coverage",
        "kpi_inventory",
        "{stockout_pct:.1f}% of stock counts found a stockout, at {coverage_ratio:.2f} units held per unit of demand.",
        "inventory",
        "stockout_pct > 0 AND coverage_ratio > 1",
        "Move stock before buying more: it covers demand {coverage_ratio:.1f} times over and still runs out.",
    ),
    Finding(
        "inventory_coverage",
        "product",
        "Product {product_key} runs out most, in {stockout_pct:.1f}% of counts.",
        "stockout",
        "unfilled_units > 0",
        "Raise the reorder point of product {product_key}, which left {unfilled_units:,.0f} units unfilled.",
    ),
    Finding(
        "exec_kpis",
        "kpi_executive",
        "{orders:,} orders brought ${revenue_m:,.2f}M of revenue and ${profit_m:,.2f}M profit.",
        "growth",
        "margin_pct < 0",
        "Do not push volume while the margin is {margin_pct:.1f}%.",
    ),
    Finding(
        "category_revenue",
        "category",
        "{category_name} sells most, with ${revenue_m:,.2f}M at {otif_pct:.1f}% OTIF.",
        "otif",
        f"otif_pct < {OTIF_TARGET_PCT}",
        "Protect the ${revenue_m:,.2f}M of {category_name}, whose OTIF is under target at {otif_pct:.1f}%.",
    ),
    Finding(
        "late_revenue",
        "kpi_late_revenue",
        "${late_revenue_m:,.2f}M, or {late_share_pct:.1f}% of revenue, shipped late.",
        "late_revenue",
        f"late_share_pct > {100 - OTIF_TARGET_PCT}",
        "Judge any service project by how much of the ${late_revenue_m:,.2f}M it reaches.",
    ),
    Finding(
        "customer_kpis",
        "kpi_customer",
        "{churn_180d_pct:.1f}% of {customers:,} customers, worth ${avg_ltv:,.0f} on average, have gone quiet.",
        "churn_proxy",
        "churn_180d_pct > retained_90d_pct",
        "Run a win-back campaign: {churn_180d_pct:.1f}% are quiet and only {retained_90d_pct:.1f}% ordered lately.",
    ),
)


def gather_findings(
    spark: SparkSession, shared: KpiViewCache, labels: Collection[str]
) -> DataFrame:
    """Compute the findings for ``labels``, with each finding's index in ``FINDINGS`` as ``place``.

    ``sentence`` and ``action`` are null if a value they reference is missing. ``action`` is also null unless the
    finding's ``concern`` predicate is true.
    """
    findings_by_source = defaultdict(list)
    for finding in FINDINGS:
        if finding.label in labels:
            findings_by_source[finding.source].append(finding)

    def evaluate_source(source: str) -> list[dict]:
        metrics_df = (
            _SOURCES[source](shared) if source in _SOURCES else shared.view(source)
        )
        concerns = F.array(
            *(F.expr(finding.concern) for finding in findings_by_source[source])
        )
        (row,) = collect_records(metrics_df.withColumn("concerns", concerns)) or [{}]
        return [
            {
                "label": finding.label,
                "place": FINDINGS.index(finding),
                "sentence": render_sentence(finding.sentence, row),
                "metric_id": finding.metric_id,
                "action": (
                    render_sentence(finding.advice, row)
                    if row and row["concerns"][index]
                    else None
                ),
            }
            for index, finding in enumerate(findings_by_source[source])
        ]

    finding_records = (
        record
        for records in map_concurrently(spark, evaluate_source, findings_by_source)
        for record in records
    )
    return literal_frame(
        spark,
        finding_records,
        "label string, place int, sentence string, metric_id string, action string",
    )
