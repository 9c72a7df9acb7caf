"""Service-level KPIs: OTIF (on time and in full) and late rates, with breakdowns by dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import (
    in_millions,
    is_set,
    percent_of,
    ratio,
    row_count,
    total,
)
from quayline.functions.intervals import DASHBOARD_Z, critical_z, wilson_interval
from quayline.functions.sales import revenue
from quayline.kpis.tallies import merge_partial_aggregates, order_tallies
from quayline.operators.distinct import sums_and_distinct_counts


def count_order_outcomes(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total, OTIF and perfect orders per group. An order qualifies only if all of its lines do."""
    conditions = {
        "orders": None,
        "not_otif": ~is_set("is_otif"),
        "not_perfect": ~is_set("is_perfect_order"),
    }
    return sums_and_distinct_counts(
        orders.where("order_id IS NOT NULL"), by, "order_id", conditions
    ).selectExpr(
        *by,
        "orders",
        "orders - not_otif AS otif_orders",
        "orders - not_perfect AS perfect_orders",
    )


def otif_interval(successes: str, trials: str) -> dict[str, Column]:
    """Return ``otif_low`` and ``otif_high``, the bounds of a 95% Wilson confidence interval, as percentages."""
    interval = wilson_interval(successes, trials, DASHBOARD_Z)
    return {"otif_low": 100 * interval.low, "otif_high": 100 * interval.high}


def order_service(orders: DataFrame) -> DataFrame:
    """Return one row with order-level OTIF and perfect-order rates, and a confidence interval for OTIF."""
    return service_figures(order_tallies(orders))


def service_figures(tallies: DataFrame) -> DataFrame:
    otif_orders = F.col("orders") - F.col("not_otif")
    metrics = merge_partial_aggregates(tallies).select(
        "orders",
        otif_orders.alias("otif_orders"),
        percent_of(otif_orders, "orders").alias("otif_pct"),
        percent_of(F.col("orders") - F.col("not_perfect"), "orders").alias(
            "perfect_order_pct"
        ),
    )
    return metrics.withColumns(otif_interval("otif_orders", "orders"))


def compute_product_otif(orders: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return each product's order-level OTIF rate and Wilson confidence interval, as fractions."""
    product_counts = count_order_outcomes(
        orders.where("product_key IS NOT NULL"), by=["product_key"]
    ).selectExpr("product_key", "orders AS trials", "otif_orders AS successes")
    interval = wilson_interval("successes", "trials", critical_z(alpha))
    return product_counts.withColumns(
        {
            "otif_rate": ratio("successes", "trials"),
            "center": interval.center,
            "ci_low": interval.low,
            "ci_high": interval.high,
        }
    )


def compute_service_breakdowns(
    orders: DataFrame, warehouses: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute line-level late rate, OTIF and sales by warehouse name, category and ABC class in a single scan.

    A line with no matching key in a dimension is excluded only from that dimension's breakdowns.
    """
    lines = orders.join(
        warehouses.selectExpr(
            "warehouse_key", "warehouse_name", "true AS has_warehouse"
        ),
        "warehouse_key",
        "left",
    ).join(
        products.selectExpr(
            "product_key", "category_name", "abc_class", "true AS has_product"
        ),
        "product_key",
        "left",
    )
    unpivot_expr = """stack(3,
        'warehouse', warehouse_name, has_warehouse,
        'category', category_name, has_product,
        'abc_class', abc_class, has_product) AS (dimension, member, matched)"""
    return _aggregate_line_metrics(
        lines.selectExpr("*", unpivot_expr).where("matched"), ["dimension", "member"]
    )


def compute_warehouse_metrics(orders: DataFrame) -> DataFrame:
    """Return order count, line-level OTIF and net sales per warehouse key, including keys not in the dimension."""
    return _aggregate_line_metrics(orders, ["warehouse_key"]).select(
        "warehouse_key", "orders", "otif_pct", "net_sales_m"
    )


def _aggregate_line_metrics(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = sums_and_distinct_counts(
        lines,
        by,
        key="order_id",
        distinct={"orders": None},
        line_count=row_count(),
        late_lines=F.count_if(is_set("is_late")),
        otif_lines=F.count_if(is_set("is_otif")),
        net_sales=total("net_sales"),
        revenue=revenue(),
    )
    return totals.select(
        *by,
        "line_count",
        "orders",
        percent_of("late_lines", "line_count").alias("late_pct"),
        percent_of("otif_lines", "line_count").alias("otif_pct"),
        in_millions("net_sales"),
        in_millions("revenue"),
    )
