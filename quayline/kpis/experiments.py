"""Statistical tests of service levels. The data is observational, so results show association, not causation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import is_set
from quayline.operators.comparisons import correlations, two_proportion_test, welch_test


def compute_service_correlations(orders: DataFrame) -> DataFrame:
    """Correlate late and OTIF flags with shipping days, profit, discount and perfect orders on revenue lines."""
    late, otif, perfect = (
        is_set(flag).cast("int") for flag in ("is_late", "is_otif", "is_perfect_order")
    )
    pairs = {
        "late_vs_days_ship": (late, F.col("days_ship_real")),
        "otif_vs_profit": (otif, F.col("line_profit")),
        "late_vs_discount": (late, F.col("discount_rate")),
        "perfect_vs_otif": (perfect, otif),
    }
    return correlations(orders.where(is_set("is_revenue")), pairs)


def compare_late_sales(orders: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compare the net sales of late and on-time revenue lines using Welch's t-test."""
    groups = {"late": is_set("is_late"), "on_time": is_set("is_on_time")}
    return welch_test(
        orders.where(is_set("is_revenue")), "net_sales", groups, alpha=alpha
    )


def compare_modes(shipments: DataFrame, mode_a: str, mode_b: str) -> DataFrame:
    """Compare the OTIF rates of two transport modes per warehouse using a two-proportion test."""
    mode = F.col("mode_code")
    warehouse_shipments = shipments.where("warehouse_key IS NOT NULL")
    return two_proportion_test(
        warehouse_shipments,
        is_set("is_otif"),
        mode == mode_a,
        mode == mode_b,
        by=["warehouse_key"],
    )
