"""Feature tables for the demand, anomaly, churn and stockout models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.core import is_set, ratio, row_count, share
from quayline.functions.dates import date_from_key, week_start
from quayline.functions.sales import revenue
from quayline.kpis.customers import CHURNED_AFTER_DAYS, build_customer_history
from quayline.kpis.finance import weekly_demand
from quayline.operators.quantiles import exact_percentiles
from quayline.sources.workspace import materialize

# Rates computed from fewer order lines than this are mostly noise.
MIN_LINES_PER_WEEK = 20

STOCK_AVERAGES = {
    "avg_on_hand": "on_hand_units",
    "avg_demand": "demand_units",
    "avg_unfilled": "unfilled_units",
    "avg_backorder": "backorder_units",
    "avg_safety": "safety_stock_units",
}


def build_demand_series(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build weekly demand per category with lags and a rolling mean, starting at its fifth week with order lines.

    Lags are row offsets, not calendar weeks: weeks without order lines are skipped rather than zero-filled.
    """
    weekly_df = (
        weekly_demand(orders, products.where("category_name IS NOT NULL"))
        .groupBy("category_name", "week_start")
        .agg(*(F.sum(name).alias(name) for name in ("units", "revenue", "orders")))
    )
    category_window = Window.partitionBy("category_name").orderBy("week_start")
    return weekly_df.withColumns(
        {
            **{
                f"lag{offset}": F.lag("units", offset).over(category_window)
                for offset in (1, 2, 4)
            },
            "roll4": F.avg("units").over(category_window.rowsBetween(-4, -1)),
            "week_of_year": F.weekofyear("week_start"),
            "month_number": F.month("week_start"),
        }
    ).where("lag4 IS NOT NULL")


def warehouse_weeks(
    orders: DataFrame, min_lines: int = MIN_LINES_PER_WEEK
) -> DataFrame:
    """Return volume, service rates and revenue for each warehouse and week with at least ``min_lines`` order lines."""
    return (
        orders.groupBy(
            week_start(date_from_key("order_date_key")).alias("week_start"),
            "warehouse_key",
        )
        .agg(
            row_count().alias("line_count"),
            share(is_set("is_otif")).alias("otif_rate"),
            share(is_set("is_late")).alias("late_rate"),
            share(is_set("is_perfect_order")).alias("perfect_rate"),
            revenue().alias("revenue"),
        )
        .where(F.col("week_start").isNotNull() & (F.col("line_count") >= min_lines))
    )


def customer_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build RFM, tenure and service features per customer, with a ``churned`` label based on inactivity."""
    return build_customer_history(orders, customers).select(
        "customer_key",
        "frequency",
        "monetary",
        "recency_days",
        F.datediff("last_order", "first_order").alias("tenure_days"),
        "avg_otif",
        "avg_late",
        (F.col("recency_days") > CHURNED_AFTER_DAYS).alias("churned"),
    )


def product_features(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Build stock and demand averages per product. ``high_risk`` marks stockout rates at or above the median."""
    averages_df = inventory.groupBy("product_key").agg(
        share(is_set("stockout_flag")).alias("stockout_rate"),
        *(F.avg(column).alias(name) for name, column in STOCK_AVERAGES.items()),
    )
    features_df = materialize(
        averages_df.join(products.select("product_key", "abc_class"), "product_key")
    )
    abc_classes = features_df.agg(collect_sorted_distinct("abc_class")).scalar()
    median_rate = (
        exact_percentiles(features_df, "stockout_rate", [50]).select("value").scalar()
    )
    clipped_demand = F.when(F.col("avg_demand") < 1e-6, 1e-6).otherwise(
        F.col("avg_demand")
    )
    return features_df.withColumns(
        {
            "coverage": ratio("avg_on_hand", clipped_demand),
            "abc_code": F.coalesce(
                F.array_position(abc_classes, F.col("abc_class")) - 1, F.lit(-1)
            ).cast("int"),
            "high_risk": F.col("stockout_rate") >= median_rate,
        }
    )


def collect_sorted_distinct(column: str) -> Column:
    """Aggregate a low-cardinality column, such as a class or week, into a sorted array of distinct non-null values."""
    return F.sort_array(F.collect_set(column))
