"""Revenue, profit and growth KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.core import (
    MILLION,
    round_to_cents,
    in_millions,
    is_set,
    percent_of,
    ratio,
    row_count,
    total,
)
from quayline.functions.dates import date_from_key, iso_year, week_start
from quayline.functions.sales import late_revenue, revenue
from quayline.kpis.tallies import merge_partial_aggregates, order_tallies
from quayline.operators.ranking import top_n


def executive_summary(orders: DataFrame) -> DataFrame:
    """Return one row of executive KPIs computed over revenue lines."""
    return executive_figures(order_tallies(orders.where(is_set("is_revenue"))))


def executive_figures(tallies: DataFrame) -> DataFrame:
    return merge_partial_aggregates(tallies).select(
        in_millions("revenue"),
        in_millions("profit"),
        percent_of("profit", "revenue").alias("margin_pct"),
        F.col("revenue_orders").alias("orders"),
        ratio("revenue", "revenue_orders").alias("aov"),
        percent_of("otif_lines", "revenue_lines").alias("otif_line_pct"),
    )


def yearly_growth(orders: DataFrame) -> DataFrame:
    """Return revenue, profit, revenue order count and year-over-year revenue change per calendar year."""
    return yearly_figures(order_tallies(orders, by_year=True))


def yearly_figures(tallies: DataFrame) -> DataFrame:
    yearly_totals = merge_partial_aggregates(
        tallies.where("calendar_year IS NOT NULL"), ["calendar_year"]
    ).select(
        "calendar_year",
        in_millions("revenue"),
        in_millions("profit"),
        F.col("revenue_orders").alias("orders"),
    )
    prior_year_window = Window.orderBy("calendar_year").rangeBetween(-1, -1)
    return yearly_totals.withColumn(
        "delta_m", F.col("revenue_m") - F.max("revenue_m").over(prior_year_window)
    )


def late_revenue_pool(orders: DataFrame) -> DataFrame:
    """Return one row with revenue from late lines, in millions and as a percentage of total revenue."""
    return late_figures(
        orders.agg(late_revenue().alias("late_revenue"), revenue().alias("revenue"))
    )


def late_figures(tallies: DataFrame) -> DataFrame:
    return tallies.agg(
        (total("late_revenue") / MILLION).alias("late_revenue_m"),
        percent_of(total("late_revenue"), total("revenue")).alias("late_share_pct"),
    )


def get_order_date_range(orders: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest order dates as ``window_start`` and ``window_end``."""
    order_date = date_from_key("order_date_key")
    return orders.agg(
        F.min(order_date).alias("window_start"), F.max(order_date).alias("window_end")
    )


def get_top_categories(
    orders: DataFrame, products: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top categories by revenue, with the OTIF rate of their revenue lines."""
    categories = (
        orders.where(is_set("is_revenue"))
        .groupBy("product_key")
        .agg(
            revenue().alias("revenue"),
            F.count_if(is_set("is_otif")).alias("otif_lines"),
            row_count().alias("lines"),
        )
        .join(products.select("product_key", "category_name"), "product_key")
        .groupBy("category_name")
        .agg(
            F.sum("revenue").alias("revenue"),
            percent_of(F.sum("otif_lines"), F.sum("lines")).alias("otif_pct"),
        )
    )
    top_categories = top_n(
        categories,
        [round_to_cents("revenue").desc(), F.asc_nulls_last("category_name")],
        limit,
    )
    return top_categories.select(
        "rank", "category_name", in_millions("revenue"), "otif_pct"
    )


def weekly_demand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, revenue and orders by week, category and warehouse. Weeks with no lines are omitted."""
    weekly_totals = (
        orders.withColumn("week_start", week_start(date_from_key("order_date_key")))
        .where("week_start IS NOT NULL")
        .join(products.select("product_key", "category_name"), "product_key")
        .groupBy("week_start", "category_name", "warehouse_key")
        .agg(
            total("quantity").alias("units"),
            revenue().alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    return weekly_totals.select(
        "week_start",
        "category_name",
        "warehouse_key",
        iso_year("week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("week_of_year"),
        "units",
        "revenue",
        "orders",
    )
