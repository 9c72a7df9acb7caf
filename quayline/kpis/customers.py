"""Customer lifetime value, retention and segmentation KPIs.

Order lines are aggregated to one row per customer before joining the customer dimension, so a marketplace
account with a large share of all lines does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import (
    MILLION,
    is_set,
    percent,
    percent_of,
    row_count,
    share,
)
from quayline.functions.dates import date_from_key
from quayline.functions.sales import revenue
from quayline.operators.combine import join_dimension

RETAINED_WITHIN_DAYS = 90
CHURNED_AFTER_DAYS = 180


def build_customer_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return recency, frequency, monetary value (RFM) and service rates for each customer.

    Only customers in the dimension that have lines with a valid order date are included. Recency is relative
    to the latest order date in the extract rather than the current date, so results are reproducible.
    """
    as_of = orders.agg(F.max(date_from_key("order_date_key"))).scalar()
    return _filter_known_customers(aggregate_customer_orders(orders), customers, as_of)


def aggregate_customer_orders(orders: DataFrame) -> DataFrame:
    """Aggregate lines with a valid order date by ``customer_key``, including keys missing from the dimension."""
    dated_orders = orders.withColumn("day", date_from_key("order_date_key")).where(
        "day IS NOT NULL"
    )
    return dated_orders.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("frequency"),
        revenue().alias("monetary"),
        F.min("day").alias("first_order"),
        F.max("day").alias("last_order"),
        share(is_set("is_otif")).alias("avg_otif"),
        share(is_set("is_late")).alias("avg_late"),
    )


def lifetime_values(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's order count, lifetime revenue, and first and last order dates."""
    history = build_customer_history(orders, customers)
    return history.select(
        "customer_key", "segment", "frequency", "monetary", "first_order", "last_order"
    )


def retention_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with the customer count, mean lifetime value, retention rate and churn rate."""
    return compute_retention_metrics(aggregate_customer_orders(orders), customers)


def compute_retention_metrics(aggregates: DataFrame, customers: DataFrame) -> DataFrame:
    return _filter_known_customers(
        aggregates, customers, aggregates.agg(F.max("last_order")).scalar()
    ).agg(
        row_count().alias("customers"),
        F.avg("monetary").alias("avg_ltv"),
        percent(F.col("recency_days") <= RETAINED_WITHIN_DAYS).alias(
            "retained_90d_pct"
        ),
        percent(F.col("recency_days") > CHURNED_AFTER_DAYS).alias("churn_180d_pct"),
    )


def build_segment_profiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the customer count, revenue, and line-level OTIF and late rates for each segment."""
    per_customer = orders.groupBy("customer_key").agg(
        row_count().alias("lines"),
        revenue().alias("revenue"),
        F.count_if(is_set("is_otif")).alias("otif_lines"),
        F.count_if(is_set("is_late")).alias("late_lines"),
    )
    return (
        join_dimension(per_customer, customers, "customer_key", "segment")
        .groupBy("segment")
        .agg(
            row_count().alias("customers"),
            (F.sum("revenue") / MILLION).alias("revenue_m"),
            percent_of(F.sum("otif_lines"), F.sum("lines")).alias("otif_pct"),
            percent_of(F.sum("late_lines"), F.sum("lines")).alias("late_pct"),
        )
    )


def _filter_known_customers(
    aggregates: DataFrame, customers: DataFrame, as_of: Column
) -> DataFrame:
    matched = join_dimension(aggregates, customers, "customer_key", "segment")
    return matched.withColumn("recency_days", F.datediff(as_of, "last_order"))
