"""The month-end vendor performance snapshot, derived from the order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import is_set, or_zero, ratio, total
from quayline.functions.dates import date_from_key
from quayline.functions.sales import profit, revenue

# Lead-time standard deviation, in days, at which that risk component contributes its full weight.
LEAD_TIME_SPREAD_DAYS = 6


def vendor_risk(
    late_rate: Column, defect_rate: Column, lead_time_std: Column, cancel_rate: Column
) -> Column:
    """Return a weighted score of lateness, defects, lead-time variability and cancellations.

    The score is capped at 1, and null inputs count as 0.
    """
    weighted_score = (
        0.50 * or_zero(late_rate)
        + 0.25 * or_zero(defect_rate)
        + 0.15 * or_zero(lead_time_std) / LEAD_TIME_SPREAD_DAYS
        + 0.10 * or_zero(cancel_rate)
    )
    return F.least(weighted_score, F.lit(1.0))


def sample_variance(
    count: Column, sum_of_values: Column, sum_of_squares: Column
) -> Column:
    """Compute sample variance from sums that are additive across days. Suited to small integers such as day counts."""
    sum_squared_deviations = sum_of_squares - ratio(
        sum_of_values.cast("double") ** 2, count
    )
    return F.when(
        count > 1, ratio(F.greatest(sum_squared_deviations, F.lit(0.0)), count - 1)
    )


def vendor_months(orders: DataFrame) -> DataFrame:
    """Return one row per vendor and ``month_end`` with the month's volume, rates and risk score.

    Each rate is the fraction of the vendor's orders with at least one matching line from that vendor.
    """
    lead_time_days = F.col("days_ship_real").cast("bigint")
    vendor_orders_df = (
        orders.withColumn("month_end", F.last_day(date_from_key("order_date_key")))
        .where("vendor_key IS NOT NULL AND month_end IS NOT NULL")
        .groupBy("vendor_key", "month_end", "order_id")
        .agg(
            *(
                F.bool_or(is_set(flag)).alias(flag)
                for flag in ("is_otif", "is_on_time", "is_late", "is_canceled")
            ),
            F.bool_or(is_set("is_canceled") | is_set("is_fraud")).alias("is_defective"),
            total("quantity", is_set("is_revenue")).alias("units"),
            revenue().alias("revenue"),
            profit().alias("profit"),
            F.count(lead_time_days).alias("timed_lines"),
            F.sum(lead_time_days).alias("days"),
            F.sum(lead_time_days * lead_time_days).alias("days_squared"),
        )
    )
    lead_time_std = F.sqrt(
        sample_variance(F.sum("timed_lines"), F.sum("days"), F.sum("days_squared"))
    )
    risk = vendor_risk(
        _order_share("is_late"),
        _order_share("is_defective"),
        lead_time_std,
        _order_share("is_canceled"),
    )
    return vendor_orders_df.groupBy("vendor_key", "month_end").agg(
        F.count("order_id").alias("orders"),
        *(F.sum(name).alias(name) for name in ("units", "revenue", "profit")),
        ratio(F.sum("days"), F.sum("timed_lines")).alias("lead_time"),
        lead_time_std.alias("lead_time_std"),
        _order_share("is_otif").alias("reliability"),
        _order_share("is_on_time").alias("sla_rate"),
        (1 - _order_share("is_defective")).alias("quality"),
        risk.alias("risk"),
    )


def _order_share(flag: str) -> Column:
    return F.expr(
        f"try_divide(count_if({flag} AND order_id IS NOT NULL), count(order_id))"
    )
