"""Check procurement, freight and returns metrics against operating policy thresholds for each period."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.core import (
    ColumnOrName,
    as_column,
    is_set,
    or_zero,
    row_count,
    share,
    total,
)
from quayline.functions.dates import date_from_key
from quayline.functions.sales import revenue
from quayline.operators.combine import union_by_name

NETWORK = "NETWORK"
# Monetary totals smaller than this are floating-point cancellation error and are treated as zero.
_MIN_DENOMINATOR = 1e-6


@dataclass(frozen=True)
class Thresholds:
    """Policy thresholds as fractions. ``vendor_receipts`` and ``preferred_mix`` are minimums; the rest are maximums."""

    vendor_receipts: float = 0.8
    preferred_mix: float = 0.75
    expedite_share: float = 0.2
    air_share: float = 0.2
    category_returns: float = 0.08


def find_breaches(
    tables: Mapping[str, DataFrame], thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the ``value`` and ``breached`` flag for each ``rule``, ``subject`` and period that has data.

    A vendor is in breach only after two consecutive calendar months below the threshold. Fact tables are
    pre-aggregated before being joined to dimensions.
    """
    # Round to nine decimals so that floating-point summation order cannot affect the comparison.
    value = F.round("value", 9)
    prev_month_value = F.round("month_before", 9)
    purchases = tables["fact_procurement"]
    shipments = tables["fact_shipments"]
    is_vendor_breach = (value < thresholds.vendor_receipts) & (
        prev_month_value < thresholds.vendor_receipts
    )
    rules = {
        "vendor_receipts": (_compute_vendor_receipt_rate(purchases), is_vendor_breach),
        "preferred_mix": (
            _compute_preferred_vendor_share(purchases, tables["dim_vendor"]),
            value < thresholds.preferred_mix,
        ),
        "expedite_share": (
            _compute_expedite_share(shipments),
            value > thresholds.expedite_share,
        ),
        "air_share": (_compute_air_share(shipments), value > thresholds.air_share),
        "category_returns": (
            _compute_category_return_rate(tables),
            value > thresholds.category_returns,
        ),
    }
    return union_by_name(
        df.select(
            F.lit(rule).alias("rule"),
            (F.col("subject") if "subject" in df.columns else F.lit(NETWORK))
            .cast("string")
            .alias("subject"),
            "period_start",
            "value",
            is_breach.eqNullSafe(True).alias("breached"),
        )
        for rule, (df, is_breach) in rules.items()
    )


def _compute_vendor_receipt_rate(purchases: DataFrame) -> DataFrame:
    monthly_rates = (
        _with_period_start(
            purchases.where("vendor_key IS NOT NULL"), "po_date_key", "month"
        )
        .groupBy(F.col("vendor_key").alias("subject"), "period_start")
        .agg(share(is_set("is_on_time_receipt")).alias("value"))
    )
    vendor_window = Window.partitionBy("subject").orderBy(
        F.expr("year(period_start) * 12 + month(period_start)")
    )
    return monthly_rates.withColumn(
        "month_before", F.max("value").over(vendor_window.rangeBetween(-1, -1))
    )


def _compute_preferred_vendor_share(
    purchases: DataFrame, vendors: DataFrame
) -> DataFrame:
    return (
        _with_period_start(purchases, "po_date_key", "month")
        .groupBy("vendor_key", "period_start")
        .agg(total("po_value").alias("spend"))
        .join(vendors, "vendor_key", "left")
        .groupBy("period_start")
        .agg(_safe_ratio(total("spend", is_set("preferred_flag")), total("spend")))
    )


def _compute_expedite_share(shipments: DataFrame) -> DataFrame:
    """Compute the share of expedited shipments over a rolling window of the current and previous three weeks."""
    grouped_by_week = _with_period_start(shipments, "order_date_key", "week").groupBy(
        "period_start"
    )
    weekly_counts = grouped_by_week.agg(
        F.count_if(is_set("is_advance")).alias("expedited"),
        row_count().alias("shipments"),
    )
    rolling_window = Window.orderBy(F.unix_date("period_start")).rangeBetween(-21, 0)
    return weekly_counts.withColumn(
        "value",
        F.sum("expedited").over(rolling_window)
        / F.sum("shipments").over(rolling_window),
    )


def _compute_air_share(shipments: DataFrame) -> DataFrame:
    grouped_by_month = _with_period_start(shipments, "order_date_key", "month").groupBy(
        "period_start"
    )
    return grouped_by_month.agg(share(F.col("mode_code") == "FIR").alias("value"))


def _compute_category_return_rate(tables: Mapping[str, DataFrame]) -> DataFrame:
    categories = (
        tables["dim_product"]
        .selectExpr("product_key", "category_name AS subject")
        .dropna()
    )

    def sum_by_category(
        table_name: str, date_key: str, agg_expr: Column, output_col: str
    ) -> DataFrame:
        fact_df = _with_period_start(tables[table_name], date_key, "month")
        product_totals = fact_df.groupBy("product_key", "period_start").agg(
            agg_expr.alias(output_col)
        )
        return (
            product_totals.join(categories, "product_key")
            .groupBy("subject", "period_start")
            .agg(F.sum(output_col).alias(output_col))
        )

    monthly_returns = sum_by_category(
        "fact_returns", "return_date_key", total("return_value"), "returned"
    )
    joined_df = monthly_returns.join(
        sum_by_category("fact_orders", "order_date_key", revenue(), "sold"),
        monthly_returns.columns[:2],
        "left",
    )
    return joined_df.select(
        "subject", "period_start", _safe_ratio("returned", or_zero("sold"))
    )


def _with_period_start(df: DataFrame, date_key: str, grain: str) -> DataFrame:
    return df.withColumn("period_start", F.trunc(date_from_key(date_key), grain)).where(
        "period_start IS NOT NULL"
    )


def _safe_ratio(numerator: ColumnOrName, denominator: Column) -> Column:
    return F.when(
        F.abs(denominator) >= _MIN_DENOMINATOR, as_column(numerator) / denominator
    ).alias("value")
