"""Compact partial aggregates of order lines, shared by the finance and service KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import is_set, total
from quayline.functions.dates import date_from_key
from quayline.functions.sales import late_revenue, profit, revenue
from quayline.operators.distinct import (
    ID_WORD,
    count_bitmap_ids,
    id_bitmap_agg,
    with_id_bits,
)

_ORDER_SET_COLUMNS = ("orders", "revenue_orders", "not_otif", "not_perfect")
_SUM_COLUMNS = (
    "revenue",
    "profit",
    "late_revenue",
    "late_profit",
    "revenue_lines",
    "otif_lines",
)


def order_tallies(orders: DataFrame, by_year: bool = False) -> DataFrame:
    """Compute partial sums and order ID bitmaps per bucket of 64 order IDs. Spark prunes unused aggregates."""
    lines = (
        orders.withColumn("calendar_year", F.year(date_from_key("order_date_key")))
        if by_year
        else orders
    )
    return (
        with_id_bits(lines, "order_id")
        .groupBy(*["calendar_year"] * by_year, ID_WORD)
        .agg(
            id_bitmap_agg().alias("orders"),
            id_bitmap_agg(is_set("is_revenue")).alias("revenue_orders"),
            id_bitmap_agg(~is_set("is_otif")).alias("not_otif"),
            id_bitmap_agg(~is_set("is_perfect_order")).alias("not_perfect"),
            revenue().alias("revenue"),
            profit().alias("profit"),
            late_revenue().alias("late_revenue"),
            total("line_profit", is_set("is_revenue", "is_late")).alias("late_profit"),
            F.count_if(is_set("is_revenue")).alias("revenue_lines"),
            F.count_if(is_set("is_revenue", "is_otif")).alias("otif_lines"),
        )
    )


def merge_partial_aggregates(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates into totals and distinct order counts, overall or by ``calendar_year``."""
    sums = [total(name).alias(name) for name in _SUM_COLUMNS]
    buckets = partials.groupBy(*by, ID_WORD).agg(
        *(F.bit_or(name).alias(name) for name in _ORDER_SET_COLUMNS), *sums
    )
    return buckets.groupBy(*by).agg(
        *(count_bitmap_ids(name).alias(name) for name in _ORDER_SET_COLUMNS), *sums
    )
