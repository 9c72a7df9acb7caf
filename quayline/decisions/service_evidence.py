"""Weekly diagnostics for warehouse OTIF misses: late and short shipments, carrier delays and stockouts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.core import is_set, or_zero, row_count
from quayline.functions.dates import date_from_key, week_start
from quayline.functions.sales import revenue
from quayline.operators.combine import union_by_name

# Flag freight for review when more than this percentage of shipments is expedited.
FREIGHT_REVIEW_PCT = 15

_WAREHOUSE_WEEK_KEYS = ["warehouse_key", "week_start"]
_INVENTORY_DAY_KEYS = ["warehouse_key", "product_key", "day"]


def build_weekly_evidence(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of OTIF diagnostics per warehouse and order week with non-canceled shipments."""
    misses_df = _aggregate_otif_misses(tables["fact_shipments"], tables["dim_carrier"])
    exposure_df = _compute_stockout_exposure(
        tables["fact_orders"], tables["fact_inventory"]
    )
    return misses_df.join(exposure_df, _WAREHOUSE_WEEK_KEYS, "left").withColumns(
        {
            "stockout_products": F.coalesce("stockout_products", F.array()),
            "exposed_revenue": or_zero("exposed_revenue"),
        }
    )


def _aggregate_otif_misses(
    shipments_df: DataFrame, carriers_df: DataFrame
) -> DataFrame:
    is_late = is_set("is_late")
    is_short = ~is_set("is_in_full")
    count_exprs = {
        "shipments": row_count(),
        "late_only": F.count_if(is_late & ~is_short),
        "short_only": F.count_if(is_short & ~is_late),
        "late_and_short": F.count_if(is_late & is_short),
        "expedited": F.count_if(is_set("is_advance")),
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    carrier_counts_df = (
        _filter_valid_warehouse_days(
            shipments_df.where(~is_set("is_canceled_ship")), "order_date_key"
        )
        .groupBy("warehouse_key", week_start("day").alias("week_start"), "carrier_key")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .join(carriers_df, "carrier_key", "left")
        .groupBy(*_WAREHOUSE_WEEK_KEYS, "carrier_name")
        .agg(*sum_exprs)
    )
    late_count = F.col("late_only") + F.col("late_and_short")
    carrier_sort_key = F.when(
        (late_count > 0) & F.col("carrier_name").isNotNull(),
        F.struct(-late_count, "carrier_name"),
    )
    return carrier_counts_df.groupBy(*_WAREHOUSE_WEEK_KEYS).agg(
        *sum_exprs[:-1],
        (100 * F.sum("expedited") > FREIGHT_REVIEW_PCT * F.sum("shipments")).alias(
            "freight_review"
        ),
        F.min(carrier_sort_key)["carrier_name"].alias("worst_carrier"),
    )


def _compute_stockout_exposure(
    orders_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Aggregate the products and revenue of late lines ordered while the latest inventory snapshot showed a stockout.

    The as-of join unions snapshots and orders, then forward-fills the stockout flag per warehouse and product.
    Both inputs are aggregated to daily grain first, so window size depends on the date range, not on sales volume.
    """
    daily_stock_df = (
        _filter_valid_warehouse_days(inventory_df, "date_key")
        .groupBy(*_INVENTORY_DAY_KEYS)
        .agg(F.bool_or(is_set("stockout_flag")).alias("empty"))
    )
    daily_sales_df = (
        _filter_valid_warehouse_days(
            orders_df.where(is_set("is_late")), "order_date_key"
        )
        .groupBy(*_INVENTORY_DAY_KEYS)
        .agg(revenue().alias("sold"))
    )
    is_sale = F.col("empty").isNull()
    as_of_window = Window.partitionBy("warehouse_key", "product_key").orderBy(
        "day", is_sale
    )
    return (
        union_by_name([daily_stock_df, daily_sales_df])
        .where("product_key IS NOT NULL")
        .withColumn(
            "exposed", is_sale & F.last("empty", ignorenulls=True).over(as_of_window)
        )
        .where("exposed")
        .groupBy("warehouse_key", week_start("day").alias("week_start"))
        .agg(
            F.sort_array(F.collect_set("product_key")).alias("stockout_products"),
            F.sum("sold").alias("exposed_revenue"),
        )
    )


def _filter_valid_warehouse_days(df: DataFrame, date_key_col: str) -> DataFrame:
    return df.withColumn("day", date_from_key(date_key_col)).where(
        "day IS NOT NULL AND warehouse_key IS NOT NULL"
    )
