"""Stock level and stockout KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import MILLION, is_set, percent, ratio, row_count, total
from quayline.functions.dates import date_from_key
from quayline.operators.ranking import number_rows


def stock_summary(inventory: DataFrame) -> DataFrame:
    """Return one row of inventory KPIs over all snapshots.

    Stock value is summed across snapshots, so it is a weighting measure rather than a point-in-time balance.
    """
    return inventory.agg(
        row_count().alias("snapshot_rows"),
        _stockout_pct(),
        _coverage_ratio(),
        ratio(total("issues_units"), F.avg("on_hand_units")).alias("turns_proxy"),
        (total("on_hand_value") / MILLION).alias("on_hand_value_m"),
    )


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Return stock totals for the latest valid snapshot date, or no rows if no date is valid.

    Missing snapshots are not forward-filled.
    """
    latest_date_key = (
        inventory.where(date_from_key("date_key").isNotNull())
        .agg(F.max("date_key"))
        .scalar()
    )
    # Spark evaluates the scalar subquery first, scanning only date_key, and pushes its value down to the Parquet reader.
    return (
        inventory.where(F.col("date_key") == latest_date_key)
        .groupBy("date_key")
        .agg(
            (total("on_hand_value") / MILLION).alias("on_hand_m"),
            total("on_hand_units").alias("on_hand_units"),
            _stockout_pct(),
        )
    )


def product_stockouts(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return the stockout rate, demand coverage and unfilled units for each product matched in the dimension."""
    metrics = inventory.groupBy("product_key").agg(
        _stockout_pct(),
        _coverage_ratio(),
        total("unfilled_units").alias("unfilled_units"),
    )
    return products.select(
        "product_key", "product_name", "category_name", "abc_class"
    ).join(metrics, "product_key")


def stockout_sort_order() -> list[Column]:
    """Return the sort expressions used to rank ``product_stockouts``."""
    return [F.desc("stockout_pct"), F.desc("unfilled_units"), F.asc("product_key")]


def rank_stockouts(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``product_stockouts`` with an added ``rank`` column."""
    return number_rows(product_stockouts(inventory, products), stockout_sort_order())


def _stockout_pct() -> Column:
    return percent(is_set("stockout_flag")).alias("stockout_pct")


def _coverage_ratio() -> Column:
    return F.avg(
        F.when(F.col("demand_units") > 0, ratio("on_hand_units", "demand_units"))
    ).alias("coverage_ratio")
