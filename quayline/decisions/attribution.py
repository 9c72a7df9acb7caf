"""Attribute each order to its highest-revenue line.

Orders can span warehouses and categories, but studies require each order to belong to exactly one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import is_set, or_zero
from quayline.functions.sales import late_revenue


def with_warehouse_name(
    df: DataFrame, warehouses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``warehouse_name``. Decisions identify warehouses by name, so sites sharing a name are treated as one."""
    return df.join(
        warehouses.select("warehouse_key", "warehouse_name"), "warehouse_key", how
    )


def list_warehouse_names(warehouses: DataFrame) -> DataFrame:
    """Return the sorted, distinct warehouse names available for scenarios and decompositions."""
    return warehouses.select("warehouse_name").distinct().orderBy("warehouse_name")


def late_revenue_by_warehouse(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Sum ``late_revenue`` by ``warehouse_name``, omitting warehouses with no order lines."""
    order_lines = with_warehouse_name(orders, warehouses)
    return order_lines.groupBy("warehouse_name").agg(
        late_revenue().alias("late_revenue")
    )


def attribute_orders(
    order_lines: DataFrame, attribute_cols: Sequence[str]
) -> DataFrame:
    """Return one row per order with the ``attribute_cols`` of its highest-revenue line.

    Ties are broken by the greatest attribute values. An order is ``late`` if any of its lines is late, and
    ``late_revenue`` sums its late lines across all warehouses.
    """
    sales = or_zero(F.when(is_set("is_revenue"), F.col("net_sales")))
    return (
        order_lines.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max(F.struct(sales.alias("sales"), *attribute_cols)).alias("best"),
            F.bool_or(is_set("is_late")).alias("late"),
            late_revenue().alias("late_revenue"),
        )
        .select(
            "order_id",
            *(f"best.{name}" for name in attribute_cols),
            "late",
            "late_revenue",
        )
    )
