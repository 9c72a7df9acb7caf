"""Shared revenue and profit aggregates over order lines."""

from pyspark.sql import Column

from quayline.functions.core import is_set, total


def revenue() -> Column:
    """Sum net sales over revenue lines, which exclude canceled and fraudulent lines."""
    return total("net_sales", is_set("is_revenue"))


def profit() -> Column:
    """Sum profit over revenue lines."""
    return total("line_profit", is_set("is_revenue"))


def late_revenue() -> Column:
    """Sum revenue that shipped late. This measures exposure to poor service, not lost sales."""
    return total("net_sales", is_set("is_revenue", "is_late"))


def late_sales() -> Column:
    """Sum net sales over all late lines, including non-revenue lines. The entity graph uses this broader metric."""
    return total("net_sales", is_set("is_late"))
