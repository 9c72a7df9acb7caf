"""Base aggregations used to build metrics.

Each measure is a two-stage GROUP BY: ``gather`` is the partial aggregation by group and ``per`` column (e.g. order,
day or vendor), and ``finish`` is the final aggregation. This supports sums, distinct counts, closing stock and
medians, lets measures with the same ``per`` share a scan, and never collects a group's raw rows in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from quayline.metrics.model import INVENTORY, Fact
from quayline.operators.distinct import ID_BIT


@dataclass(frozen=True)
class Measure:
    """A two-stage aggregation over one fact, defined in Spark SQL.

    ``finish`` references the partial aggregate as ``{0}``. Unless ``per`` is the day, partial aggregates must be
    additive across days. ``lookups`` lists the dimension attributes that ``gather`` reads.
    """

    fact: Fact
    gather: str
    finish: str = "sum({0})"
    per: str | None = None
    lookups: tuple[str, ...] = ()
    zero_if_empty: bool = True


@dataclass(frozen=True)
class Distinct(Measure):
    """A distinct count of ``per`` values. Uses bitmaps so that adjacent IDs can share a partial aggregate."""


@dataclass(frozen=True)
class LowCardinalityMeasure(Measure):
    """A measure over value counts of a low-cardinality ``per`` column. These can share one partial aggregation."""


@dataclass(frozen=True)
class IdleStockMeasure(Measure):
    """A measure over products in the product dimension with no stock issued in the group and period.

    The input to ``gather`` has one row per idle product and day, with ``on_hand_value`` and ``is_first_count``.
    """


LAST_NON_NULL = "max_by({0}, CASE WHEN {0} IS NOT NULL THEN day END)"


def sum_measure(
    fact: Fact, value_expr: str, condition: str = "true", lookups: tuple[str, ...] = ()
) -> Measure:
    return Measure(
        fact, f"sum(CASE WHEN {condition} THEN {value_expr} END)", lookups=lookups
    )


def count_measure(fact: Fact, condition: str = "true") -> Measure:
    return Measure(fact, f"count(IF({condition}, 1, NULL))")


def distinct(fact: Fact, key: str, condition: str = "true") -> Measure:
    """Build a distinct count of non-null ``key`` values over rows matching ``condition``."""
    return Distinct(
        fact, f"bit_or(IF({condition}, {ID_BIT}, NULL))", "sum(bit_count({0}))", key
    )


def distinct_attribute_count(fact: Fact, attribute: str) -> Measure:
    """Build a distinct count of the non-null values of a low-cardinality attribute."""
    return LowCardinalityMeasure(
        fact, "count(*)", f"bigint(size(collect_set({attribute})))", attribute
    )


def median(fact: Fact, column: str) -> Measure:
    """Build an exact median of a low-cardinality column from its value counts."""
    return LowCardinalityMeasure(
        fact,
        "count(*)",
        f"percentile({column}, 0.5, {{0}})",
        column,
        zero_if_empty=False,
    )


def aggregate_over_days(
    fact: Fact, daily_agg: str, final_agg: str, lookups: tuple[str, ...] = ()
) -> Measure:
    """Build a measure over daily aggregates. Missing days are not zero-filled, and null dates are ignored."""
    return Measure(
        fact,
        f"IF(day IS NULL, NULL, {daily_agg})",
        final_agg,
        "day",
        lookups,
        zero_if_empty=False,
    )


def closing_stock(
    value_expr: str, condition: str = "true", lookups: tuple[str, ...] = ()
) -> Measure:
    """Build a semi-additive stock measure: the sum across products on the last day with a non-null value."""
    return aggregate_over_days(
        INVENTORY,
        f"sum(CASE WHEN {condition} THEN {value_expr} END)",
        LAST_NON_NULL,
        lookups,
    )


def max_member_total(measure: Measure, key: str) -> Measure:
    """Build a measure for the largest per-``key`` total of a sum measure, ignoring null keys."""
    final_agg = f"max(CASE WHEN {key} IS NOT NULL THEN coalesce({{0}}, 0) END)"
    return Measure(
        measure.fact,
        measure.gather,
        final_agg,
        key,
        measure.lookups,
        zero_if_empty=False,
    )


IDLE_STOCK_VALUE = IdleStockMeasure(
    INVENTORY, "sum(on_hand_value)", LAST_NON_NULL, "day"
)
IDLE_PRODUCTS = IdleStockMeasure(
    INVENTORY, "count_if(is_first_count)", "sum({0})", "day"
)
