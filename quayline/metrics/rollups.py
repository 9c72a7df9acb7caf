"""Spark aggregations for measures. Each scans a fact table once and returns one row per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.metrics.measures import (
    Distinct,
    LowCardinalityMeasure,
    IdleStockMeasure,
    Measure,
)
from quayline.metrics.model import with_lookups
from quayline.metrics.periods import CURRENT_TIMEFRAME, TimeAxis, Timeframe
from quayline.operators.distinct import ID_WORD, with_id_bits
from quayline.sources.workspace import materialize


@dataclass(frozen=True)
class Grouping:
    """A fact table's ``rows`` with the dimensions and time axis to group them by.

    Each period is aggregated over the current timeframe and any additional timeframes in ``moved``.
    """

    tables: Mapping[str, DataFrame]
    rows: DataFrame
    dimensions: Sequence[str]
    axis: TimeAxis
    moved: Sequence[Timeframe] = ()

    @property
    def has_timeframes(self) -> bool:
        return bool(self.moved)

    @property
    def keys(self) -> list[str]:
        return [
            *self.dimensions,
            *self.axis.keys,
            *(["timeframe"] if self.has_timeframes else []),
        ]

    def fan_out(self, daily_df: DataFrame) -> DataFrame:
        """Replicate each day's aggregates for every period and timeframe that covers the day.

        The calendar is derived from these aggregates to avoid another scan of the fact table.
        """
        materialized_df = materialize(daily_df)
        return materialized_df.join(
            self.axis.bridge(materialized_df, [CURRENT_TIMEFRAME, *self.moved]), "day"
        )

    def rows_for(self, measures: Mapping[str, Measure]) -> DataFrame:
        """Return the fact rows with only the lookups these measures need, avoiding unnecessary joins in each scan."""
        required_columns = (
            column
            for measure in measures.values()
            for column in (measure.per, *measure.lookups)
        )
        return with_lookups(self.rows, self.tables, required_columns)


def roll_up(measures: Mapping[str, Measure], grouping: Grouping) -> list[DataFrame]:
    """Aggregate the measures by the grouping keys in as few scans as possible, returning one DataFrame per scan."""
    if grouping.moved and all(map(grouping.axis.is_own_period, grouping.moved)):
        return [
            _shift_periods(periods_df, grouping)
            for periods_df in roll_up(measures, replace(grouping, moved=()))
        ]
    scans: dict[tuple, dict[str, Measure]] = {}
    additive_measures = {}
    for name, measure in measures.items():
        if isinstance(measure, IdleStockMeasure):
            scans.setdefault((_aggregate_idle_stock,), {})[name] = measure
        elif isinstance(measure, Distinct) and grouping.has_timeframes:
            scans.setdefault((_count_distinct_by_first_occurrence, measure.per), {})[
                name
            ] = measure
        elif isinstance(measure, LowCardinalityMeasure):
            scans.setdefault((_aggregate_two_stage, LowCardinalityMeasure), {})[
                name
            ] = measure
        elif measure.per:
            scans.setdefault((_aggregate_two_stage, measure.per), {})[name] = measure
        else:
            additive_measures[name] = measure
    if additive_measures:
        # Sums do not depend on the grain of the partial aggregation, so they share an existing scan if there is one.
        scan_key = next(
            (key for key in scans if key[0] is _aggregate_two_stage),
            (_aggregate_two_stage, None),
        )
        scans.setdefault(scan_key, {}).update(additive_measures)
    return [
        aggregate(scan_measures, grouping)
        for (aggregate, *_), scan_measures in scans.items()
    ]


def _shift_periods(periods_df: DataFrame, grouping: Grouping) -> DataFrame:
    """Emit each period's aggregates once per timeframe, shifting the period key forward by its lookback."""
    (key,), timeframes = grouping.axis.keys, [CURRENT_TIMEFRAME, *grouping.moved]
    stack_args = ", ".join(
        f"'{timeframe.label}', add_months({key}, {timeframe.months_back})"
        for timeframe in timeframes
    )
    return periods_df.selectExpr(
        *periods_df.drop(key).columns,
        f"stack({len(timeframes)}, {stack_args}) AS (timeframe, {key})",
    )


def _aggregate_two_stage(
    measures: Mapping[str, Measure], grouping: Grouping
) -> DataFrame:
    df = grouping.rows_for(measures)
    keyed_measures = [measure for measure in measures.values() if measure.per]
    extra_keys = list({measure.per for measure in keyed_measures})
    distinct_flags = [isinstance(measure, Distinct) for measure in keyed_measures]
    if any(distinct_flags):
        df = with_id_bits(df, *extra_keys)
        extra_keys = [ID_WORD] if all(distinct_flags) else extra_keys
    partial_df = _partial_aggregate(
        df,
        {name: measure.gather for name, measure in measures.items()},
        extra_keys,
        grouping,
    )
    return (
        _final_aggregate(partial_df, measures, grouping) if extra_keys else partial_df
    )


def _count_distinct_by_first_occurrence(
    measures: Mapping[str, Measure], grouping: Grouping
) -> DataFrame:
    """Compute exact distinct counts over overlapping timeframes without replicating each value per timeframe.

    A value is counted at its first occurrence in a timeframe, meaning any previous occurrence predates the
    timeframe. As a result, only counts per (day, previous_day) pair need to be joined to the calendar.
    """
    (distinct_key,) = {measure.per for measure in measures.values()}
    partition_keys = _deduplicate_columns([*grouping.dimensions, distinct_key])
    occurrences_df = (
        with_id_bits(grouping.rows_for(measures).where("day IS NOT NULL"), distinct_key)
        .groupBy(*partition_keys, "day")
        .agg(
            *_alias_expressions(
                {
                    name: f"{measure.gather} IS NOT NULL"
                    for name, measure in measures.items()
                }
            )
        )
    )
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    occurrence_structs = [
        F.struct(
            F.when(F.col(name), index).alias("measure"),
            F.when(
                F.col(name),
                F.max(F.when(F.col(name), F.col("day"))).over(preceding_window),
            ).alias("previous_day"),
        )
        for index, name in enumerate(measures)
    ]
    occurrence_counts_df = (
        occurrences_df.withColumn("traces", F.array(*occurrence_structs))
        .select(*grouping.dimensions, "day", F.inline("traces"))
        .groupBy(*grouping.dimensions, "day", "measure", "previous_day")
        .agg(F.count("*").alias("sightings"))
    )
    is_first = "(previous_day IS NULL OR previous_day < first_day)"
    count_exprs = {
        name: f"sum(IF(measure = {index} AND {is_first}, sightings, 0))"
        for index, name in enumerate(measures)
    }
    return (
        grouping.fan_out(occurrence_counts_df)
        .groupBy(*grouping.keys)
        .agg(*_alias_expressions(count_exprs))
    )


def _aggregate_idle_stock(
    measures: Mapping[str, Measure], grouping: Grouping
) -> DataFrame:
    aggregates = {
        "issues_units": "sum(issues_units)",
        "on_hand_value": "sum(on_hand_value)",
    }
    snapshots_df = _partial_aggregate(
        grouping.rows, aggregates, ["product_key", "day"], grouping
    )
    product_window = Window.partitionBy(
        *_deduplicate_columns([*grouping.keys, "product_key"])
    )
    idle_df = snapshots_df.withColumns(
        {
            "issued": F.sum("issues_units").over(product_window),
            "is_first_count": F.col("day") == F.min("day").over(product_window),
        }
    ).where("coalesce(issued, 0) = 0")
    listed_df = with_lookups(idle_df, grouping.tables, ["is_listed"]).where("is_listed")
    daily_df = listed_df.groupBy(*grouping.keys, "day").agg(
        *_alias_expressions(
            {name: measure.gather for name, measure in measures.items()}
        )
    )
    return _final_aggregate(daily_df, measures, grouping)


def _partial_aggregate(
    df: DataFrame,
    aggregates: Mapping[str, str],
    extra_keys: Sequence[str],
    grouping: Grouping,
) -> DataFrame:
    """Aggregate by the grouping keys and ``extra_keys``. With timeframes, pre-aggregate by day before fanning out."""
    keys = _deduplicate_columns([*grouping.keys, *extra_keys])
    if not grouping.has_timeframes:
        return (
            grouping.axis.assign(df).groupBy(*keys).agg(*_alias_expressions(aggregates))
        )
    daily_df = df.groupBy(
        *_deduplicate_columns([*grouping.dimensions, *extra_keys, "day"])
    ).agg(*_alias_expressions(aggregates))
    fanned_out_df = grouping.fan_out(daily_df)
    if "day" in extra_keys:
        return fanned_out_df
    return fanned_out_df.groupBy(*keys).agg(
        *_alias_expressions({name: f"sum({name})" for name in aggregates})
    )


def _final_aggregate(
    partial_df: DataFrame, measures: Mapping[str, Measure], grouping: Grouping
) -> DataFrame:
    final_exprs = {
        name: measure.finish.format(name) for name, measure in measures.items()
    }
    return partial_df.groupBy(*grouping.keys).agg(*_alias_expressions(final_exprs))


def _alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def _deduplicate_columns(columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(columns))
