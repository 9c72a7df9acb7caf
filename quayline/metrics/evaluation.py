"""Evaluate metrics by name.

Formulas declare the measures they depend on. Each fact table is aggregated separately to the requested grain, the
aggregates are merged on their grouping keys, and the formulas are applied to the result. Fact tables are never joined
to each other, so no row is double-counted and no shuffle is larger than one fact's partial aggregates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import or_zero
from quayline.metrics.catalogue import METRICS
from quayline.metrics.context import MetricContext, Formula, Scope
from quayline.metrics.measures import Measure, count_measure
from quayline.metrics.model import DIMENSIONS, ORDERS, Fact, with_lookups
from quayline.metrics.periods import CURRENT_TIMEFRAME, TimeAxis, Timeframe
from quayline.metrics.rollups import Grouping, roll_up
from quayline.metrics.variants import Pick
from quayline.operators.combine import join_null_safe, union_by_name, with_scalars
from quayline.operators.ranking import dense_rank_descending

MetricSelection = Sequence[str] | Mapping[str, str | Formula]
Filters = Mapping[str, Collection[Any]]


def evaluate(
    tables: Mapping[str, DataFrame],
    metrics: MetricSelection,
    by: Sequence[str] = (),
    period: str | None = None,
    filters: Filters | None = None,
    between: tuple[date, date] | None = None,
) -> DataFrame:
    """Return one row of metrics per period and combination of ``by`` members present in the source fact tables.

    ``metrics`` lists names from the catalogue, or maps output columns to names, ``Pick`` objects or formulas.
    ``period`` is a grain from day to year. ``filters`` gives the members to keep per dimension (None matches
    nulls), and ``between`` the inclusive date range to report on; earlier periods needed for comparisons are
    still read. If a fact lacks a dimension (shipments have no vendor, for example), its measures are not grouped
    or filtered by that dimension. Unknown names raise ``ValueError``.
    """
    plan = _EvaluationPlan(
        tables, metrics, TimeAxis(period, between and tuple(between)), filters or {}
    )
    return plan.result(_validate_dimensions(by), one_at_a_time=False)


def evaluate_by_dimension(
    tables: Mapping[str, DataFrame],
    metrics: MetricSelection,
    dimensions: Sequence[str],
    period: str | None = None,
    filters: Filters | None = None,
    between: tuple[date, date] | None = None,
) -> DataFrame:
    """Like ``evaluate``, but group by each dimension separately: one row per ``dimension`` and ``member``.

    Members are cast to strings. Dimensions that apply to the same measures and ranks share fact table scans.
    """
    plan = _EvaluationPlan(
        tables, metrics, TimeAxis(period, between and tuple(between)), filters or {}
    )
    dimension_groups = defaultdict(list)
    for dimension in _validate_dimensions(dimensions):
        dimension_groups[plan.sliced_by(dimension)].append(dimension)
    return union_by_name(
        plan.result(group, one_at_a_time=True) for group in dimension_groups.values()
    )


class _FactSource(NamedTuple):
    """A fact table with specific grouping and filter overrides. Measures with the same source read the same rows."""

    fact: Fact
    ungrouped: frozenset[str] = frozenset()
    unfiltered: frozenset[str] = frozenset()

    def is_grouped_by(self, dimension: str) -> bool:
        return dimension not in self.ungrouped and self.fact.reaches(
            DIMENSIONS[dimension]
        )

    def is_filtered_by(self, dimension: str) -> bool:
        return dimension not in self.unfiltered and self.fact.reaches(
            DIMENSIONS[dimension]
        )


class _RankSpec(NamedTuple):
    """A request to rank ``value``, the current row's ``formula`` result, among the members of dimension ``among``."""

    value: Column
    formula: Formula
    among: str


class _EvaluationPlan:
    """Collects the measures and ranks that the selected metrics depend on, then computes them for a grouping."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        metrics: MetricSelection,
        axis: TimeAxis,
        filters: Filters,
    ):
        _validate_dimensions(filters)
        self._tables = tables
        self._axis = axis
        self._filters = filters
        self._names: dict[tuple[_FactSource, Measure], str] = {}
        self._needs: dict[_FactSource, dict[Timeframe, dict[str, Measure]]] = (
            defaultdict(lambda: defaultdict(dict))
        )
        self._ranks: dict[str, _RankSpec] = {}
        self._metrics: dict[tuple[str, Scope], Column] = {}
        self._outputs = [
            formula(MetricContext(self)).alias(name)
            for name, formula in _resolve_formulas(metrics).items()
        ]

    def metric(self, name: str, scope: Scope) -> Column:
        if (name, scope) not in self._metrics:
            definition = METRICS[_validate_metric(name)]
            context = MetricContext(self, scope)
            is_measure = isinstance(definition, Measure)
            self._metrics[name, scope] = (
                context(definition) if is_measure else definition(context)
            )
        return self._metrics[name, scope]

    def measure(self, measure: Measure, scope: Scope) -> Column:
        source = _FactSource(
            measure.fact, scope.ungrouped, scope.unfiltered.intersection(self._filters)
        )
        timeframe = scope.timeframe if measure.fact.dated_by else CURRENT_TIMEFRAME
        name = self._names.setdefault((source, measure), f"measure_{len(self._names)}")
        self._needs[source][timeframe][name] = measure
        measure_col = F.col(f"{name}_{timeframe.label}")
        return or_zero(measure_col) if measure.zero_if_empty else measure_col

    def days(self, timeframe: Timeframe) -> Column:
        return self._bounded_axis.days(timeframe)

    def rank(self, formula: Formula, among: str, scope: Scope) -> Column:
        name = f"rank_{len(self._ranks)}"
        self._ranks[name] = _RankSpec(
            formula(MetricContext(self, scope)),
            lambda m: formula(MetricContext(m.figures, scope)),
            among,
        )
        return F.col(name)

    def sliced_by(self, dimension: str) -> tuple[bool, ...]:
        """Return one flag per required source and rank, indicating whether the dimension applies to it."""
        rank_flags = (rank.among == dimension for rank in self._ranks.values())
        return (
            *(source.is_grouped_by(dimension) for source in self._needs),
            *rank_flags,
        )

    def result(self, dimensions: Sequence[str], one_at_a_time: bool) -> DataFrame:
        keys = [*self._axis.keys, *_get_dimension_columns(dimensions, one_at_a_time)]
        dfs_by_keys = defaultdict(list)
        for group_keys, agg_df in self._aggregates(dimensions, one_at_a_time):
            dfs_by_keys[group_keys].append(agg_df)
        if tuple(keys) not in dfs_by_keys:
            # No measure is aggregated at this grain, so derive the groups from order lines, which have every dimension.
            grouping = self._grouping(
                ORDERS, dimensions, one_at_a_time, list(self._filters), self._axis
            )
            dfs_by_keys[tuple(keys)] = list(
                _aggregate_fact(
                    {CURRENT_TIMEFRAME: {"lines": count_measure(ORDERS)}}, grouping
                )
            )

        result_df = _merge_on_keys(dfs_by_keys.pop(tuple(keys)), keys)
        if keys:
            result_df = result_df.where("occurs")
        for join_keys, dfs in dfs_by_keys.items():
            coarse_df = _merge_on_keys(dfs, join_keys).drop("occurs")
            result_df = (
                join_null_safe(result_df, coarse_df, join_keys, "left")
                if join_keys
                else with_scalars(result_df, coarse_df)
            )
        for name, rank in self._ranks.items():
            if rank.among in dimensions:
                member_col = "member" if one_at_a_time else DIMENSIONS[rank.among]
                result_df = _with_rank(result_df, name, rank.value, member_col, keys)
            else:
                result_df = _with_rank_among_peers(
                    result_df,
                    name,
                    rank.value,
                    self._rivals(rank, dimensions, one_at_a_time),
                    keys,
                )
        return result_df.select(*keys, *self._outputs)

    def _rivals(
        self, rank: _RankSpec, dimensions: Sequence[str], one_at_a_time: bool
    ) -> DataFrame:
        """Return the ``ranked_value`` of each non-null member of the ranked dimension, keyed like the result."""
        if one_at_a_time:
            return union_by_name(
                self._rivals(rank, [name], False)
                .withColumns(
                    {
                        "dimension": F.lit(name),
                        "member": F.col(DIMENSIONS[name]).cast("string"),
                    }
                )
                .drop(DIMENSIONS[name])
                for name in dimensions
            )
        peer_plan = _EvaluationPlan(
            self._tables, {"ranked_value": rank.formula}, self._axis, self._filters
        )
        member_col = DIMENSIONS[rank.among]
        return (
            peer_plan.result([*dimensions, rank.among], False)
            .where(F.col(member_col).isNotNull())
            .drop(member_col)
        )

    def _aggregates(
        self, dimensions: Sequence[str], one_at_a_time: bool
    ) -> Iterator[tuple[tuple, DataFrame]]:
        """Yield (grouping keys, DataFrame) pairs that together cover all required measures."""
        scans = defaultdict(lambda: defaultdict(dict))
        for source, by_timeframe in self._needs.items():
            group_dims = tuple(filter(source.is_grouped_by, dimensions))
            filter_dims = tuple(filter(source.is_filtered_by, self._filters))
            # Split the scans so that only measures needed over custom timeframes incur the cost of the calendar join.
            custom_timeframe_measures = (
                measures
                for timeframe, measures in by_timeframe.items()
                if not self._axis.is_own_period(timeframe)
            )
            calendar_measure_names = {
                name for measures in custom_timeframe_measures for name in measures
            }
            for timeframe, measures in by_timeframe.items():
                axis = self._axis_of(source.fact, timeframe)
                for name, measure in measures.items():
                    scans[
                        source.fact,
                        group_dims,
                        filter_dims,
                        axis,
                        name in calendar_measure_names,
                    ][timeframe][name] = measure
        for (
            fact,
            group_dims,
            filter_dims,
            axis,
            _,
        ), required_measures in scans.items():
            grouping = self._grouping(
                fact,
                group_dims,
                one_at_a_time,
                filter_dims,
                axis,
                list(required_measures),
            )
            for agg_df in _aggregate_fact(required_measures, grouping):
                yield (*axis.keys, *grouping.dimensions), agg_df

    def _grouping(
        self,
        fact: Fact,
        group_dims: Sequence[str],
        one_at_a_time: bool,
        filter_dims: Sequence[str],
        axis: TimeAxis,
        timeframes: Sequence[Timeframe] = (),
    ) -> Grouping:
        extra_timeframes = [
            timeframe for timeframe in timeframes if timeframe != CURRENT_TIMEFRAME
        ]
        df = fact.rows(self._tables, axis.reach(extra_timeframes))
        df = with_lookups(
            df,
            self._tables,
            (DIMENSIONS[dimension] for dimension in (*group_dims, *filter_dims)),
        )
        for dimension in filter_dims:
            df = df.where(_is_member(DIMENSIONS[dimension], self._filters[dimension]))
        if group_dims and one_at_a_time:
            stack_args = ", ".join(
                f"'{name}', CAST({DIMENSIONS[name]} AS STRING)" for name in group_dims
            )
            df = df.selectExpr(
                "*", f"stack({len(group_dims)}, {stack_args}) AS (dimension, member)"
            )
        return Grouping(
            self._tables,
            df,
            _get_dimension_columns(group_dims, one_at_a_time),
            axis,
            extra_timeframes,
        )

    def _axis_of(self, fact: Fact, timeframe: Timeframe) -> TimeAxis:
        if not fact.dated_by:
            return TimeAxis()
        return self._axis if timeframe == CURRENT_TIMEFRAME else self._bounded_axis

    @cached_property
    def _bounded_axis(self) -> TimeAxis:
        """The time axis for formulas that need an end date. Defaults to the date range of the order history."""
        if self._axis.grain or self._axis.between:
            return self._axis
        min_date, max_date = (
            ORDERS.rows(self._tables).agg(F.min("day"), F.max("day")).first()
        )
        return TimeAxis(
            between=(min_date or date(1970, 1, 1), max_date or date(1970, 1, 1))
        )


def _aggregate_fact(
    required_measures: Mapping[Timeframe, Mapping[str, Measure]], grouping: Grouping
) -> Iterator[DataFrame]:
    """Aggregate a fact table into one column per required measure and timeframe.

    The ``occurs`` column flags groups that are present in the current timeframe.
    """
    all_measures = {
        name: measure
        for measures in required_measures.values()
        for name, measure in measures.items()
    }
    keys = [*grouping.axis.keys, *grouping.dimensions]
    timeframe_expr = (
        "timeframe" if grouping.has_timeframes else f"'{CURRENT_TIMEFRAME.label}'"
    )
    for rollup_df in roll_up(all_measures, grouping):
        measure_exprs = [
            f"IF({timeframe_expr} = '{timeframe.label}', {name}, NULL) AS {name}_{timeframe.label}"
            for timeframe, measures in required_measures.items()
            for name in measures
            if name in rollup_df.columns
        ]
        yield rollup_df.selectExpr(
            *keys,
            *measure_exprs,
            f"{timeframe_expr} = '{CURRENT_TIMEFRAME.label}' AS occurs",
        )


def _merge_on_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge the DataFrames' measure columns on ``keys``. Equivalent to a full outer join, with a single shuffle."""
    union_df = union_by_name(dfs)
    agg_exprs = (
        F.expr(f"max({name}) AS {name}")
        for name in union_df.columns
        if name not in keys
    )
    return union_df.groupBy(*keys).agg(*agg_exprs)


def _with_rank(
    df: DataFrame,
    rank_col: str,
    value: Column,
    member_col: str | None,
    keys: Sequence[str],
) -> DataFrame:
    """Add the descending dense rank of ``value`` among non-null members, partitioned by the remaining keys."""
    if member_col is None:
        return df.withColumn(rank_col, F.lit(None).cast("bigint"))
    values_df = df.withColumn(
        "ranked_value", F.when(F.col(member_col).isNotNull(), value)
    )
    ranked_df = dense_rank_descending(
        values_df, "ranked_value", [key for key in keys if key != member_col], rank_col
    )
    return ranked_df.withColumn(
        rank_col, F.when(F.col("ranked_value").isNotNull(), F.col(rank_col))
    )


def _with_rank_among_peers(
    df: DataFrame,
    rank_col: str,
    value: Column,
    peers_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Add the descending dense rank of each row's ``value`` among the rows of ``peers_df`` with the same keys."""
    union_df = union_by_name(
        [df.withColumns({"ranked_value": value, "is_own": F.lit(True)}), peers_df]
    )
    ranked_df = dense_rank_descending(union_df, "ranked_value", keys, rank_col).where(
        "is_own"
    )
    return ranked_df.withColumn(
        rank_col, F.when(F.col("ranked_value").isNotNull(), F.col(rank_col))
    )


def _get_dimension_columns(dimensions: Sequence[str], one_at_a_time: bool) -> list[str]:
    if dimensions and one_at_a_time:
        return ["dimension", "member"]
    return [DIMENSIONS[dimension] for dimension in dimensions]


def _is_member(column: str, members: Collection[Any]) -> Column:
    condition = F.col(column).isin([member for member in members if member is not None])
    return condition | F.col(column).isNull() if None in members else condition


def _resolve_formulas(metrics: MetricSelection) -> dict[str, Formula]:
    if not metrics:
        raise ValueError("name at least one metric")
    metrics_by_name = (
        metrics if isinstance(metrics, Mapping) else {name: name for name in metrics}
    )
    formulas = {
        name: Pick(metric) if isinstance(metric, str) else metric
        for name, metric in metrics_by_name.items()
    }
    for formula in formulas.values():
        if isinstance(formula, Pick):
            _validate_metric(formula.metric)
    return formulas


def _validate_metric(name: str) -> str:
    if name not in METRICS:
        raise ValueError(f"unknown metric: {name!r}")
    return name


def _validate_dimensions(names: Iterable[str]) -> list[str]:
    if unknown := [name for name in names if name not in DIMENSIONS]:
        raise ValueError(
            f"unknown dimension: {unknown[0]!r}; choose from {', '.join(DIMENSIONS)}"
        )
    return list(dict.fromkeys(names))
