"""Evaluation context for metric formulas: resolves metrics and measures within an adjustable scope."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column

from quayline.metrics.measures import Measure
from quayline.metrics.model import DIMENSIONS
from quayline.metrics.periods import CURRENT_TIMEFRAME, Span, Timeframe


@dataclass(frozen=True)
class Scope:
    """The timeframe to aggregate over, and the dimensions whose grouping or filter is ignored."""

    timeframe: Timeframe = CURRENT_TIMEFRAME
    ungrouped: frozenset[str] = frozenset()
    unfiltered: frozenset[str] = frozenset()


class ColumnProvider(Protocol):
    """Provides the column expressions that formulas reference."""

    def metric(self, name: str, scope: Scope) -> Column: ...

    def measure(self, measure: Measure, scope: Scope) -> Column: ...

    def days(self, timeframe: Timeframe) -> Column: ...

    def rank(self, formula: Formula, among: str, scope: Scope) -> Column: ...


@dataclass(frozen=True)
class MetricContext:
    """Resolves catalogue metrics (``m.revenue``) and measures (``m(measure)``) for the current row."""

    figures: ColumnProvider
    scope: Scope = Scope()

    def __call__(self, measure: Measure) -> Column:
        return self.figures.measure(measure, self.scope)

    def __getattr__(self, metric: str) -> Column:
        if metric.startswith("_"):
            raise AttributeError(metric)
        return self.figures.metric(metric, self.scope)

    def days(self) -> Column:
        """Return the number of calendar days in the scope's timeframe."""
        return self.figures.days(self.scope.timeframe)

    def rank(self, formula: Formula, among: str) -> Column:
        """Return the descending dense rank of a formula's value among a dimension's members.

        A row that is not grouped by the dimension gets the rank that its own value would have among those members.
        """
        return self.figures.rank(formula, among, self.scope)

    def earlier(self, months: int) -> MetricContext:
        """Return a context with the timeframe shifted back by ``months``."""
        timeframe = self.scope.timeframe
        return self._with(
            timeframe=replace(timeframe, months_back=timeframe.months_back + months)
        )

    def over(self, span: Span) -> MetricContext:
        """Return a context whose timeframe covers ``span`` and has the same end date."""
        return self._with(timeframe=replace(self.scope.timeframe, span=span))

    def across(self, *dimensions: str) -> MetricContext:
        """Return a context that ignores grouping by the given dimensions. Filters still apply."""
        return self._with(ungrouped=self.scope.ungrouped.union(dimensions))

    def overall(self) -> MetricContext:
        """Return a context that aggregates across all dimensions within the row's period. Filters still apply."""
        return self.across(*DIMENSIONS)

    def regardless_of(self, dimension: str) -> MetricContext:
        """Return a context that ignores a dimension's grouping and filter, for formulas that filter it themselves."""
        return self.across(dimension)._with(
            unfiltered=self.scope.unfiltered | {dimension}
        )

    def _with(self, **changes) -> MetricContext:
        return MetricContext(self.figures, replace(self.scope, **changes))


Formula = Callable[[MetricContext], Column]
