"""Modifiers for any metric: period variants, reporting bases, and variance against the prior year or a target.

The basis is applied first, then the period variant, then the variance view.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.core import ratio
from quayline.metrics.context import MetricContext, Formula
from quayline.metrics.periods import Span

# Minimum attainment for a below-target metric to be rated "Watch" rather than "Off plan".
WATCH_THRESHOLD = 0.9
TARGETS = {"revenue": "revenue_target", "gross_sales": "revenue_target"}


def earlier(value: Formula, months: int) -> Formula:
    return lambda ctx: value(ctx.earlier(months))


def over(value: Formula, span: Span) -> Formula:
    return lambda ctx: value(ctx.over(span))


def change(value: Formula, months: int) -> Formula:
    return lambda ctx: value(ctx) - value(ctx.earlier(months))


def growth(value: Formula, months: int) -> Formula:
    return lambda ctx: ratio(change(value, months)(ctx), value(ctx.earlier(months)))


PERIOD_VARIANTS: dict[str, Callable[[Formula], Formula]] = {
    "current": lambda value: value,
    "prior_month": lambda value: earlier(value, 1),
    "mom": lambda value: change(value, 1),
    "mom_rate": lambda value: growth(value, 1),
    "prior_year": lambda value: earlier(value, 12),
    "yoy": lambda value: change(value, 12),
    "yoy_rate": lambda value: growth(value, 12),
    "ytd": lambda value: over(value, Span.YEAR_TO_DATE),
    "prior_ytd": lambda value: earlier(over(value, Span.YEAR_TO_DATE), 12),
    "ytd_rate": lambda value: growth(over(value, Span.YEAR_TO_DATE), 12),
    "rolling_12m": lambda value: over(value, Span.TWELVE_MONTHS),
    "rolling_13w": lambda value: over(value, Span.THIRTEEN_WEEKS),
}

# Each basis maps the requested metric name to the metric that is reported.
BASES: dict[str, Callable[[str], str]] = {
    "net": lambda metric: metric,
    "gross": lambda metric: "gross_sales" if metric == "revenue" else metric,
    "returns": lambda metric: metric if "return" in metric else "return_value",
}


def _target_view(_: Formula, target: Formula | None) -> Formula:
    return target or (lambda ctx: F.lit(None).cast("double"))


def _status_view(value: Formula, target: Formula | None) -> Formula:
    def compute_status(ctx: MetricContext) -> Column:
        if target is None:
            return F.lit(None).cast("string")
        attainment = ratio(value(ctx), target(ctx))
        return (
            F.when(attainment >= 1, "On plan")
            .when(attainment >= WATCH_THRESHOLD, "Watch")
            .otherwise("Off plan")
        )

    return compute_status


# Each view takes the metric formula and its optional target formula.
VARIANCE_VIEWS: dict[str, Callable[[Formula, Formula | None], Formula]] = {
    "actual": lambda value, target: value,
    "target": _target_view,
    "delta": lambda value, target: change(value, 12),
    "delta_rate": lambda value, target: growth(value, 12),
    "status": _status_view,
}

# Variants and views that compute a difference, which is undefined for label metrics.
_COMPARISONS = {"mom", "mom_rate", "yoy", "yoy_rate", "ytd_rate", "delta", "delta_rate"}


@dataclass(frozen=True)
class Pick:
    """A metric name with the period variant, basis and variance view to apply."""

    metric: str
    variant: str = "current"
    basis: str = "net"
    view: str = "actual"

    def __post_init__(self) -> None:
        choices = (
            ("variant", PERIOD_VARIANTS),
            ("basis", BASES),
            ("view", VARIANCE_VIEWS),
        )
        for option, valid_values in choices:
            if getattr(self, option) not in valid_values:
                raise ValueError(
                    f"unknown {option}: {getattr(self, option)!r}; choose from {', '.join(valid_values)}"
                )

    def __call__(self, ctx: MetricContext) -> Column:
        metric_name = BASES[self.basis](self.metric)
        apply_variant = PERIOD_VARIANTS[self.variant]
        if metric_name.endswith("_label") and {self.variant, self.view} & _COMPARISONS:
            return F.lit(None).cast("string")
        target = (
            apply_variant(attrgetter(TARGETS[metric_name]))
            if metric_name in TARGETS
            else None
        )
        return VARIANCE_VIEWS[self.view](
            apply_variant(attrgetter(metric_name)), target
        )(ctx)
