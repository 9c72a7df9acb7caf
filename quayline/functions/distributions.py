"""Tail probabilities and critical values that Spark SQL lacks. Intended for aggregated rows, one per test."""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.core import ColumnOrName

# P-values below this threshold are negligible and are reported as 0.
MIN_P_VALUE = 1e-9
# Above this many degrees of freedom, a corrected normal approximation is more accurate than log-gamma differences.
_NORMAL_APPROX_DOF = 1e6


def normal_two_tailed_prob(z: float) -> float:
    """Return P(|Z| > |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2))


def student_two_tailed_prob(t: float, dof: float) -> float:
    """Return P(|T| > |t|) for Student's t-distribution with ``dof`` degrees of freedom, which may be fractional."""
    if dof > _NORMAL_APPROX_DOF:
        return normal_two_tailed_prob(
            t * (1 - 1 / (4 * dof)) / math.sqrt(1 + t * t / (2 * dof))
        )
    x_central = t * t / (dof + t * t)
    x_tail = dof / (dof + t * t)
    if t * t < min(dof, 16):
        return 1 - _incomplete_beta(x_central, 0.5, dof / 2)
    return _incomplete_beta(x_tail, dof / 2, 0.5)


def find_student_critical_value(dof: float, alpha: float) -> float:
    """Find the two-sided critical t value for significance level ``alpha`` by bisection."""
    low, high = 0.0, 1.0
    while student_two_tailed_prob(high, dof) > alpha:
        low, high = high, 2 * high
    while high - low > 1e-14 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if student_two_tailed_prob(mid, dof) > alpha else (low, mid)
        )
    return high


def normal_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of a z statistic."""
    return _apply_if_finite(
        lambda z_value: _zero_tiny_p_value(normal_two_tailed_prob(z_value)), z
    )


def student_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return _apply_if_finite(
        lambda t_value, dof_value: _zero_tiny_p_value(
            student_two_tailed_prob(t_value, dof_value)
        ),
        t,
        dof,
    )


def critical_t(dof: ColumnOrName, alpha: float) -> Column:
    """Return the two-sided critical value of Student's t-distribution."""
    return _apply_if_finite(
        lambda dof_value: (
            find_student_critical_value(dof_value, alpha) if dof_value > 0 else None
        ),
        dof,
    )


def _zero_tiny_p_value(p_value: float) -> float:
    return 0.0 if p_value < MIN_P_VALUE else p_value


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function using its hypergeometric series (DLMF 8.17.8)."""
    if x == 0:
        return 0.0
    series_sum, term, n = 1.0, 1.0, 0
    while term > 1e-17 * series_sum:
        term *= x * (a + b + n) / (a + 1 + n)
        series_sum += term
        n += 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * series_sum / a


def _apply_if_finite(func: Callable[..., float | None], *cols: ColumnOrName) -> Column:
    """Apply a scalar float function as a pandas UDF, returning null where any argument is null or non-finite."""

    @F.pandas_udf("double")
    def apply(*batch: pd.Series) -> pd.Series:
        rows = zip(*(series.astype("float64") for series in batch))
        return pd.Series(
            [func(*row) if all(map(math.isfinite, row)) else None for row in rows],
            dtype=float,
        )

    return apply(*cols)
