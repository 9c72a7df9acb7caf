"""Confidence intervals for proportions."""

from __future__ import annotations

from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.core import ColumnOrName, as_column, clamp, ratio

# Dashboards report 95% intervals using the conventional two-decimal critical value.
DASHBOARD_Z = 1.96


class Interval(NamedTuple):
    low: Column
    center: Column
    high: Column


def critical_z(alpha: float = 0.05) -> float:
    """Return the two-sided critical value of the standard normal distribution."""
    return NormalDist().inv_cdf(1 - alpha / 2)


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, z: float
) -> Interval:
    """Return the Wilson score interval as fractions (null for zero trials). Suits small samples and extreme rates."""
    k = as_column(successes).cast("double")
    n = as_column(trials).cast("double")
    center = F.when(n > 0, (k + z * z / 2) / (n + z * z))
    half_width = z * F.sqrt(ratio(k * (n - k), n) + z * z / 4) / (n + z * z)
    return Interval(
        low=F.when((n > 0) & (k == 0), 0.0).otherwise(center - half_width),
        center=center,
        high=F.when((n > 0) & (k == n), 1.0).otherwise(center + half_width),
    )


def wald_interval(successes: ColumnOrName, trials: ColumnOrName, z: float) -> Interval:
    """Return the normal-approximation interval clamped to [0, 1] (null for zero trials)."""
    rate = ratio(successes, trials)
    half_width = z * F.sqrt(ratio(rate * (1 - rate), trials))
    return Interval(
        clamp(rate - half_width, 0.0, 1.0), rate, clamp(rate + half_width, 0.0, 1.0)
    )
