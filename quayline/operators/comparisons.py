"""Two-sample tests and correlations, computed from counts and moments aggregated in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import is_finite, ratio
from quayline.functions.distributions import critical_t, normal_p_value, student_p_value
from quayline.functions.intervals import critical_z, wald_interval


def mean_confidence_intervals(
    df: DataFrame, value_col: str, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Return ``n``, ``mean`` and ``std`` of each group's finite values, with a t confidence interval for the mean."""
    stats_df = df.groupBy(*by).agg(
        _summary_stats(F.when(is_finite(value_col), F.col(value_col))).alias("moments")
    )
    return _with_confidence_interval(stats_df.select(*by, "moments.*"), alpha)


def welch_test(
    df: DataFrame,
    value_col: str,
    arms: Mapping[str, Column],
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Compare the mean of ``value_col`` in two named arms with Welch's t-test (unequal variances).

    Returns one row per group and arm with the arm's mean, its confidence interval and the test result for the
    first arm minus the second. Arms are filter conditions and may overlap. The test result is null if an arm has
    fewer than two values or both have zero variance.
    """
    (name_a, in_a), (name_b, in_b) = arms.items()
    stats_df = (
        df.where(is_finite(value_col))
        .groupBy(*by)
        .agg(
            _summary_stats(F.when(in_a, F.col(value_col))).alias("a"),
            _summary_stats(F.when(in_b, F.col(value_col))).alias("b"),
        )
    )
    se_sq_a, se_sq_b = (ratio(F.col(f"{arm}.std") ** 2, f"{arm}.n") for arm in "ab")
    dof_denominator = ratio(se_sq_a**2, F.col("a.n") - 1) + ratio(
        se_sq_b**2, F.col("b.n") - 1
    )
    arm_stats = F.array(
        F.col("a").withField("arm", F.lit(name_a)),
        F.col("b").withField("arm", F.lit(name_b)),
    )
    results_df = stats_df.select(
        *by,
        F.inline(arm_stats),
        ratio(F.col("a.mean") - F.col("b.mean"), F.sqrt(se_sq_a + se_sq_b)).alias(
            "t_statistic"
        ),
        ratio((se_sq_a + se_sq_b) ** 2, dof_denominator).alias("df"),
    )
    return (
        _with_confidence_interval(results_df, alpha)
        .select(
            *by, "arm", "n", "mean", "std", "ci_low", "ci_high", "t_statistic", "df"
        )
        .withColumn("p_value", student_p_value("t_statistic", "df"))
        .withColumn("significant", F.col("p_value") < alpha)
    )


def two_proportion_test(
    df: DataFrame,
    success: Column,
    in_a: Column,
    in_b: Column,
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Run a pooled two-proportion z-test, with Wald intervals, for each group that has both arms."""
    counts_df = (
        df.where(in_a | in_b)
        .groupBy(*by)
        .agg(
            F.count_if(in_a).alias("n_a"),
            F.count_if(in_b).alias("n_b"),
            F.count_if(in_a & success).alias("wins_a"),
            F.count_if(in_b & success).alias("wins_b"),
        )
    )
    ci_a, ci_b = (
        wald_interval(f"wins_{arm}", f"n_{arm}", critical_z(alpha)) for arm in "ab"
    )
    pooled_rate = F.expr("try_divide(wins_a + wins_b, n_a + n_b)")
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * F.expr("try_divide(1, n_a) + try_divide(1, n_b)")
    )
    z = F.coalesce(ratio(ci_a.center - ci_b.center, std_error), F.lit(0.0))
    return counts_df.where("n_a > 0 AND n_b > 0").select(
        *by,
        "n_a",
        "n_b",
        ci_a.center.alias("p_a"),
        ci_b.center.alias("p_b"),
        (ci_b.center - ci_a.center).alias("lift"),
        z.alias("z"),
        normal_p_value(z).alias("p_value"),
        ci_a.low.alias("a_low"),
        ci_a.high.alias("a_high"),
        ci_b.low.alias("b_low"),
        ci_b.high.alias("b_high"),
    )


def correlations(
    df: DataFrame, pairs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute each named pair's Pearson correlation over rows where both are finite; null if either is constant."""
    results = []
    for name, (x_col, y_col) in pairs.items():
        both_finite = is_finite(x_col) & is_finite(y_col)
        x = F.when(both_finite, x_col.cast("double"))
        y = F.when(both_finite, y_col.cast("double"))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        coefficient = F.when(
            has_variance, ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        )
        results.append(
            F.struct(
                F.lit(name).alias("pair"),
                F.count(x).alias("n"),
                coefficient.alias("correlation"),
            )
        )
    return df.agg(F.array(*results).alias("pairs")).select(F.inline("pairs"))


def _summary_stats(value: Column) -> Column:
    return F.struct(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
    )


def _with_confidence_interval(stats_df: DataFrame, alpha: float) -> DataFrame:
    margin = critical_t(F.col("n") - 1, alpha) * ratio("std", F.sqrt("n"))
    return stats_df.withColumns(
        {"ci_low": F.col("mean") - margin, "ci_high": F.col("mean") + margin}
    )
