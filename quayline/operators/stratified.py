"""Stratified risk difference between two arms, adjusted for a confounder by inverse-variance weighting.

A single aggregation reduces the units to four counts per stratum. All other statistics, including the
leave-one-out estimates, are derived from those counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.intervals import critical_z

# Keeps the weight of a stratum finite when an arm's rate is exactly 0 or 1.
VARIANCE_FLOOR = 1e-8


@dataclass(frozen=True)
class StudyDesign:
    """Pre-registered study thresholds, fixed before the results are inspected."""

    min_stratum_arm: int = 20
    min_arm: int = 30
    alpha: float = 0.05
    power: float = 0.80
    practical_effect: float = 0.02
    min_flip_effect: float = 0.01


def summarize_strata(
    units_df: DataFrame, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Aggregate units with boolean ``treated`` and ``outcome`` columns into one row per ``stratum``.

    A stratum is ``used`` if both arms meet the minimum sample size. Used strata get a risk difference
    (``stratum_rd``) and a ``weight``. If there are at least two, each also gets a leave-one-out estimate
    (``rd_without``), its ``shift`` from the full estimate and a ``sign_flip`` flag.
    """
    counts_df = units_df.groupBy("stratum").agg(
        F.expr("count_if(treated) AS n_treated"),
        F.expr("count_if(NOT treated) AS n_control"),
        F.expr("count_if(treated AND outcome) AS events_treated"),
        F.expr("count_if(NOT treated AND outcome) AS events_control"),
    )
    variance_template = "greatest(p_{0} * (1 - p_{0}), {1}D) / n_{0}"
    variance = " + ".join(
        variance_template.format(arm, VARIANCE_FLOOR) for arm in ("treated", "control")
    )
    strata_df = counts_df.selectExpr(
        "*",
        "try_divide(events_treated, n_treated) AS p_treated",
        "try_divide(events_control, n_control) AS p_control",
        f"least(n_treated, n_control) >= {max(design.min_stratum_arm, 1)} AS used",
    ).selectExpr(
        "*",
        "IF(used, p_treated - p_control, NULL) AS stratum_rd",
        f"IF(used, 1 / ({variance}), NULL) AS weight",
    )
    leave_one_out_rd = f"try_divide({_leave_one_out_sum_sql('weight * stratum_rd')}, {_leave_one_out_sum_sql('weight')})"
    return strata_df.selectExpr(
        "*",
        "try_divide(sum(weight * stratum_rd) OVER (), sum(weight) OVER ()) AS adjusted_rd",
        f"IF(used, {leave_one_out_rd}, NULL) AS rd_without",
    ).selectExpr(
        "*",
        "abs(rd_without - adjusted_rd) AS shift",
        f"adjusted_rd * rd_without < 0 AND abs(adjusted_rd) >= {design.min_flip_effect}D AS sign_flip",
    )


def estimate_adjusted_difference(
    strata_df: DataFrame, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Estimate the crude and adjusted risk differences from the output of ``summarize_strata``.

    Returns one row, which includes the confidence interval and leave-one-out sensitivity metrics.
    """
    z = critical_z(design.alpha)
    return strata_df.selectExpr(
        "coalesce(sum(n_treated), 0) AS n_treated",
        "coalesce(sum(n_control), 0) AS n_control",
        "try_divide(sum(events_treated), sum(n_treated)) AS p_treated",
        "try_divide(sum(events_control), sum(n_control)) AS p_control",
        "count_if(used) AS strata_used",
        "count_if(NOT used) AS strata_dropped",
        "max(adjusted_rd) AS adjusted_rd",
        "try_divide(1, sqrt(sum(weight))) AS se",
        "count_if(sign_flip) > 0 AS sign_flip",
        "max(shift) AS max_shift",
        "max_by(stratum, struct(shift, stratum)) FILTER (WHERE shift IS NOT NULL) AS pivotal_stratum",
    ).selectExpr(
        "*",
        "p_treated - p_control AS crude_rd",
        """sqrt(try_divide(p_treated * (1 - p_treated), n_treated) + try_divide(p_control * (1 - p_control), n_control))
        AS crude_se""",
        f"adjusted_rd - {z}D * se AS ci_low",
        f"adjusted_rd + {z}D * se AS ci_high",
    )


def with_verdict(
    estimate_df: DataFrame, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Add decision, power and sensitivity columns to the output of ``estimate_adjusted_difference``.

    ``signal`` indicates whether the confidence interval lies beyond the practical effect threshold.
    ``detectable_effect`` and ``powered`` indicate whether the arms are large enough to detect such an effect.
    ``nullification_bias`` and ``e_value`` quantify the unmeasured confounding needed to explain away the result.
    ``verdict`` equals ``signal`` unless the estimate is unstable or the sample is too small.
    """
    z = critical_z(design.alpha)
    z_power = NormalDist().inv_cdf(design.power)
    min_effect = f"{design.practical_effect}D"
    is_small_sample = f"least(n_treated, n_control) < {design.min_arm}"
    base_rate = "least(greatest(p_control, 0.01D), 0.99D)"
    std_error = f"sqrt({base_rate} * (1 - {base_rate}) * (try_divide(1, n_treated) + try_divide(1, n_control)))"
    rr_magnitude = "greatest(risk_ratio, 1 / risk_ratio)"
    return estimate_df.selectExpr(
        "*",
        f"""CASE WHEN {is_small_sample} THEN 'hold'
                 WHEN ci_low > {min_effect} THEN 'prioritize'
                 WHEN ci_high < -{min_effect} THEN 'do_not_prioritize'
                 ELSE 'hold' END AS signal""",
        f"{z + z_power}D * {std_error} AS detectable_effect",
        f"abs(adjusted_rd) - least(abs(adjusted_rd), {z}D * se) AS nullification_bias",
        "IF(p_treated > 0, try_divide(p_treated, p_control), NULL) AS risk_ratio",
    ).selectExpr(
        "*",
        f"detectable_effect <= {min_effect} AS powered",
        f"{rr_magnitude} + sqrt({rr_magnitude} * ({rr_magnitude} - 1)) AS e_value",
        f"""CASE WHEN {is_small_sample} THEN 'hold'
                 WHEN signal = 'prioritize' AND sign_flip THEN 'unstable'
                 WHEN signal = 'hold' AND detectable_effect > {min_effect} THEN 'underpowered'
                 ELSE signal END AS verdict""",
    )


def _leave_one_out_sum_sql(value_sql: str) -> str:
    """Build SQL that sums an expression over all other strata, as the preceding sum plus the following sum.

    Subtracting a stratum from the total would cause catastrophic cancellation whenever its floored variance gives
    it nearly all the weight.
    """
    sum_template = "coalesce(sum({}) OVER (ORDER BY stratum {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    return f"{sum_template.format(value_sql, 'ASC')} + {sum_template.format(value_sql, 'DESC')}"
