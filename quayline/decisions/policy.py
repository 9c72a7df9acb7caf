"""Recommend the next action based on study results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.decisions.attribution import late_revenue_by_warehouse
from quayline.decisions.economics import (
    rank_warehouses_by_late_revenue,
    decompose_late_revenue,
)
from quayline.decisions.studies import (
    ADVANCE_STUDY,
    estimate_expedite_gap,
    estimate_warehouse_gap,
)
from quayline.operators.stratified import StudyDesign


def recommend_action(
    tables: Mapping[str, DataFrame], design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Return one row: ``investigate`` if the target warehouse's study verdict is ``prioritize``, otherwise ``hold``.

    The warehouse's late revenue and its volume/excess decomposition are included for context and do not affect the
    decision. Neither does the expediting study, which is reported as ``refused_study``. If no estimate is available,
    the decision is ``hold`` with no warehouse details.
    """
    orders = tables["fact_orders"]
    warehouses = tables["dim_warehouse"]
    has_estimate = F.col("strata_used") > 0
    decision_df = estimate_warehouse_gap(tables, design).select(
        F.when(F.col("verdict") == "prioritize", "investigate")
        .otherwise("hold")
        .alias("decision"),
        F.when(has_estimate, F.col("verdict")).alias("verdict"),
        F.when(has_estimate, F.col("target_warehouse")).alias("warehouse_name"),
        (100 * F.col("adjusted_rd")).alias("gap_pp"),
        (100 * F.col("ci_low")).alias("ci_low_pp"),
        (100 * F.col("ci_high")).alias("ci_high_pp"),
    )
    top_warehouses = rank_warehouses_by_late_revenue(
        late_revenue_by_warehouse(orders, warehouses)
    )
    decomposition_df = decompose_late_revenue(orders, warehouses).drop("late_revenue")
    expedite_signal = (
        estimate_expedite_gap(tables, design)
        .where(has_estimate)
        .select("signal")
        .scalar()
    )
    return (
        decision_df.join(top_warehouses, "warehouse_name", "left")
        .join(decomposition_df, "warehouse_name", "left")
        .select(
            *decision_df.columns,
            "late_revenue",
            "volume_dollars",
            "excess_dollars",
            F.lit(ADVANCE_STUDY).alias("refused_study"),
            expedite_signal.alias("refused_signal"),
        )
    )


def format_recommendation() -> Column:
    """Return a column expression that formats the output of ``recommend_action`` as a sentence."""
    gap_text = F.format_string(
        "%s, whose late rate is %+.1f points off the rest at equal mix",
        "warehouse_name",
        "gap_pp",
    )
    return (
        F.when(
            F.col("decision") == "investigate",
            F.format_string("Investigate %s.", gap_text),
        )
        .when(
            F.col("verdict").isNotNull(),
            F.format_string("Do not single out %s (verdict: %s).", gap_text, "verdict"),
        )
        .otherwise(
            "Do not single out a warehouse: there are too few orders to compare them."
        )
    )
