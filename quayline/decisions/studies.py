"""Estimates and verdicts for the two registered observational studies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.decisions.attribution import (
    attribute_orders,
    late_revenue_by_warehouse,
    with_warehouse_name,
)
from quayline.functions.core import round_to_cents, is_set
from quayline.operators.combine import union_by_name, with_scalars
from quayline.operators.stratified import (
    StudyDesign,
    estimate_adjusted_difference,
    summarize_strata,
    with_verdict,
)

WAREHOUSE_STUDY = "warehouse_late_gap"
ADVANCE_STUDY = "advance_selection"
UNKNOWN = "UNKNOWN"


def target_warehouse(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the warehouse with the highest late revenue as ``target_warehouse`` (at most one row)."""
    late_revenue_df = late_revenue_by_warehouse(
        tables["fact_orders"], tables["dim_warehouse"]
    )
    top_warehouse_df = late_revenue_df.orderBy(
        round_to_cents("late_revenue").desc(), F.desc("warehouse_name")
    ).limit(1)
    return top_warehouse_df.select(F.col("warehouse_name").alias("target_warehouse"))


def build_warehouse_gap_strata(
    tables: Mapping[str, DataFrame], design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Summarize late orders for the target warehouse versus all others, stratified by product category."""
    categories_df = (
        tables["dim_product"]
        .select("product_key", "category_name")
        .fillna({"category_name": UNKNOWN})
    )
    lines_df = with_warehouse_name(tables["fact_orders"], tables["dim_warehouse"]).join(
        categories_df, "product_key"
    )
    observations_df = attribute_orders(
        lines_df, ["warehouse_name", "category_name"]
    ).select(
        F.col("category_name").alias("stratum"),
        (F.col("warehouse_name") == target_warehouse(tables).scalar()).alias("treated"),
        F.col("late").alias("outcome"),
    )
    return summarize_strata(observations_df, design)


def estimate_warehouse_gap(
    tables: Mapping[str, DataFrame], design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Return one row comparing the target warehouse's late rate with the rest, adjusted for product mix."""
    estimate_df = with_verdict(
        estimate_adjusted_difference(
            build_warehouse_gap_strata(tables, design), design
        ),
        design,
    )
    return with_scalars(estimate_df, target_warehouse(tables))


def estimate_expedite_gap(
    tables: Mapping[str, DataFrame], design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Return one row comparing the late rates of expedited and non-expedited shipments, stratified by warehouse.

    Shipments are expedited because they are already at risk of being late. This selection bias rules out a causal
    interpretation, so the verdict is always ``do_not_claim``.
    """
    observations_df = with_warehouse_name(
        tables["fact_shipments"], tables["dim_warehouse"], "left"
    ).select(
        F.coalesce("warehouse_name", F.lit(UNKNOWN)).alias("stratum"),
        is_set("is_advance").alias("treated"),
        is_set("is_late").alias("outcome"),
    )
    estimate_df = with_verdict(
        estimate_adjusted_difference(summarize_strata(observations_df, design), design),
        design,
    )
    return estimate_df.withColumn("verdict", F.lit("do_not_claim"))


def evaluate_studies(
    tables: Mapping[str, DataFrame], design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Run both studies and return one row per ``study_id`` with enough data for an estimate."""
    estimates = {
        WAREHOUSE_STUDY: estimate_warehouse_gap(tables, design),
        ADVANCE_STUDY: estimate_expedite_gap(tables, design),
    }
    return union_by_name(
        df.withColumn("study_id", F.lit(study_id)) for study_id, df in estimates.items()
    ).where("strata_used > 0")
