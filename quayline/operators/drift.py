"""Feature drift detection using the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import is_finite, or_zero, ratio
from quayline.operators.quantiles import exact_percentiles
from quayline.sources.literals import literal_frame
from quayline.sources.workspace import materialize

DECILES = tuple(range(0, 101, 10))
MIN_VALUES = 20
DRIFT_THRESHOLD = 0.2
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 1e-6


def population_stability_index(
    df: DataFrame,
    features: Sequence[str],
    is_current: Column,
    bin_percentiles: Sequence[int] = DECILES,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return one row per feature with the PSI of the current rows against the remaining (baseline) rows.

    Bin edges are the baseline's exact percentiles, and values outside its range are not binned. ``psi`` is null
    if either sample has fewer than 20 values, and 0 if the baseline has too few distinct edges to form two bins.
    """
    wide_df = df.select(
        is_current.alias("current"), *(F.col(name).cast("double") for name in features)
    )
    values_df = materialize(
        wide_df.unpivot("current", list(features), "feature", "value").where(
            is_finite("value")
        )
    )
    bin_edges_df = (
        exact_percentiles(
            values_df.where("NOT current"), "value", bin_percentiles, by=["feature"]
        )
        .groupBy("feature")
        .agg(F.sort_array(F.collect_set("value")).alias("cuts"))
    )
    bin_number = F.expr(
        "CASE WHEN value <= array_max(cuts) THEN least(size(filter(cuts, c -> c <= value)), size(cuts) - 1) END"
    )
    counts_df = (
        values_df.join(bin_edges_df, "feature", "left")
        .withColumn("bin", bin_number)
        .groupBy("feature")
        .agg(
            F.expr("count_if(NOT current) AS reference_rows"),
            F.expr("count_if(current) AS current_rows"),
            F.max(F.array_size("cuts")).alias("cut_count"),
            _bin_counts("NOT current", len(bin_percentiles) - 1).alias("before"),
            _bin_counts("current", len(bin_percentiles) - 1).alias("after"),
        )
    )
    terms = F.zip_with(
        _bin_shares("after"),
        _bin_shares("before"),
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    psi = F.when(
        F.least("reference_rows", "current_rows") >= MIN_VALUES,
        F.when(F.col("cut_count") < 3, 0.0).otherwise(_array_sum(terms)),
    )
    feature_names_df = literal_frame(
        df.sparkSession, [{"feature": name} for name in features], "feature string"
    )
    return feature_names_df.join(counts_df, "feature", "left").select(
        "feature",
        or_zero("reference_rows").alias("reference_rows"),
        or_zero("current_rows").alias("current_rows"),
        psi.alias("psi"),
        F.coalesce(psi > threshold, F.lit(False)).alias("drifted"),
    )


def _bin_counts(condition_sql: str, bins: int) -> Column:
    return F.array(
        *(
            F.expr(f"count_if({condition_sql} AND bin = {bin_number})")
            for bin_number in range(1, bins + 1)
        )
    )


def _bin_shares(counts_col: str) -> Column:
    total = _array_sum(F.col(counts_col))
    return F.transform(
        counts_col, lambda count: F.greatest(ratio(count, total), F.lit(MIN_BIN_SHARE))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
