"""Exact quantiles and histograms that scale to columns of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import is_finite, or_zero, row_count
from quayline.operators.combine import with_scalars
from quayline.operators.ranking import running_total


def exact_percentiles(
    df: DataFrame, value_col: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of ``percent`` and ``value`` per group and percentile, interpolating between finite values.

    Spark's built-in ``percentile`` collects a group's distinct values in one task. This function computes value
    counts, orders them with a distributed sort, and keeps only the two values adjacent to each percentile position.
    """
    values_df = df.select(*by, F.col(value_col).cast("double").alias("value")).where(
        is_finite("value")
    )
    counts_df = values_df.groupBy(*by, "value").agg(row_count().alias("occurrences"))
    bounds_df = (
        running_total(counts_df, "occurrences", ["value"], by)
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .where(
            "percent * (total - 1) DIV 100 + 1 BETWEEN so_far - occurrences AND so_far"
        )
        .withColumn("fraction", F.expr("percent * (total - 1) % 100 / 100"))
    )
    lower, upper = F.min("value"), F.max("value")
    return bounds_df.groupBy(*by, "percent").agg(
        (lower + (upper - lower) * F.max("fraction")).alias("value")
    )


def histogram(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Count finite values in ``bins`` equal-width bins between their minimum and maximum, including empty bins."""
    values_df = df.select(F.col(value_col).cast("double").alias("value")).where(
        is_finite("value")
    )
    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    bounds_df = values_df.agg(
        (min_value - padding).alias("low"), (max_value + padding).alias("high")
    )

    low = F.col("low")
    value_range = F.col("high") - F.col("low")
    bin_number = F.col("bin")
    assigned_bin = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - low), value_range)),
        F.lit(bins - 1),
    )
    counts_df = (
        with_scalars(values_df, bounds_df)
        .groupBy("low", "high", assigned_bin.cast("int").alias("bin"))
        .agg(row_count().alias("rows"))
        .groupBy("low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias("counts")
        )
    )
    return counts_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "bin",
        (low + bin_number * value_range / bins).alias("bin_low"),
        (low + (bin_number + 1) * value_range / bins).alias("bin_high"),
        or_zero(F.try_element_at("counts", bin_number)).alias("row_count"),
    )
