"""Join and union helpers that avoid Cartesian products."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayline.sources.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_scalars(df: DataFrame, *scalar_dfs: DataFrame) -> DataFrame:
    """Add the columns of DataFrames with at most one row to every row, as scalar subqueries (null if empty)."""
    for scalar_df in scalar_dfs:
        subquery = scalar_df.select(F.struct(*scalar_df.columns)).scalar()
        df = df.withColumn("_scalars", subquery).select(*df.columns, "_scalars.*")
    return df


def with_global_aggregates(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Add global aggregates to every row, materializing the input so it is computed only once."""
    materialized_df = materialize(df)
    return with_scalars(materialized_df, materialized_df.agg(*aggregates))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null join keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_skewed(
    df: DataFrame, per_key_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a result that was aggregated or ranked by the same keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle. Without the rebalance hint it
    would reuse the aggregation's partitioning and send all rows of a hot key to one task.
    """
    return df.join(per_key_df.hint("rebalance"), list(keys), how)


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the rows' size as JSON, a conservative estimate of memory usage."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its size is at most ``max_bytes``.

    Adaptive query execution would also detect a small side, but only after shuffling the other side.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, size_in_bytes(df).alias("bytes"))
    )
    return (
        F.broadcast(materialized_df)
        if observation.get["bytes"] <= max_bytes
        else materialized_df
    )


def join_dimension(
    df: DataFrame, dim_df: DataFrame, key: str, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join attributes from a dimension table that may contain duplicate rows.

    No join strategy is forced: Spark broadcasts the dimension if its runtime size allows, and otherwise splits
    skewed partitions.
    """
    return df.join(dim_df.select(key, *attributes).distinct(), key, how)
