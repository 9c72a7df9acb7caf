"""Exact ranking operators that avoid sorting an entire table or skewed group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayline.functions.core import ColumnOrName, row_count
from quayline.operators.combine import broadcast_if_small, join_null_safe
from quayline.sources.workspace import materialize


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``rank``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return each group's top ``limit`` rows with their ``rank``. Spark applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, with all columns."""
    return top_n_per_group(df, by, order_by, 1).drop("rank")


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``, and optionally the group's row count as ``size``.

    Rows are range-partitioned, so a large group spans many partitions. A row's number is its position within its
    partition plus the group's row counts in preceding partitions; only those counts pass through a window.
    """
    partitioned_df = _range_partition(df, [*by, *order_by])
    subtotals_df = partitioned_df.groupBy(*by, "_slice").agg(
        row_count().alias("_own"), F.min("_place").alias("_first")
    )
    return _with_partition_offsets(partitioned_df, subtotals_df, by).selectExpr(
        *(f"`{column}`" for column in df.columns),
        f"_before + _place - _first + 1 AS {name}",
        *([f"_total AS {size}"] if size else []),
    )


def running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each group's cumulative sum of ``value_col`` (``so_far``, including the current row) and its ``total``.

    Like ``number_rows``, this range-partitions the rows, so no window over them spans more than one partition.
    """
    partitioned_df = _range_partition(df, [*by, *order_by])
    subtotals_df = partitioned_df.groupBy(*by, "_slice").agg(
        F.sum(value_col).alias("_own")
    )
    partition_cumsum = F.sum(value_col).over(
        Window.partitionBy(*by, "_slice").orderBy("_place")
    )
    return _with_partition_offsets(partitioned_df, subtotals_df, by).select(
        *df.columns,
        (F.col("_before") + partition_cumsum).alias("so_far"),
        F.col("_total").alias("total"),
    )


def dense_rank_descending(
    df: DataFrame, value_col: str, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add a 1-based dense rank per group by descending ``value_col``. Ties share a rank and leave no gaps."""
    materialized_df = materialize(df)
    ranks_df = number_rows(
        materialized_df.select(*by, value_col).distinct(), [F.desc(value_col)], by, name
    )
    return join_null_safe(materialized_df, ranks_df, [*by, value_col])


def _range_partition(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID (``_slice``) and a sequence within it (``_place``)."""
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Partition boundaries come from sampling, so materialize the result to keep it consistent across both reads.
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )


def _with_partition_offsets(
    partitioned_df: DataFrame, subtotals_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each group's sum of ``_own`` over preceding partitions (``_before``) and all partitions (``_total``)."""
    window = Window.partitionBy(*by)
    subtotal = F.col("_own")
    offsets_df = subtotals_df.withColumns(
        {
            "_before": F.sum(subtotal).over(window.orderBy("_slice")) - subtotal,
            "_total": F.sum(subtotal).over(window),
        }
    )
    # Without grouping keys there is only one offset per shuffle partition, so broadcasting is always safe.
    return join_null_safe(
        partitioned_df,
        broadcast_if_small(offsets_df) if by else F.broadcast(offsets_df),
        [*by, "_slice"],
    )
