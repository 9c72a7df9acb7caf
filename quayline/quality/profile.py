"""Column profiling.

Columns with a common type are profiled in one scan. Parquet is columnar, so each value is still read only once, and
the narrow scans compile to fast code and run in parallel even when a table has few files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayline.functions.core import or_zero, percent_of, row_count
from quayline.operators.combine import union_by_name
from quayline.operators.concurrency import map_concurrently
from quayline.operators.distinct import ID_WORD, id_bitmap_agg, with_id_bits
from quayline.session import small_task_settings
from quayline.sources.literals import literal_frame

PROFILED_TABLES = (
    "fact_orders",
    "fact_shipments",
    "fact_inventory",
    "dim_customer",
    "dim_product",
)

# Cells per shuffle partition for exact distinct counts, sized to fit in memory even if every value is unique.
CELLS_PER_PARTITION = 4_000_000
# These sizes typically give under 1% error on distinct counts and under 0.3% rank error on the median.
DISTINCT_SKETCH_BITS = 14
MEDIAN_SKETCH_SIZE = 1000
# Per-task sketches are pre-aggregated into this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256

_NESTED_TYPES = (ArrayType, MapType, StructType)
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


class _Column(NamedTuple):
    table: str
    name: str
    kind: DataType

    @property
    def is_numeric(self) -> bool:
        return isinstance(self.kind, NumericType)

    @property
    def common_type(self) -> str:
        """The type (bigint, double or string) the column can be converted to without losing distinct values."""
        if isinstance(self.kind, (IntegralType, BooleanType, *_TEMPORAL_TYPES)):
            return "bigint"
        return "double" if isinstance(self.kind, (FloatType, DoubleType)) else "string"

    @property
    def sql(self) -> str:
        """The SQL expression that converts the column to its ``common_type``."""
        quoted = "`{}`".format(self.name.replace("`", "``"))
        if isinstance(self.kind, _TEMPORAL_TYPES):
            # xxhash64 is collision-free on a single machine word and does not depend on the time zone.
            return _hash_sql(quoted)
        return (
            f"to_json({quoted})"
            if isinstance(self.kind, _NESTED_TYPES)
            else f"CAST({quoted} AS {self.common_type})"
        )


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, null count and exact distinct count, plus min, max and mean for numeric columns.

    Values are pre-aggregated before the shuffle and partitioned by value, so no column or hot key causes skew.
    Evaluate the result within ``exact_profile_settings`` to keep tasks small regardless of table size.
    """
    scans = _group_columns_by_scan(tables)
    value_stats_df = union_by_name(
        _tallies(tables[columns[0].table], columns).withColumn("scan", F.lit(scan_id))
        for scan_id, columns in enumerate(scans)
    )
    stats_df = value_stats_df.groupBy("scan", "place").agg(
        F.expr("sum(occurrences) AS row_count"),
        F.expr("sum(IF(members = 0, occurrences, 0)) AS null_count"),
        F.expr("sum(members) AS distinct_count"),
        F.expr("min(low) AS min_value"),
        F.expr("max(high) AS max_value"),
        F.expr(
            "try_divide(sum(total), sum(IF(members = 0, 0, occurrences))) AS mean_value"
        ),
    )
    return _with_column_metadata(stats_df, scans).select(
        "table_name",
        "column_name",
        "data_type",
        or_zero("row_count").alias("row_count"),
        or_zero("null_count").alias("null_count"),
        percent_of("null_count", "row_count").alias("null_pct"),
        or_zero("distinct_count").alias("distinct_count"),
        *(
            F.when(F.col("is_numeric"), F.col(name)).alias(name)
            for name in ("min_value", "max_value", "mean_value")
        ),
    )


def exact_profile_settings(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> AbstractContextManager[None]:
    """Return a context manager that scales an exact profile's task count with table size, keeping tasks small."""
    row_counts = dict(
        zip(tables, map_concurrently(spark, lambda df: df.count(), tables.values()))
    )
    max_cells = max(
        (
            row_counts[columns[0].table] * len(columns)
            for columns in _group_columns_by_scan(tables)
        ),
        default=0,
    )
    return small_task_settings(spark, max_cells // CELLS_PER_PARTITION + 1)


def approximate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact row and null counts and approximate distinct count and median.

    Only sketches are shuffled.
    """
    scans = _group_columns_by_scan(tables)
    sketches_df = union_by_name(
        tables[columns[0].table]
        .withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("_merge_group")
        .agg(F.expr(f"array({', '.join(map(_sketch_agg_sql, columns))}) AS sketches"))
        .selectExpr(f"{scan_id} AS scan", "posexplode(sketches) AS (place, part)")
        for scan_id, columns in enumerate(scans)
    )
    merged_df = sketches_df.groupBy("scan", "place").agg(
        F.expr("sum(part.row_count) AS row_count"),
        F.expr("sum(part.null_count) AS null_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(part.members)) AS distinct_estimate"),
        F.expr(f"kll_merge_agg_double(part.numbers, {MEDIAN_SKETCH_SIZE}) AS numbers"),
    )
    median = F.expr(
        "IF(kll_sketch_get_n_double(numbers) > 0, kll_sketch_get_quantile_double(numbers, 0.5D), NULL)"
    )
    return _with_column_metadata(
        merged_df.withColumn("median_estimate", median).drop("numbers"), scans
    ).select(
        "table_name",
        "column_name",
        *(
            or_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_estimate")
        ),
        "median_estimate",
    )


def _group_columns_by_scan(tables: Mapping[str, DataFrame]) -> list[list[_Column]]:
    """Group columns into scans by table and common type. Decimals are cast to string but get their own scan."""
    groups = defaultdict(list)
    for table, df in tables.items():
        for column in (
            _Column(table, field.name, field.dataType) for field in df.schema
        ):
            groups[
                table, column.common_type, isinstance(column.kind, DecimalType)
            ].append(column)
    return list(groups.values())


def _tallies(df: DataFrame, columns: Sequence[_Column]) -> DataFrame:
    """Compute partial statistics for each column and value.

    Each row has a row count (``occurrences``), a distinct count (``members``) and the numeric min, max and sum
    (``low``, ``high``, ``total``). Up to 64 consecutive integers are bucketed into one row using a bitmap.
    The row for nulls has a distinct count of 0.
    """
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(column.sql for column in columns)})) AS (place, value)"
    )
    numeric_positions = [
        position for position, column in enumerate(columns) if column.is_numeric
    ]
    numeric_value = F.when(
        F.col("place").isin(numeric_positions), F.col("value").try_cast("double")
    )
    if columns[0].common_type == "bigint":
        grouped = with_id_bits(unpivoted_df, "value").groupBy("place", ID_WORD)
        stats = (
            or_zero(F.bit_count(id_bitmap_agg())),
            F.min(numeric_value),
            F.max(numeric_value),
            F.sum(numeric_value),
        )
    else:
        grouped = unpivoted_df.groupBy("place", "value")
        stats = (
            F.col("value").isNotNull().cast("int"),
            numeric_value,
            numeric_value,
            numeric_value * row_count(),
        )
    names = "occurrences", "members", "low", "high", "total"
    agg_exprs = (stat.alias(name) for stat, name in zip((row_count(), *stats), names))
    return grouped.agg(*agg_exprs).select("place", *names)


def _with_column_metadata(
    stats_df: DataFrame, scans: Sequence[Sequence[_Column]]
) -> DataFrame:
    """Return one row of metadata per column, left-joined to its statistics on scan ID and column position."""
    metadata = (
        {
            "scan": scan_id,
            "place": position,
            "table_name": column.table,
            "column_name": column.name,
            "data_type": column.kind.simpleString(),
            "is_numeric": column.is_numeric,
        }
        for scan_id, columns in enumerate(scans)
        for position, column in enumerate(columns)
    )
    schema = "scan int, place int, table_name string, column_name string, data_type string, is_numeric boolean"
    return literal_frame(stats_df.sparkSession, metadata, schema).join(
        stats_df, ["scan", "place"], "left"
    )


def _sketch_agg_sql(column: _Column) -> str:
    """Build SQL for a column's counts, HLL sketch (``members``) and KLL sketch of finite values (``numbers``)."""
    hll_input = _hash_sql(column.sql) if column.common_type != "bigint" else column.sql
    as_double = f"CAST({column.sql} AS DOUBLE)"
    kll_agg = f"kll_sketch_agg_double(IF(abs({as_double}) < double('inf'), {as_double}, NULL), {MEDIAN_SKETCH_SIZE})"
    return f"""struct(
        count(*) AS row_count,
        count(*) - count({column.sql}) AS null_count,
        hll_sketch_agg({hll_input}, {DISTINCT_SKETCH_BITS}) AS members,
        CAST({kll_agg if column.is_numeric else "NULL"} AS BINARY) AS numbers)"""


def _hash_sql(expr: str) -> str:
    return f"IF({expr} IS NULL, NULL, xxhash64({expr}))"
