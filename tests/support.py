"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quayline.sources.literals import literal_frame
from quayline.sources.schemas import DDL, schema_of
from quayline.sources.tables import Tables


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return literal_frame(spark, [dict(zip(column_names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, records) -> DataFrame:
    """Create a DataFrame from dicts using the named table's schema. Omitted columns are null."""
    return literal_frame(spark, records, schema_of(name))


def make_star_tables(spark: SparkSession, **records_by_table) -> Tables:
    """Create all source tables from the given records. Omitted tables are empty."""
    return Tables(lambda name: table(spark, name, records_by_table.get(name, [])))


def write_file(path: Path, name: str, records) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema_of(name))), path
    )


def write_extracts(data_dir: Path, **records_by_table) -> str:
    """Write one Parquet file per source table and return the directory path. Omitted tables are empty."""
    for name in DDL:
        write_file(data_dir / f"{name}.parquet", name, records_by_table.get(name, []))
    return str(data_dir)


def read_json(path: Path):
    return json.loads(path.read_text(encoding="utf-8"))


def by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in DDL:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"{got} != {wanted}"


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)
