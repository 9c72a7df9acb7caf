"""Data contracts: per-table schema, key and freshness constraints, and the checks that validate them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import row_count, total
from quayline.functions.dates import resolve_date_column
from quayline.operators.combine import union_by_name
from quayline.operators.distinct import count_duplicate_rows
from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.reports import Record
from quayline.sources.schemas import get_column_names, is_flag


@dataclass(frozen=True)
class Contract:
    """Data contract for one table.

    ``foreign_keys`` maps a column to the ``table.column`` it references, or just to the table if the column names
    match. ``event_date`` is a date or date-key column whose latest value may be at most ``max_lag_days`` old.
    """

    table: str
    primary_key: str
    required_columns: Sequence[str] = ()
    flags: Sequence[str] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    event_date: str | None = None
    # The default is high because the extracts are historical data, not a live feed.
    max_lag_days: int = 4000

    def references(self) -> dict[str, tuple[str, str]]:
        """Return the (table, column) referenced by each foreign key."""
        targets = {
            key: target.partition(".") for key, target in self.foreign_keys.items()
        }
        return {
            key: (table, column or key) for key, (table, _, column) in targets.items()
        }


def contract_files(spark: SparkSession, contracts_dir: str) -> list[str]:
    """List the JSON files in ``contracts_dir``. Each file defines one ``Contract``."""
    paths = [
        files.join(contracts_dir, name)
        for name in files.list_names(spark, contracts_dir)
        if name.endswith(".json")
    ]
    if not paths:
        raise FileNotFoundError(f"there is no contract file in {contracts_dir}")
    return paths


def read_contract(spark: SparkSession, path: str) -> Contract:
    try:
        contract = Contract(**files.read_json(spark, path))
        contract.references()
    except (AttributeError, TypeError, ValueError) as error:
        raise ValueError(f"{path} is not a contract: {error}") from error
    return contract


def standard_contracts() -> list[Contract]:
    """Return the contracts for the four main KPI source tables."""
    product_fk = {"product_key": "dim_product"}
    customer_fk = {"customer_key": "dim_customer"}
    warehouse_fk = {"warehouse_key": "dim_warehouse"}
    return [
        _contract_from_schema(
            "fact_orders", "order_date_key", product_fk | customer_fk | warehouse_fk
        ),
        _contract_from_schema("fact_shipments", "ship_date_key", warehouse_fk),
        _contract_from_schema("fact_inventory", "date_key", product_fk | warehouse_fk),
        _contract_from_schema("dim_customer", "last_contact_date", {}),
    ]


def required_tables(contracts: Sequence[Contract]) -> list[str]:
    """Return the names of all tables needed to check ``contracts``, including foreign key targets."""
    referenced_tables = {
        table for contract in contracts for table, _ in contract.references().values()
    }
    return sorted(referenced_tables.union(contract.table for contract in contracts))


def check_contracts(
    spark: SparkSession, tables: Mapping[str, DataFrame], contracts: Sequence[Contract]
) -> DataFrame:
    """Return one row per ``table_name`` and ``check_name`` with its ``violations`` count and ``passed`` status.

    ``tables`` contains only the tables that exist. A check that cannot run because a table or column is missing
    fails with null violations.
    """
    columns_by_table = defaultdict(
        list, {name: df.columns for name, df in tables.items()}
    )
    schema_results, violation_dfs = [], []
    for contract in contracts:
        table_columns = columns_by_table[contract.table]
        runnable = {
            "primary_key_unique": contract.primary_key in table_columns,
            **{flag_check_name(flag): flag in table_columns for flag in contract.flags},
        }
        for key, (ref_table, ref_column) in contract.references().items():
            runnable[f"fk_{key}"] = (
                key in table_columns and ref_column in columns_by_table[ref_table]
            )
        violations_by_check = {
            "required_columns": sum(
                name not in table_columns for name in contract.required_columns
            )
        }
        violations_by_check |= {
            check: None for check, can_run in runnable.items() if not can_run
        }
        schema_results += [
            {
                "table_name": contract.table,
                "check_name": check,
                "violations": violations,
            }
            for check, violations in violations_by_check.items()
        ]
        for checks in _count_violations(tables, contract, runnable):
            violation_dfs.append(checks.withColumn("table_name", F.lit(contract.table)))
    schema_results_df = literal_frame(
        spark, schema_results, "table_name string, check_name string, violations bigint"
    )
    return union_by_name([schema_results_df, *violation_dfs]).withColumn(
        "passed", F.col("violations").eqNullSafe(0)
    )


def table_verdicts(checks: Sequence[Record]) -> Record:
    """Summarize contract check results by table. A table passes if all of its checks pass."""
    passed_by_table = {}
    for check in checks:
        passed_by_table[check["table_name"]] = (
            passed_by_table.get(check["table_name"], True) and check["passed"]
        )
    return {
        "passed": sum(passed_by_table.values()),
        "total": len(passed_by_table),
        "tables": passed_by_table,
    }


def check_freshness(
    tables: Mapping[str, DataFrame], contracts: Sequence[Contract], as_of: date
) -> DataFrame:
    """Check how many days each table's latest event lags behind ``as_of``. A table with no event dates fails."""
    latest_dates_df = union_by_name(
        tables[contract.table].agg(
            F.lit(contract.table).alias("table_name"),
            F.max(_event_day(tables[contract.table], contract.event_date)).alias(
                "max_event_date"
            ),
            F.lit(contract.max_lag_days).alias("threshold_days"),
        )
        for contract in contracts
        if contract.event_date
    )
    lag_days = F.datediff(F.lit(as_of), "max_event_date")
    passed = F.coalesce(lag_days <= F.col("threshold_days"), F.lit(False)).alias(
        "passed"
    )
    return latest_dates_df.select(
        "table_name",
        "max_event_date",
        lag_days.alias("lag_days"),
        "threshold_days",
        passed,
    )


def count_unmatched_rows(
    df: DataFrame, dimension_df: DataFrame, join_key: str
) -> DataFrame:
    """Return a single-row count of the rows in ``df`` whose join key is null or missing from the dimension.

    Both sides are reduced to one row per key before the join to avoid skew from hot keys.
    """
    key_counts_df = df.groupBy(join_key).agg(row_count().alias("rows"))
    return key_counts_df.join(
        dimension_df.select(join_key).distinct(), join_key, "left_anti"
    ).agg(total("rows").alias("rows"))


def flag_check_name(flag: str) -> str:
    return f"flag_{flag}_01"


def is_invalid_flag(value: Column) -> Column:
    """Return true where the value is not 0, 1 or null."""
    return value.isNotNull() & ~F.coalesce(
        value.try_cast("double").isin(0, 1), F.lit(False)
    )


def _count_violations(
    tables: Mapping[str, DataFrame], contract: Contract, runnable: Mapping[str, bool]
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``check_name`` and ``violations``. Each reads only the columns it needs."""
    if not any(runnable.values()):
        return
    df = tables[contract.table]
    if runnable["primary_key_unique"]:
        duplicate_count_df = count_duplicate_rows(df, contract.primary_key)
        yield duplicate_count_df.selectExpr(
            "'primary_key_unique' AS check_name", "surplus AS violations"
        )
    invalid_flag_counts = [
        F.count_if(is_invalid_flag(F.col(flag))).alias(flag_check_name(flag))
        for flag in contract.flags
        if runnable[flag_check_name(flag)]
    ]
    if invalid_flag_counts:
        yield df.agg(*invalid_flag_counts).unpivot([], None, "check_name", "violations")
    for key, (ref_table, ref_column) in contract.references().items():
        if runnable[f"fk_{key}"]:
            orphan_count_df = count_unmatched_rows(
                df.dropna(subset=[key]),
                tables[ref_table].select(F.col(ref_column).alias(key)),
                key,
            )
            yield orphan_count_df.select(
                F.lit(f"fk_{key}").alias("check_name"),
                F.col("rows").alias("violations"),
            )


def _contract_from_schema(
    table: str, event_date: str, foreign_keys: Mapping[str, str]
) -> Contract:
    columns = get_column_names(table)
    return Contract(
        table,
        columns[0],
        columns,
        list(filter(is_flag, columns)),
        foreign_keys,
        event_date,
    )


def _event_day(df: DataFrame, column: str) -> Column:
    return (
        resolve_date_column(df, column)
        if column in df.columns
        else F.lit(None).cast("date")
    )
