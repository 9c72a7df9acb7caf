"""Data quality queries over a directory of raw extracts. Reports are written under ``out_dir``."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayline.quality import catalog, contracts, profile, validation
from quayline.quality.enforcement import ContractGate
from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.reports import write_summary
from quayline.sources.tables import (
    open_raw_tables,
    open_tables,
    open_existing_tables,
    read_as_delivered,
)
from quayline.sources.workspace import resolve_output_dir

# The extracts' expected end date and the as-of date for freshness checks. Both are fixed to keep runs reproducible.
EXTRACT_END = date(2018, 1, 31)
FRESHNESS_DAY = date(2029, 1, 15)
BUNDLED_CONTRACTS = f"file://{Path(__file__).resolve().parent / 'contract_files'}"


def contract_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contracts_dir: str | None = None,
) -> DataFrame:
    """Validate columns, keys, flags and foreign keys against the standard contracts or those in ``contracts_dir``."""
    table_contracts = contracts.standard_contracts()
    if contracts_dir:
        table_contracts = [
            contracts.read_contract(spark, path)
            for path in contracts.contract_files(spark, contracts_dir)
        ]
    tables = open_existing_tables(
        spark, data_dir, contracts.required_tables(table_contracts)
    )
    path = files.join(
        resolve_output_dir(spark, "contract_checks", out_dir), "contracts.json"
    )
    return write_summary(
        contracts.check_contracts(spark, tables, table_contracts),
        path,
        contracts.table_verdicts,
    )


def contract_file_enforcement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contracts_dir: str = BUNDLED_CONTRACTS,
) -> DataFrame:
    """Publish rows that satisfy the contracts, quarantine the rest and return row counts by failed checks."""
    results = ContractGate(
        spark, resolve_output_dir(spark, "contract_gate", out_dir)
    ).enforce(data_dir, contracts_dir)
    counts = (
        {
            "table_name": result["table_name"],
            "failed_checks": failed_checks,
            "row_count": count,
        }
        for result in results
        for failed_checks, count in result["row_counts"].items()
    )
    return literal_frame(
        spark, counts, "table_name string, failed_checks string, row_count bigint"
    )


def warehouse_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the nine validation checks that determine whether the warehouse is ready for use."""
    path = files.join(
        resolve_output_dir(spark, "warehouse_validation", out_dir), "validation.json"
    )
    return write_summary(
        validation.validate_warehouse(open_tables(spark, data_dir)),
        path,
        validation.pass_counts,
    )


def quality_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expected_through: date = EXTRACT_END,
) -> DataFrame:
    """Score the order extract and write a snapshot listing schema drift and incidents."""
    orders_df = read_as_delivered(spark, data_dir, "fact_orders")
    drift = validation.schema_drift(orders_df, "fact_orders")
    return write_summary(
        validation.score_order_extract(orders_df, expected_through),
        files.join(resolve_output_dir(spark, "quality_score", out_dir), "quality.json"),
        lambda checks: {**validation.incidents(checks), "schema_drift": drift},
    )


def column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute null counts, exact distinct counts and numeric ranges for every column of the five main tables."""
    tables = open_raw_tables(spark, data_dir, profile.PROFILED_TABLES)
    path = files.join(
        resolve_output_dir(spark, "column_profile", out_dir), "profile.json"
    )
    with profile.exact_profile_settings(spark, tables):
        return write_summary(profile.exact_profile(tables), path)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three large fact tables cheaply, using approximate distinct counts and medians."""
    fact_tables = ("fact_orders", "fact_shipments", "fact_inventory")
    return profile.approximate_profile(open_raw_tables(spark, data_dir, fact_tables))


def table_freshness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = FRESHNESS_DAY,
) -> DataFrame:
    """Report the lag between the latest event and ``as_of`` for each table with a contract."""
    freshness_df = contracts.check_freshness(
        open_tables(spark, data_dir), contracts.standard_contracts(), as_of
    )
    path = files.join(
        resolve_output_dir(spark, "table_freshness", out_dir), "freshness.json"
    )
    return write_summary(freshness_df, path, validation.pass_counts)


def table_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a catalog of each table's size, columns, grain, domain and PII flag."""
    tables = open_raw_tables(spark, data_dir, list(catalog.TABLE_INFO))
    return catalog.write_catalog(
        tables, resolve_output_dir(spark, "table_catalog", out_dir)
    )


def staging_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, order line mix, unknown keys, delays, stock anomalies and receipts in new extracts."""
    return validation.summarize_extracts(open_tables(spark, data_dir))
