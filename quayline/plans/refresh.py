"""Warehouse refresh pipeline: land, clean, load, publish, validate, document and evaluate the quality gate."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from quayline.kpis.views import VIEWS, register_views
from quayline.operators.concurrency import map_concurrently, run_concurrently
from quayline.quality import contracts, profile, validation
from quayline.quality.catalog import write_catalog
from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.reports import Headline, Record, collect_records, write_summary
from quayline.sources.schemas import LOOKUP_TABLES, STAR_TABLES
from quayline.sources.tables import Tables, open_existing_tables, add_missing_columns
from quayline.sources.workspace import resolve_output_dir
from quayline.warehouse.cleaning import clean, clean_tables, cleaned_table
from quayline.warehouse.landing import land_extracts
from quayline.warehouse.loading import Warehouse

MAX_FAILED_CHECKS = 1

_OUTCOME_SCHEMA = (
    "tables_loaded bigint, rows_loaded bigint, checks_passed bigint, checks_total bigint, "
    "contracts_passed bigint, contracts_total bigint, gate_passed boolean"
)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force: bool = False,
    as_of: date | None = None,
) -> DataFrame:
    """Load the raw extracts into the warehouse, validate it, and return one row with the quality gate result.

    Writes ``landing``, ``cleaned``, ``warehouse`` and ``reports`` under ``out_dir``. Every step skips up-to-date
    outputs, so an interrupted refresh can safely be rerun. ``force`` reloads all warehouse tables. ``as_of`` is the
    reference date for freshness checks and defaults to today. A failed gate is reported, not raised.
    """
    base_dir = resolve_output_dir(spark, "warehouse_refresh", out_dir)
    warehouse = load_warehouse(spark, data_dir, base_dir, force)
    outcome = _check_and_document(
        warehouse, files.join(base_dir, "reports"), as_of or date.today()
    )
    return literal_frame(spark, [outcome], _OUTCOME_SCHEMA)


def open_warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    """Open the warehouse under the refresh output directory ``base_dir``."""
    return Warehouse(spark, files.join(base_dir, "warehouse"))


def load_warehouse(
    spark: SparkSession, data_dir: str, base_dir: str, force: bool = False
) -> Warehouse:
    """Land, clean and load the extracts. Lookup tables in ``data_dir`` are small, so they are reloaded every run."""
    landing = land_extracts(
        spark, data_dir, files.join(base_dir, "landing"), STAR_TABLES
    )
    cleaned_dir = files.join(base_dir, "cleaned")
    digests = {name: landing.digest(name) for name in STAR_TABLES}
    clean_tables(spark, Tables(landing.read), STAR_TABLES, cleaned_dir, digests)
    warehouse = open_warehouse(spark, base_dir)
    warehouse.load(
        {name: cleaned_table(spark, cleaned_dir, name) for name in STAR_TABLES}, force
    )
    lookups = open_existing_tables(spark, data_dir, LOOKUP_TABLES)
    map_concurrently(
        spark, lambda name: warehouse.table(name).replace(clean(lookups[name])), lookups
    )
    return warehouse


def passes_quality_gate(validation_summary: Record, contract_summary: Record) -> bool:
    """Return True if at most ``MAX_FAILED_CHECKS`` validation checks failed and every table passed its contract."""
    return (
        validation_summary["total"] - validation_summary["passed"] <= MAX_FAILED_CHECKS
        and contract_summary["passed"] == contract_summary["total"]
    )


def lineage() -> list[tuple[str, str]]:
    """Return the dataset lineage of the refresh as (source, target) edges."""
    layers = ("extract", "landing", "cleaned", "warehouse")
    load_edges = [
        edge
        for table in STAR_TABLES
        for edge in pairwise(f"{layer}.{table}" for layer in layers)
    ]
    view_edges = [
        (f"warehouse.{table}", f"view.{view}")
        for view, (_, inputs) in VIEWS.items()
        for table in inputs
    ]
    return load_edges + view_edges


def _check_and_document(warehouse: Warehouse, reports_dir: str, as_of: date) -> Record:
    spark = warehouse.spark
    table_contracts = contracts.standard_contracts()
    tables = {
        name: warehouse.table(name).read()
        for name in warehouse.table_names()
        if name in STAR_TABLES
    }
    # A missing column should fail its contract rather than the job, so fill it with nulls for other consumers.
    padded_tables = {name: add_missing_columns(df, name) for name, df in tables.items()}

    def write_report(
        name: str, df: DataFrame, summarize: Headline | None = None
    ) -> Record | None:
        report_df = write_summary(
            df, files.join(reports_dir, f"{name}.json"), summarize
        )
        return summarize(collect_records(report_df)) if summarize else None

    validation_summary, contract_summary, catalog, *_ = run_concurrently(
        spark,
        lambda: write_report(
            "validation",
            validation.validate_warehouse(padded_tables),
            validation.pass_counts,
        ),
        lambda: write_report(
            "contracts",
            contracts.check_contracts(spark, tables, table_contracts),
            contracts.table_verdicts,
        ),
        lambda: collect_records(write_catalog(tables, reports_dir)),
        lambda: _update_profile(warehouse, files.join(reports_dir, "profile.json")),
        lambda: write_report(
            "freshness",
            contracts.check_freshness(tables, table_contracts, as_of),
            validation.pass_counts,
        ),
        lambda: _publish_kpi_views(
            spark, padded_tables, files.join(reports_dir, "views.json")
        ),
        lambda: _write_lineage(spark, reports_dir),
    )
    outcome = {
        "tables_loaded": len(tables),
        "rows_loaded": sum(entry["row_count"] for entry in catalog),
        "checks_passed": validation_summary["passed"],
        "checks_total": validation_summary["total"],
        "contracts_passed": contract_summary["passed"],
        "contracts_total": contract_summary["total"],
        "gate_passed": passes_quality_gate(validation_summary, contract_summary),
    }
    files.write_json(spark, files.join(reports_dir, "gate.json"), outcome)
    return outcome


def _publish_kpi_views(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> None:
    """Register the KPI views and write their schemas to ``path`` for SQL console users."""
    files.write_json(
        spark,
        path,
        {name: dict(view.dtypes) for name, view in register_views(tables).items()},
    )


def _update_profile(warehouse: Warehouse, path: str) -> None:
    """Re-profile only the tables whose content hash changed, since profiling requires a full scan."""
    hashes = {
        name: warehouse.table(name).note()["content_hash"]
        for name in profile.PROFILED_TABLES
    }
    previous_profile = files.try_read_json(warehouse.spark, path) or {}
    changed_tables = [
        name
        for name, content_hash in hashes.items()
        if previous_profile.get("content_hashes", {}).get(name) != content_hash
    ]
    rows = [
        row
        for row in previous_profile.get("rows", [])
        if row["table_name"] not in changed_tables
    ]
    if changed_tables:
        tables = {name: warehouse.table(name).read() for name in changed_tables}
        with profile.exact_profile_settings(warehouse.spark, tables):
            rows += collect_records(profile.exact_profile(tables))
    files.write_json(warehouse.spark, path, {"content_hashes": hashes, "rows": rows})


def _write_lineage(spark: SparkSession, reports_dir: str) -> None:
    edges = lineage()
    document = {
        "edges": [{"source": source, "target": target} for source, target in edges]
    }
    files.write_json(spark, files.join(reports_dir, "lineage.json"), document)
    mermaid_edges = "".join(f"  {source} --> {target}\n" for source, target in edges)
    files.write_text(
        spark,
        files.join(reports_dir, "lineage.md"),
        f"# Lineage\n\n```mermaid\nflowchart LR\n{mermaid_edges}```\n",
    )
