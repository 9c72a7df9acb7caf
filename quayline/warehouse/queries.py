"""Load jobs for a directory of extracts. Each writes its tables under ``out_dir`` and returns a result DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayline.sources.literals import literal_frame
from quayline.sources.schemas import FACTS, STAR_TABLES
from quayline.sources.stored import StoredTable
from quayline.sources.tables import open_raw_tables, open_exports, read_table
from quayline.sources.workspace import resolve_output_dir
from quayline.warehouse.calendar_table import order_calendar, with_reporting_attributes
from quayline.warehouse.cleaning import clean_tables
from quayline.warehouse.reporting import ReportingStore
from quayline.warehouse.staging import StagingArea
from quayline.warehouse.upsert import order_line_table

# The reporting store is backfilled with the full history, after which only recent months are refreshed.
HISTORY_RANGE = (datetime(2015, 1, 1), datetime(2018, 3, 1))
RECENT_MONTHS = (datetime(2017, 12, 1), datetime(2018, 3, 1))


def clean_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all extracts with flags normalized and all-null rows dropped, and return the cleaning report."""
    cleaned_dir = resolve_output_dir(spark, "cleaned", out_dir)
    return literal_frame(
        spark,
        clean_tables(
            spark,
            open_raw_tables(spark, data_dir, STAR_TABLES),
            STAR_TABLES,
            cleaned_dir,
        ),
        "table_name string, rows_in bigint, rows_out bigint, flag_columns bigint, flags_repaired bigint, "
        "flags_set bigint",
    )


def staging_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage four Parquet or CSV fact tables with decimal amounts and unique keys, and return reconciliation totals."""
    staging = StagingArea(spark, resolve_output_dir(spark, "staging", out_dir))
    return literal_frame(
        spark,
        staging.load(open_exports(spark, data_dir)),
        "table_name string, rows_in bigint, rows_rejected bigint, rows_duplicate bigint, rows_loaded bigint, "
        "amount decimal(38,4)",
    )


def merge_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming order lines, keeping the latest version of each, and return the merged table."""
    table = order_line_table(spark, resolve_output_dir(spark, "order_lines", out_dir))
    table.merge(read_table(spark, data_dir, "fact_orders"))
    return table.read()


def reporting_range_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ranges: Sequence[tuple[date, date]] = (HISTORY_RANGE, RECENT_MONTHS),
) -> DataFrame:
    """Refresh the reporting store for each time range in turn, and return its monthly control totals.

    Ranges are start-inclusive and end-exclusive. A date bound is interpreted as midnight at the start of that day.
    """
    store = ReportingStore(spark, resolve_output_dir(spark, "reporting", out_dir))
    tables = open_raw_tables(spark, data_dir, FACTS)
    for bounds in ranges:
        store.refresh(
            tables, *(datetime.fromisoformat(bound.isoformat()) for bound in bounds)
        )
    return store.monthly_totals()


def calendar_dimension(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fiscal_start_month: int = 1,
    holidays: Mapping[date, str] | None = None,
) -> DataFrame:
    """Write the calendar for the order history with all reporting attributes, and return its core columns."""
    calendar = order_calendar(read_table(spark, data_dir, "fact_orders"))
    table = StoredTable(spark, resolve_output_dir(spark, "calendar", out_dir))
    table.replace(with_reporting_attributes(calendar, fiscal_start_month, holidays))
    return table.read().select(*calendar.columns)
