"""The reporting store: fact tables conformed to a BI model's column names and types, refreshed by time range."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quayline.functions.core import row_count, total
from quayline.functions.dates import timestamp_ntz_literal
from quayline.operators.combine import union_by_name
from quayline.operators.concurrency import map_concurrently
from quayline.sources import files
from quayline.sources.schemas import is_flag
from quayline.sources.stored import StoredTable

UNDATED = "none"


class ReportedFact(NamedTuple):
    time: str
    amount: str


# Each fact table's timestamp and control total columns, as named in the reporting schema.
REPORTED_FACTS = {
    "fact_orders": ReportedFact("OrderTs", "NetSales"),
    "fact_shipments": ReportedFact("ShipTs", "FreightCost"),
    "fact_inventory": ReportedFact("SnapshotTs", "OnHandValue"),
    "fact_procurement": ReportedFact("PoTs", "PoValue"),
    "fact_returns": ReportedFact("ReturnTs", "ReturnValue"),
}


def pascal_case(name: str) -> str:
    return "".join(word.capitalize() for word in name.split("_"))


def conform_schema(df: DataFrame) -> DataFrame:
    """Rename all columns to PascalCase, casting flags to boolean and integers to bigint."""
    select_exprs = []
    for field in df.schema:
        expr = f"`{field.name}`"
        if is_flag(field.name):
            expr = f"coalesce(CAST({expr} AS BIGINT) > 0, false)"
        elif isinstance(field.dataType, IntegralType):
            expr = f"CAST({expr} AS BIGINT)"
        select_exprs.append(f"{expr} AS `{pascal_case(field.name)}`")
    return df.selectExpr(*select_exprs)


@dataclass(frozen=True)
class ReportingStore:
    """The five fact tables, each partitioned by the month of its timestamp column."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, files.join(self.folder, name))

    def refresh(
        self, tables: Mapping[str, DataFrame], start: datetime, end: datetime
    ) -> None:
        """Refresh every fact table from ``start`` (inclusive) to ``end`` (exclusive)."""
        map_concurrently(
            self.spark,
            lambda name: self.refresh_table(name, tables[name], start, end),
            REPORTED_FACTS,
        )

    def refresh_table(
        self, name: str, source_df: DataFrame, start: datetime, end: datetime
    ) -> None:
        """Overwrite the rows in the range with those from the source. Null timestamps belong to every range.

        Only the monthly partitions that overlap the range are rewritten.
        """
        if start >= end:
            raise ValueError(f"the refresh range is empty: {start} to {end}")
        table = self.table(name)
        timestamp = F.col(REPORTED_FACTS[name].time)
        in_range = timestamp.isNull() | (
            (timestamp >= timestamp_ntz_literal(start))
            & (timestamp < timestamp_ntz_literal(end))
        )
        refreshed_df = conform_schema(source_df).where(in_range)
        months = _months_in_range(start, end)
        if table.exists():
            refreshed_df = union_by_name(
                [refreshed_df, table.read({months[0], months[-1]}).where(~in_range)]
            )
        table.replace_partitions(
            refreshed_df, _month_label(timestamp), {*months, UNDATED}
        )

    def monthly_totals(self) -> DataFrame:
        """Return the row count and control total per ``table_name`` and ``period``."""
        return union_by_name(
            self.table(name)
            .read()
            .groupBy(
                F.lit(name).alias("table_name"),
                _month_label(F.col(fact.time)).alias("period"),
            )
            .agg(row_count().alias("row_count"), total(fact.amount).alias("amount"))
            for name, fact in REPORTED_FACTS.items()
        )


def _month_label(timestamp: Column) -> Column:
    return F.coalesce(
        F.substring(timestamp.cast("date").cast("string"), 1, 7), F.lit(UNDATED)
    )


def _months_in_range(start: datetime, end: datetime) -> list[str]:
    inclusive_end = end - timedelta(microseconds=1)
    month_indices = range(
        start.year * 12 + start.month - 1, inclusive_end.year * 12 + inclusive_end.month
    )
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]
