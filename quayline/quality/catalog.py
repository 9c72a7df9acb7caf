"""Data catalog: each table's columns, grain, source domain and PII flag."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import row_count
from quayline.operators.combine import union_by_name
from quayline.sources import files
from quayline.sources.reports import collect_records, write_summary


class TableInfo(NamedTuple):
    grain: str
    domain: str
    has_pii: bool = False


# Grain and source system domain of each table.
TABLE_INFO = {
    "fact_orders": TableInfo("order line", "oms"),
    "fact_shipments": TableInfo("shipment", "tms"),
    "fact_inventory": TableInfo("product x warehouse x date", "wms"),
    "fact_procurement": TableInfo("PO line", "procurement"),
    "fact_returns": TableInfo("return line", "oms"),
    "dim_customer": TableInfo("customer", "crm", has_pii=True),
    "dim_product": TableInfo("product", "mdm"),
    "dim_warehouse": TableInfo("warehouse", "wms"),
}


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, columns, grain, domain and PII flag."""
    return union_by_name(
        tables[name].agg(
            F.lit(name).alias("table_name"),
            row_count().alias("row_count"),
            F.lit(tables[name].columns).alias("column_names"),
            *(F.lit(value).alias(key) for key, value in info._asdict().items()),
        )
        for name, info in TABLE_INFO.items()
    )


def write_catalog(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the catalog as ``catalog.json`` for tools and ``catalog.md`` for people, and return it."""
    catalog_df = write_summary(
        describe_tables(tables), files.join(out_dir, "catalog.json")
    )
    lines = ["# Data catalog"]
    for entry in collect_records(catalog_df):
        pii_notice = " **Holds personal data.**" if entry["has_pii"] else ""
        lines += [
            f"## {entry['table_name']}",
            f"{entry['row_count']:,} rows, one per {entry['grain']}; domain `{entry['domain']}`.{pii_notice}",
            ", ".join(f"`{column}`" for column in entry["column_names"]),
        ]
    files.write_text(
        catalog_df.sparkSession,
        files.join(out_dir, "catalog.md"),
        "\n\n".join(lines) + "\n",
    )
    return catalog_df
