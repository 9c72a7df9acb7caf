"""Staging tables: facts with decimal amounts and length-checked strings, deduplicated by key."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quayline.functions.core import is_set, row_count
from quayline.operators.concurrency import map_concurrently
from quayline.operators.deduplication import MAX_BROADCAST_KEYS, find_duplicate_keys
from quayline.operators.ranking import first_per_group
from quayline.sources import files
from quayline.sources.reports import Record
from quayline.sources.schemas import get_column_names, schema_of
from quayline.sources.stored import StoredTable
from quayline.sources.tables import UNPARSED_LINE

# Staging column types: doubles become exact decimals, and some strings have a maximum length.
DEFAULT_DECIMAL = "decimal(14,4)"
DECIMALS = {
    "unit_price": "decimal(12,4)",
    "discount_amount": "decimal(12,4)",
    "freight_cost": "decimal(12,4)",
    "delay_cost": "decimal(12,4)",
    "co2_kg": "decimal(12,4)",
    "discount_rate": "decimal(8,4)",
    "profit_ratio": "decimal(8,4)",
    "distance_km_proxy": "decimal(12,2)",
}
TEXT_LENGTHS = {"po_number": 40, "source_class": 20}

REVENUE_VIEW = "staged_revenue_lines"

_MAX_SAFE_VALUE = 9999


@dataclass(frozen=True)
class StagedFact:
    """``amount`` is the control total column to reconcile with the source. ``version`` orders rows with the same key."""

    amount: str
    version: str | None = None


STAGED_FACTS = {
    "fact_orders": StagedFact("net_sales", version="landed_at"),
    "fact_shipments": StagedFact("freight_cost"),
    "fact_inventory": StagedFact("on_hand_value"),
    "fact_procurement": StagedFact("po_value"),
}


def staged_types(table: str) -> dict[str, str]:
    """Return the data type of each column in a staging table."""
    return {
        field.name: (
            DECIMALS.get(field.name, DEFAULT_DECIMAL)
            if isinstance(field.dataType, DoubleType)
            else field.dataType.simpleString()
        )
        for field in schema_of(table)
    }


def rejection_reason(df: DataFrame, table: str) -> Column:
    """Return a column describing each row's first validation failure, or null for valid rows."""
    key = get_column_names(table)[0]
    rules = (
        {f"{UNPARSED_LINE} IS NOT NULL": "the line does not parse"}
        if UNPARSED_LINE in df.columns
        else {}
    )
    rules[f"{key} IS NULL"] = f"{key} is missing"
    source_types = dict(df.dtypes)
    for name, dtype in staged_types(table).items():
        if name in TEXT_LENGTHS:
            rules[f"length({name}) > {TEXT_LENGTHS[name]}"] = (
                f"{name} exceeds {TEXT_LENGTHS[name]} characters"
            )
        elif source_types.get(name) != dtype:
            # Small values fit every declared decimal type, so most doubles can skip the expensive cast.
            is_double = source_types.get(name) == "double"
            needs_check = (
                f"abs({name}) >= {_MAX_SAFE_VALUE}"
                if is_double
                else f"{name} IS NOT NULL"
            )
            rules[f"{needs_check} AND try_cast({name} AS {dtype}) IS NULL"] = (
                f"{name} does not fit {dtype}"
            )
    return F.expr(
        "CASE {} END".format(
            " ".join(
                f"WHEN {condition} THEN '{reason}'"
                for condition, reason in rules.items()
            )
        )
    )


@dataclass(frozen=True)
class StagingArea:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, files.join(self.folder, "tables", name))

    def rejects(self, name: str) -> StoredTable:
        """Return the table of rejected rows, with their original values and rejection ``reason``."""
        return StoredTable(self.spark, files.join(self.folder, "rejects", name))

    def load(self, tables: Mapping[str, DataFrame]) -> list[Record]:
        """Stage the four fact tables, register the revenue lines view, and return reconciliation totals for each."""
        summaries = map_concurrently(
            self.spark, lambda name: self.load_table(name, tables[name]), STAGED_FACTS
        )
        self.table("fact_orders").read().where(
            is_set("is_revenue")
        ).createOrReplaceTempView(REVENUE_VIEW)
        return summaries

    def load_table(self, name: str, df: DataFrame) -> Record:
        """Stage one fact table, loading the latest valid row per key and counting other valid rows as duplicates.

        After a scan of the key column, the source is read and validated once, in a single write that partitions it
        into unique, duplicate-key and rejected rows. Files of unique rows are added to the table without a rewrite.
        """
        fact = STAGED_FACTS[name]
        key = get_column_names(name)[0]
        duplicate_keys = find_duplicate_keys(
            df.select(F.col(key).try_cast("bigint").alias("repeated")), "repeated"
        )
        duplicate_keys_df = (
            F.broadcast(duplicate_keys.rows)
            if duplicate_keys.size <= MAX_BROADCAST_KEYS
            else duplicate_keys.rows
        )
        is_valid = F.col("reason").isNull()
        input_metrics = Observation()
        classified_df = (
            df.withColumn("reason", rejection_reason(df, name))
            .join(
                duplicate_keys_df,
                F.col(key).try_cast("bigint") == F.col("repeated"),
                "left",
            )
            .observe(
                input_metrics,
                row_count().alias("rows_in"),
                F.count("reason").alias("rows_rejected"),
            )
            .select(
                *(
                    F.col(column).try_cast(dtype).alias(column)
                    for column, dtype in staged_types(name).items()
                ),
                F.when(~is_valid, F.struct(*df.columns, "reason")).alias("rejected"),
                F.when(~is_valid, "rejected")
                .when(F.isnull("repeated"), "sound")
                .otherwise("contested")
                .alias("fate"),
            )
        )
        table = self.table(name)
        partition_dirs = table.write_partitions(
            classified_df, F.col("fate"), regroup=False
        )

        def pop_partition(status: str) -> DataFrame:
            return table.read_folders(
                classified_df.schema,
                [partition_dirs.pop(status)] if status in partition_dirs else [],
            )

        self.rejects(name).replace(pop_partition("rejected").select("rejected.*"))
        deduplicated_df = first_per_group(
            pop_partition("contested"), [key], [F.desc(fact.version or key)]
        ).drop("rejected", "fate")
        table.adopt(
            deduplicated_df.schema,
            partition_dirs
            | table.write_partitions(deduplicated_df, F.lit("winners"), regroup=False),
        )

        amount_sum = F.coalesce(
            F.sum(F.col(fact.amount).cast("decimal(38,4)")), F.lit(0)
        ).cast("string")
        rows_loaded, control_total = table.read().agg(row_count(), amount_sum).first()
        summary = {
            "table_name": name,
            **input_metrics.get,
            "rows_loaded": rows_loaded,
            "amount": Decimal(control_total),
        }
        return {
            **summary,
            "rows_duplicate": summary["rows_in"]
            - summary["rows_rejected"]
            - rows_loaded,
        }
