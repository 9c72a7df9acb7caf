"""Deliberately minimal cleaning: normalize flags to 0 or 1 and drop all-null rows. Other data is unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import content_hash, is_set, row_count
from quayline.operators.concurrency import map_concurrently
from quayline.sources import files
from quayline.sources.months import MONTH_PARTITION_KEY, month_partition
from quayline.sources.reports import Record
from quayline.sources.schemas import FACT_DATE_KEYS, is_flag
from quayline.sources.stored import StoredTable

REPORT = "cleaning_report.json"


def clean(df: DataFrame) -> DataFrame:
    """Normalize each flag to 1 if set and 0 otherwise, then drop rows that are null in every column."""
    flag_exprs = {
        name: is_set(name).cast("int") for name in df.columns if is_flag(name)
    }
    if flag_exprs:
        return df.withColumns(flag_exprs)
    return df.where(" OR ".join(f"`{name}` IS NOT NULL" for name in df.columns))


def cleaned_table(spark: SparkSession, cleaned_dir: str, name: str) -> StoredTable:
    return StoredTable(spark, files.join(cleaned_dir, name))


def clean_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    table_names: Sequence[str],
    cleaned_dir: str,
    source_digests: Mapping[str, str] | None = None,
) -> list[Record]:
    """Clean and write the named tables, then write and return a report of the changes to each.

    If ``source_digests`` is given, skip tables whose source digest is unchanged since they were last cleaned.
    """

    def clean_table(name: str) -> Record:
        target = cleaned_table(spark, cleaned_dir, name)
        digest = (source_digests or {}).get(name)
        if not (
            digest and target.is_intact() and target.note()["source_digest"] == digest
        ):
            _write_cleaned(tables[name], FACT_DATE_KEYS.get(name), target, digest)
        return {"table_name": name, **target.note()}

    report = map_concurrently(spark, clean_table, table_names)
    files.write_json(spark, files.join(cleaned_dir, REPORT), {"tables": report})
    return report


def _repartition_by_month(df: DataFrame, date_key: str) -> DataFrame:
    """Repartition by month. The rebalance hint lets Spark split large partitions and coalesce small ones."""
    return (
        df.withColumn("_month", month_partition(date_key))
        .hint("rebalance", "_month")
        .drop("_month")
    )


def _write_cleaned(
    df: DataFrame, date_key: str | None, target: StoredTable, source_digest: str | None
) -> None:
    """Clean and write the rows, partitioned by month and sorted by date if the date key is present.

    Report metrics are observed during the write, so the table is scanned only once.
    """
    has_date_key = date_key in df.columns
    flag_columns = [name for name in df.columns if is_flag(name)]
    input_metrics = Observation()
    output_metrics = Observation()
    repaired_count = _count_cells(
        flag_columns, "coalesce(CAST(`{}` AS BIGINT), -1) NOT IN (0, 1)"
    )
    partitioned_df = _repartition_by_month(df, date_key) if has_date_key else df
    observed_df = partitioned_df.observe(
        input_metrics,
        row_count().alias("rows_in"),
        repaired_count.alias("flags_repaired"),
    )
    cleaned_df = clean(observed_df)
    output_df = cleaned_df.observe(
        output_metrics,
        row_count().alias("rows_out"),
        _count_cells(flag_columns, "`{}` = 1").alias("flags_set"),
        content_hash(cleaned_df).alias("content_hash"),
    )
    source_metadata = {
        "flag_columns": len(flag_columns),
        "columns": df.columns,
        "source_digest": source_digest,
    }

    def build_metadata() -> Record:
        return {
            **input_metrics.get,
            **output_metrics.get,
            **source_metadata,
            MONTH_PARTITION_KEY: date_key if has_date_key else None,
        }

    if has_date_key:
        target.replace_sorted(
            output_df, month_partition(date_key), date_key, build_metadata
        )
    else:
        target.replace(output_df, build_metadata)


def _count_cells(columns: Sequence[str], condition: str) -> Column:
    matches_per_row = " + ".join(
        ["0", *(f"CAST({condition.format(name)} AS INT)" for name in columns)]
    )
    return F.expr(f"coalesce(sum({matches_per_row}), 0)")
