"""Readers for a directory of tables, and the lazy table mapping passed to the larger jobs.

The directory holds either raw extracts named ``<name>.parquet`` or stored tables, such as those of a loaded warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from quayline.operators.concurrency import map_concurrently
from quayline.sources import files
from quayline.sources.months import KeyRange, month_partitions_in_range
from quayline.sources.schemas import DDL, schema_of
from quayline.sources.stored import StoredTable

UNPARSED_LINE = "unparsed_line"


class Tables(dict[str, DataFrame]):
    """Tables by name, opened lazily on first access. Any plain mapping of DataFrames can be used instead.

    ``open_range`` opens only the partitions of a table that cover a date range.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_range: Callable[[str, KeyRange], DataFrame] | None = None,
    ):
        super().__init__()
        self._open_table = open_table
        self._open_range = open_range
        self._opened: dict[str, DataFrame] = {}

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(
            name, self._opened.setdefault(name, self._open_table(name))
        )

    def covering(self, name: str, date_range: KeyRange) -> DataFrame:
        """Return a superset of the rows in ``date_range``. A table set by the caller is returned unchanged."""
        is_managed = self.get(name) is self._opened.get(name)
        return (
            self._open_range(name, date_range)
            if is_managed and self._open_range
            else self[name]
        )


def read_date_range(
    tables: Mapping[str, DataFrame], name: str, date_range: KeyRange
) -> DataFrame:
    """Read a table's rows in a date range, using month partition pruning and Parquet predicate pushdown."""
    df = (
        tables.covering(name, date_range)
        if isinstance(tables, Tables)
        else tables[name]
    )
    return df.where(F.col(date_range.key).between(date_range.first, date_range.last))


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return an extract's path: a single file or a directory named ``<name>.<format>``."""
    return files.join(data_dir, f"{name}.{file_format}")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        files.exists(spark, table_path(data_dir, name))
        or StoredTable(spark, files.join(data_dir, name)).exists()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Extracts use their declared schema, which avoids a schema inference job."""
    return _read_parquet_or_stored(spark, data_dir, name, spark.read.schema(DDL[name]))


def read_as_delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the actual schema of its files, for validation and load jobs."""
    return _read_parquet_or_stored(spark, data_dir, name, spark.read)


def open_tables(
    spark: SparkSession, data_dir: str, read_fn: Callable[..., DataFrame] = read_table
) -> Tables:
    """Open tables lazily with ``read_fn``. Date range reads of stored fact tables prune month partitions."""

    def open_range(name: str, date_range: KeyRange) -> DataFrame:
        table = StoredTable(spark, files.join(data_dir, name))
        months = month_partitions_in_range(table, date_range)
        return tables[name] if months is None else table.read(months)

    tables = Tables(lambda name: read_fn(spark, data_dir, name), open_range)
    return tables


def open_raw_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_as_delivered(spark, data_dir, name), names
            ),
        )
    )


def open_existing_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Open the named extracts that exist, for checks that report a missing table instead of failing."""
    existing_names = [name for name in names if has_table(spark, data_dir, name)]
    return open_raw_tables(spark, data_dir, existing_names)


def add_missing_columns(df: DataFrame, name: str) -> DataFrame:
    """Add a null column for each field of the table's declared schema that is missing from ``df``."""
    existing_columns = set(df.columns)
    missing_fields = [
        field for field in schema_of(name) if field.name not in existing_columns
    ]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def read_csv_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a CSV export with a header, using its declared schema.

    Malformed records are kept, with their raw text in ``unparsed_line``. A header that differs from the
    declared columns is an error.
    """
    return spark.read.csv(
        table_path(data_dir, name, "csv"),
        schema=f"{DDL[name]}, {UNPARSED_LINE} string",
        header=True,
        enforceSchema=False,
        escape='"',
        columnNameOfCorruptRecord=UNPARSED_LINE,
    )


def open_exports(spark: SparkSession, data_dir: str) -> Tables:
    """Open tables lazily, reading each from Parquet if available and falling back to CSV."""

    def read_export(name: str) -> DataFrame:
        read_fn = (
            read_as_delivered if has_table(spark, data_dir, name) else read_csv_export
        )
        return read_fn(spark, data_dir, name)

    return Tables(read_export)


def read_markdown_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each Markdown file in a directory as one row with its ``doc_name`` and full ``body``."""
    documents = spark.read.text(folder, wholetext=True, pathGlobFilter="*.md")
    # File names are percent-encoded, but a plus sign is literal and must not be decoded as a space.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return documents.select(name.alias("doc_name"), F.col("value").alias("body"))


def _read_parquet_or_stored(
    spark: SparkSession, data_dir: str, name: str, reader: DataFrameReader
) -> DataFrame:
    table = StoredTable(spark, files.join(data_dir, name))
    return (
        table.read() if table.exists() else reader.parquet(table_path(data_dir, name))
    )
