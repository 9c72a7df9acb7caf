"""Shared streaming utilities: the file source, query startup, and the sink for running totals.

Jobs accept any streaming DataFrame with the table's columns, so a message broker can replace the file source.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quayline.session import temporary_settings
from quayline.sources import files
from quayline.sources.schemas import DDL
from quayline.sources.stored import StoredTable
from quayline.sources.tables import table_path

_STATE_STORE = "spark.sql.streaming.stateStore"
# Exact results require state for every key ever seen, so store it off-heap unless the session overrides this.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Each executor has one state store per partition. Cap their combined memory and disable disk preallocation.
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}
_POLL_SECONDS = 10


class Pace(NamedTuple):
    """Trigger settings. ``every`` is an interval such as '1 minute'; if unset, process available data and stop."""

    every: str | None = None
    files_per_batch: int | None = None


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, trigger_config: Pace = Pace()
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    return read_parquet_stream(
        spark, table_path(data_dir, table), DDL[table], trigger_config
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    # By default, Spark ignores new files that are over a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no file or folder to watch at {path}")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # The file source requires a directory or a glob. This glob matches only the given file or directory.
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
    return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")


def start(
    writer: DataStreamWriter,
    spark: SparkSession,
    checkpoint_dir: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint_dir``."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    # A query copies the session config at startup, so the defaults only need to be set while it starts.
    with temporary_settings(spark, _STATE_DEFAULTS, override=False):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


class RunningTotals:
    """A low-cardinality streaming aggregation, such as totals by route or day, maintained under ``output_dir``."""

    def __init__(self, totals: DataFrame, output_dir: str):
        self._totals, self._folder = totals, output_dir
        self._table = StoredTable(totals.sparkSession, files.join(output_dir, "table"))

    def start(self, trigger_config: Pace = Pace()) -> StreamingQuery:
        """Start the query. Each micro-batch overwrites all totals, so replay after a restart is idempotent."""
        writer = self._totals.writeStream.outputMode("complete").foreachBatch(
            lambda rows, _: self._table.replace(rows)
        )
        return start(
            writer,
            self._totals.sparkSession,
            files.join(self._folder, "progress"),
            trigger_config,
        )

    def read(self) -> DataFrame:
        """Return the current totals, or an empty DataFrame before the first batch."""
        return self._table.read_or_empty(self._totals.schema)


class AppendLog:
    """An append-only, exactly-once Parquet sink under ``output_dir``. Files are never rewritten."""

    def __init__(self, rows: DataFrame, output_dir: str):
        self._rows, self._folder = rows, output_dir
        self._path = files.join(output_dir, "rows")

    def start(self, trigger_config: Pace = Pace()) -> StreamingQuery:
        writer = self._rows.writeStream.format("parquet").option("path", self._path)
        return start(
            writer,
            self._rows.sparkSession,
            files.join(self._folder, "progress"),
            trigger_config,
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            self._path
        )

    def follow(self) -> DataFrame:
        """Read the committed batches as a stream for a downstream query."""
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self._path
        )
