"""Incremental warehouse loading: tables are replaced only when their content has changed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quayline.operators.concurrency import map_concurrently
from quayline.sources import files
from quayline.sources.reports import Record
from quayline.sources.stored import StoredTable
from quayline.sources.tables import Tables, open_tables, read_as_delivered

LOAD_RECORD = "load_record.json"


@dataclass(frozen=True)
class Warehouse:
    """A set of tables stored under ``folder``, which any query accepts in place of a directory of extracts."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, files.join(self.folder, name))

    def table_names(self) -> list[str]:
        names = files.list_names(self.spark, self.folder)
        return [
            name for name in names if name != LOAD_RECORD and self.table(name).exists()
        ]

    def tables(self) -> Tables:
        """Return the loaded tables for use with any KPI, metric or decision function."""
        return open_tables(self.spark, self.folder, read_as_delivered)

    def load(
        self, cleaned_tables: Mapping[str, StoredTable], force: bool = False
    ) -> list[Record]:
        """Load the cleaned tables that have changed or are missing from the warehouse, or all of them with ``force``.

        Cleaning has already computed the content hash, so unchanged tables are not read, and changed tables are
        copied file by file without decoding. The hash is committed with the data, so a rerun after an interruption
        loads only the remaining tables. Returns the load record entry for each table.
        """
        record_path = files.join(self.folder, LOAD_RECORD)
        mode = (
            "full"
            if force or files.try_read_json(self.spark, record_path) is None
            else "incremental"
        )

        def load_table(name: str) -> Record:
            target = self.table(name)
            source_metadata = cleaned_tables[name].note()
            skipped = (
                not force
                and target.is_intact()
                and target.note()["content_hash"] == source_metadata["content_hash"]
            )
            if not skipped:
                target.replace_with_copy(cleaned_tables[name])
            return {
                "table_name": name,
                "load_mode": mode,
                "skipped": skipped,
                "row_count": source_metadata["rows_out"],
                "content_hash": source_metadata["content_hash"],
            }

        entries = map_concurrently(self.spark, load_table, cleaned_tables)
        files.write_json(
            self.spark, record_path, {"load_mode": mode, "tables": entries}
        )
        return entries
