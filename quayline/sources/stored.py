"""Parquet tables with atomic updates, safe against jobs that fail mid-write.

Overwriting a directory in place loses rows if the job is interrupted. Instead, Spark writes every change to a new
directory, and a small numbered commit record then lists the directories that make up the table. Readers see a
consistent snapshot from before or after a change, and nothing is ever deleted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.transfer import copy_files, list_data_files

_COMMITS_DIR = "commits"
_DATA_DIR = "data"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``, overwritten in full or by partition. Supports one writer at a time."""

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the latest commit version, or 0 if the table does not exist.

        Versions are contiguous, so binary search finds the latest without listing a stream's thousands of commits.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._record_path(version))

        low, high = 0, 1
        while not is_missing(high):
            low, high = high, 2 * high
        return low + bisect_left(range(low + 1, high), True, key=is_missing)

    def exists(self) -> bool:
        return files.exists(self.spark, self._record_path(1))

    def is_intact(self) -> bool:
        """Return whether the table and all of its current data directories exist."""
        return self.exists() and all(
            files.exists(self.spark, folder) for folder in self.folders()
        )

    def note(self) -> dict[str, Any]:
        """Return the user metadata stored with the latest commit."""
        return self._latest()["note"]

    def partitions(self) -> list[str]:
        return sorted(self._latest()["folders"])

    def folders(self) -> list[str]:
        """Return the current data directories. A retention policy may delete any others under ``data``."""
        return [
            files.join(self.path, folder)
            for folder in self._latest()["folders"].values()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to the given partitions."""
        commit = self._latest()
        folders = [
            path
            for name, path in commit["folders"].items()
            if partitions is None or name in partitions
        ]
        return self.read_folders(StructType.fromJson(commit["schema"]), folders)

    def read_folders(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(files.join(self.path, folder) for folder in folders)
        )

    def read_or_empty(
        self, schema: StructType | str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(partitions)
            if self.exists()
            else literal_frame(self.spark, [], schema)
        )

    def append(self, rows: DataFrame) -> None:
        """Append the rows as a new partition without rewriting existing data."""
        self.replace_partitions(rows, F.lit(self.version()), regroup=False)

    def replace(
        self, rows: DataFrame, note: Callable[[], Mapping[str, Any]] = dict
    ) -> None:
        """Overwrite the table with ``rows``. ``note`` is called after the write to supply the commit metadata."""
        version = self.version()
        folder = files.join(_DATA_DIR, files.unique_name())
        rows.write.parquet(files.join(self.path, folder))
        self._commit(version + 1, rows.schema, {_DEFAULT_PARTITION: folder}, note())

    def replace_sorted(
        self,
        rows: DataFrame,
        partition_expr: Column,
        sort_column: str,
        note: Callable[[], Mapping[str, Any]] = dict,
    ) -> None:
        """Like ``replace``, but partition the output and sort each file by ``sort_column``, without a shuffle."""
        version = self.version()
        folders = self._write_placed(
            rows.withColumn(_PARTITION_COLUMN, partition_expr).sortWithinPartitions(
                _PARTITION_COLUMN, sort_column
            )
        )
        self._commit(version + 1, rows.schema, folders, note())

    def replace_with_copy(self, source: StoredTable) -> None:
        """Overwrite this table with a file-level copy of ``source``, including its commit metadata."""
        version = self.version()
        source_commit = source._latest()
        source_root, target_root = (
            files.qualify_path(self.spark, table.path) for table in (source, self)
        )
        copied_dirs, folders = {}, {}
        for name, folder in source_commit["folders"].items():
            write_dir = folder.partition(f"/{_PARTITION_COLUMN}=")[0]
            if write_dir not in copied_dirs:
                copied_dirs[write_dir], source_dir = files.join(
                    _DATA_DIR, files.unique_name()
                ), files.join(source_root, write_dir)
                copy_files(
                    list_data_files(self.spark, source_dir),
                    source_dir,
                    files.join(target_root, copied_dirs[write_dir]),
                )
            folders[name] = copied_dirs[write_dir] + folder.removeprefix(write_dir)
        self._commit(
            version + 1,
            StructType.fromJson(source_commit["schema"]),
            folders,
            source_commit["note"],
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_expr: Column,
        replaced: Collection[str] = (),
        regroup: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others listed in ``replaced``.

        Partition values must be short plain strings or numbers, and never null. ``regroup`` rebalances the rows, so a
        small partition gets one file and a large one many tasks; the shuffle can be skipped for few partitions.
        """
        version = self.version()
        previous_folders = self._record(version)["folders"] if version else {}
        retained = {
            name: path
            for name, path in previous_folders.items()
            if name not in replaced
        }
        self._commit(
            version + 1,
            rows.schema,
            retained | self.write_partitions(rows, partition_expr, regroup),
            {},
        )

    def write_partitions(
        self, rows: DataFrame, partition_expr: Column, regroup: bool = True
    ) -> dict[str, str]:
        """Stage the rows without committing them, and return each partition's directory."""
        df = rows.withColumn(_PARTITION_COLUMN, partition_expr)
        return self._write_placed(
            df.hint("rebalance", _PARTITION_COLUMN) if regroup else df
        )

    def adopt(self, schema: StructType, folders: dict[str, str]) -> None:
        """Commit directories staged by ``write_partitions`` as the whole table, with the columns in ``schema``."""
        self._commit(self.version() + 1, schema, folders, {})

    def _write_placed(self, df: DataFrame) -> dict[str, str]:
        folder = files.join(_DATA_DIR, files.unique_name())
        df.write.partitionBy(_PARTITION_COLUMN).parquet(files.join(self.path, folder))
        names = files.list_names(self.spark, files.join(self.path, folder))
        prefix = f"{_PARTITION_COLUMN}="
        return {
            name.removeprefix(prefix): files.join(folder, name)
            for name in names
            if name.startswith(prefix)
        }

    def _latest(self) -> dict[str, Any]:
        version = self.version()
        if not version:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._record(version)

    def _record(self, version: int) -> dict[str, Any]:
        return files.read_json(self.spark, self._record_path(version))

    def _commit(
        self, version: int, schema: StructType, folders: dict[str, str], note: Mapping
    ) -> None:
        record = {"folders": folders, "note": note, "schema": schema.jsonValue()}
        files.create_json(self.spark, self._record_path(version), record)

    def _record_path(self, version: int) -> str:
        return files.join(self.path, _COMMITS_DIR, f"{version:010d}.json")


def collect_partition_names(rows: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition values in ``rows`` as strings."""
    return {
        name
        for (name,) in rows.select(partition_expr.cast("string")).distinct().collect()
    }
