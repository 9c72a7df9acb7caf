"""Copy source files to the landing zone byte for byte, skipping those unchanged since the last run.

Executors hash and copy the files and write the manifest entries as a JSON Lines table. ``manifest.json`` holds
only the totals and that table's location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import content_hash, row_count
from quayline.operators.combine import union_by_name
from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.reports import Record, collect_records
from quayline.sources.tables import table_path
from quayline.sources.transfer import copy_files, list_data_files

MANIFEST = "manifest.json"

_MANIFEST_ENTRY_SCHEMA = (
    "table string, name string, size bigint, sha256 string, skipped boolean"
)


@dataclass(frozen=True)
class LandingResult:
    """The result of a landing run: the manifest ``entries``, one per source file, and their totals by table."""

    folder: str
    entries: DataFrame
    tables: Mapping[str, Record]

    def read(self, table: str) -> DataFrame:
        """Read a landed table, excluding files that have since been removed from the source."""
        spark = self.entries.sparkSession
        base_path = table_path(self.folder, table)
        if not self.tables[table]["withdrawn"]:
            return spark.read.parquet(base_path)
        file_names = (
            self.entries.where(F.col("table") == table).select("name").toLocalIterator()
        )
        return spark.read.option("basePath", base_path).parquet(
            *(files.join(self.folder, name) for (name,) in file_names)
        )

    def skipped(self, table: str) -> bool:
        """Return True if none of the table's files had to be copied."""
        return not self.tables[table]["copied"]

    def digest(self, table: str) -> str:
        """Return the SHA-256 of the table's file or, for multiple files, a hash of their names and hashes."""
        return self.tables[table]["digest"]


def land_extracts(
    spark: SparkSession, source_dir: str, landing_dir: str, tables: Sequence[str]
) -> LandingResult:
    """Copy the tables' new and changed files into ``landing_dir`` and write a manifest there.

    A file is skipped if its copy exists and its hash matches the previous manifest. Without a readable manifest,
    all files are copied.
    """
    source_root = files.qualify_path(spark, source_dir)
    landing_root = files.qualify_path(spark, landing_dir)
    manifest_path = files.join(landing_root, MANIFEST)
    source_files = _list_table_files(spark, source_root, tables)
    previous_manifest = files.try_read_json(spark, manifest_path)
    previous_manifest = previous_manifest if isinstance(previous_manifest, dict) else {}
    known_hashes = _read_manifest_entries(
        spark, landing_root, previous_manifest.get("entries")
    ).selectExpr("name", "sha256 AS known_sha256")
    candidate_files = source_files.join(known_hashes, "name", "left").repartition(
        spark.sparkContext.defaultParallelism
    )
    files.write_json(
        spark,
        manifest_path,
        {"state": "landing", "entries": previous_manifest.get("entries")},
    )
    # An interrupted run may have overwritten copies without recording it, so in that case hash the copies too.
    entries = copy_files(
        candidate_files,
        source_root,
        landing_root,
        distrust_copies=previous_manifest.get("state") != "complete",
    )

    entries_path = files.join("manifests", files.unique_name())
    entries.write.json(files.join(landing_root, entries_path))
    digest = F.when(F.count("sha256") == 1, F.max("sha256")).otherwise(
        content_hash(entries.select("name", "sha256"))
    )
    totals = entries.groupBy("table").agg(
        F.count_if(~F.col("skipped")).alias("copied"),
        F.count_if("skipped").alias("skipped"),
        digest.alias("digest"),
    )
    landed_counts = (
        _list_table_files(spark, landing_root, tables)
        .groupBy("table")
        .agg(row_count().alias("landed"))
    )
    totals = totals.join(landed_counts, "table").withColumn(
        "withdrawn", F.expr("landed - copied - skipped")
    )
    table_stats = {record.pop("table"): record for record in collect_records(totals)}
    counts = {
        name: sum(record[name] for record in table_stats.values())
        for name in ("copied", "skipped")
    }
    files.write_json(
        spark,
        manifest_path,
        {"state": "complete", **counts, "entries": entries_path, "tables": table_stats},
    )
    return LandingResult(landing_root, entries, table_stats)


def _list_table_files(
    spark: SparkSession, base_dir: str, tables: Sequence[str]
) -> DataFrame:
    return union_by_name(
        list_data_files(spark, base_dir, table_path("", name)).withColumn(
            "table", F.lit(name)
        )
        for name in tables
    )


def _read_manifest_entries(
    spark: SparkSession, landing_dir: str, entries_path: object
) -> DataFrame:
    """Read the manifest entries, ignoring corrupt files. Return an empty DataFrame if the path is missing."""
    if not (
        isinstance(entries_path, str)
        and files.exists(spark, files.join(landing_dir, entries_path))
    ):
        return literal_frame(spark, [], _MANIFEST_ENTRY_SCHEMA)
    return spark.read.option("ignoreCorruptFiles", True).json(
        files.join(landing_dir, entries_path), _MANIFEST_ENTRY_SCHEMA
    )
