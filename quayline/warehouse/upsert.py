"""Upserts into a keyed table, handling late, duplicate and corrected records in any order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayline.operators.combine import union_by_name
from quayline.operators.deduplication import latest_per_key, find_duplicate_keys
from quayline.sources.stored import StoredTable
from quayline.sources.workspace import CountedFrame, materialize_counted

_SEGMENT = "_segment"


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the row with the latest ``version`` timestamp for each integer ``key``.

    Rows are partitioned into segments by batch and version quarter. Inserts only add segments. Updating an
    existing key rewrites only the segment that contains it, which is usually a recent one.
    """

    storage: StoredTable
    key: str
    version: str

    def read(self) -> DataFrame:
        return self.storage.read().drop(_SEGMENT)

    def merge(self, batch: DataFrame) -> None:
        """Insert new keys and fully replace outdated rows. Skip the write if the batch has no inserts or updates."""
        table_version = self.storage.version()
        incoming_df = batch.withColumn(_SEGMENT, self._segment(table_version + 1))
        if not table_version:
            self._store(incoming_df, find_duplicate_keys(batch, self.key), replaced=[])
            return

        metrics = Observation()
        comparison_df = self._compare_versions(batch).observe(
            metrics,
            F.count_if("is_newer").alias("newer"),
            F.collect_set(F.when(F.col("is_repeated"), F.col(_SEGMENT))).alias(
                "segments"
            ),
        )
        duplicate_keys = materialize_counted(
            comparison_df.where("is_repeated").select(self.key)
        )
        if metrics.get["newer"]:
            segments = [str(segment) for segment in metrics.get["segments"]]
            self._store(
                union_by_name([incoming_df, self.storage.read(segments)]),
                duplicate_keys,
                replaced=segments,
            )

    def _segment(self, batch_number: int) -> Column:
        """Return the segment ID, e.g. 320174 for rows in batch 3 with a version in Q4 2017."""
        return (
            F.lit(batch_number * 100_000).cast("bigint")
            + F.year(self.version) * 10
            + F.quarter(self.version)
        )

    def _compare_versions(self, batch: DataFrame) -> DataFrame:
        """Compare the batch with the table, returning ``is_newer``, ``is_repeated`` and the current segment per key.

        Only keys and versions are read, and Parquet statistics are used to skip files outside the batch's key range.
        """
        min_key, max_key = batch.agg(F.min(self.key), F.max(self.key)).first()
        existing_df = self.storage.read().where(
            F.col(self.key).between(min_key, max_key)
        )
        version = F.col(self.version)
        combined_df = union_by_name(
            [
                batch.select(self.key, version.alias("offered")),
                existing_df.select(self.key, version.alias("held"), _SEGMENT),
            ]
        )
        return combined_df.groupBy(self.key).agg(
            F.expr("max(held) IS NULL OR max(offered) > max(held) AS is_newer"),
            F.expr("count(*) > 1 AS is_repeated"),
            F.max(_SEGMENT).alias(_SEGMENT),
        )

    def _store(
        self, df: DataFrame, duplicate_keys: CountedFrame, replaced: list[str]
    ) -> None:
        latest_df = latest_per_key(df, self.key, self.version, duplicate_keys)
        self.storage.replace_partitions(
            latest_df, F.col(_SEGMENT), replaced, regroup=False
        )


def order_line_table(spark: SparkSession, table_dir: str) -> UpsertTable:
    """Return the upsert table that keeps the most recently landed record for each ``order_line_key``."""
    return UpsertTable(
        StoredTable(spark, table_dir), key="order_line_key", version="landed_at"
    )
