"""Incremental exact deduplication of a Parquet directory, using keyed streaming state that never expires.

One stream reads each new file once and logs every row's digest and locator (file path and row index). A second
aggregates that log into RocksDB state, which stores each digest's group size, retained row and first-seen locator.
When a digest repeats, its texts are fetched by locator and compared byte for byte, so a hash collision never merges
different texts. All processing runs in the JVM, and duplicates are partially aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import row_count
from quayline.llm.selection import document_key, filter_documents
from quayline.llm.texts import text_or_empty
from quayline.operators.combine import broadcast_if_small, join_skewed
from quayline.session import temporary_settings
from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.stored import StoredTable
from quayline.sources.workspace import resolve_output_dir, materialize
from quayline.streaming.runtime import (
    AppendLog,
    Pace,
    await_all,
    start,
    read_parquet_stream,
)

# Fetch texts with a file path filter for up to this many files. Beyond that, scan the whole source.
_MAX_LISTED_FILES = 1000
# An update is a single batch, so each task unloads its state store on commit to free memory for later work.
_STATE_STORE_UNLOAD_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class ExactDedup:
    """Groups identical texts in the files at ``source``, which must be immutable once written.

    All state is stored under ``state_dir``. When the same directory is reused, ``update`` processes only new files,
    and an interrupted run can be safely retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._folder = resolve_output_dir(spark, "exact_dedup", state_dir)
        self._id_col = id_col
        self._text_col = text_col
        self._digest = digest
        self._schema = spark.read.parquet(source).select(id_col, text_col).schema
        self._changes = StoredTable(spark, files.join(self._folder, "changes"))
        self._collisions = StoredTable(spark, files.join(self._folder, "collisions"))

    def update(self, files_per_batch: int | None = None) -> ExactDedup:
        """Ingest the files added since the last call."""
        trigger = Pace(files_per_batch=files_per_batch)
        log = self._log(trigger)
        await_all(log.start(trigger))
        writer = (
            _aggregate_dedup_state(log.follow(), "digest")
            .writeStream.outputMode("update")
            .foreachBatch(self._commit)
        )
        with temporary_settings(self._spark, _STATE_STORE_UNLOAD_CONF, override=False):
            state_query = start(
                writer, self._spark, files.join(self._folder, "state"), Pace()
            )
        await_all(state_query)
        return self

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``identity``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` flag.

        Texts are compared byte for byte at any length, and null is treated as empty. The row with the largest ID is
        kept, with null IDs sorting lowest. Ties between duplicate rows keep exactly one: the last to arrive. Empty
        input gives an empty result, and other columns are never read.
        """
        log = self._log().read()
        if not self._collisions.exists():
            empty_log = literal_frame(self._spark, [], log.schema)
            return _build_dedup_results(
                empty_log, _aggregate_dedup_state(empty_log, "digest"), "digest"
            )
        # group_size and keeper never decrease, so their maximums give each digest's latest state.
        latest_aggs = [F.max(name).alias(name) for name in ("keeper", "group_size")]
        state = self._changes.read().groupBy("digest").agg(*latest_aggs)
        collisions = self._collisions.read()
        if collisions.isEmpty():
            return _build_dedup_results(log, state, "digest")
        colliding_rows = log.join(collisions, "digest", "left_semi")
        texts = colliding_rows.join(
            self._fetch(colliding_rows.select("locator")).drop("digest"), "locator"
        )
        return _build_dedup_results(
            log, state.join(collisions, "digest", "left_anti"), "digest"
        ).union(
            _build_dedup_results(texts, _aggregate_dedup_state(texts, "text"), "text")
        )

    def _log(self, trigger: Pace = Pace()) -> AppendLog:
        stream = read_parquet_stream(
            self._spark, self._source, self._schema, trigger
        ).select(
            document_key(self._id_col, self._text_col),
            *self._located_digest(),
            F.current_timestamp().alias("arrived"),
        )
        return AppendLog(stream, files.join(self._folder, "log"))

    def _located_digest(self) -> list[Column]:
        locator = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
        return [
            locator.alias("locator"),
            self._digest(text_or_empty(self._text_col)).alias("digest"),
        ]

    def _commit(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's state changes and any hash collisions detected in it."""
        self._changes.replace_partitions(changes, F.lit(batch_id), regroup=False)
        high_water_mark = (
            self._changes.read([str(batch_id - 1)]).agg(F.max("latest")).scalar()
        )
        new_rows = (
            self._log()
            .read()
            .where(high_water_mark.isNull() | (F.col("arrived") > high_water_mark))
        )
        duplicates = self._changes.read([str(batch_id)]).where("group_size > 1")
        locators = (
            new_rows.join(duplicates, "digest", "left_semi")
            .select("locator")
            .union(duplicates.select("first.locator"))
        )
        counts = (
            self._fetch(locators)
            .select("digest", "text")
            .distinct()
            .groupBy("digest")
            .count()
        )
        self._collisions.replace_partitions(
            counts.where("count > 1").select("digest"), F.lit(batch_id), regroup=False
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch texts by locator. Locators are packed into bitmaps so that much larger sets can be broadcast."""
        file_hash = F.xxhash64("locator.file")
        word_index = F.shiftright("locator.row", 6)
        mask = F.expr("shiftleft(1L, int(locator.row & 63))")
        bitmaps = materialize(
            locators.groupBy("locator.file", word_index.alias("word")).agg(
                F.bit_or(mask).alias("bits")
            )
        )
        source = self._spark.read.schema(self._schema).parquet(self._source)
        file_paths = [
            row.file
            for row in bitmaps.select("file").distinct().take(_MAX_LISTED_FILES + 1)
        ]
        if len(file_paths) <= _MAX_LISTED_FILES:
            source = source.where(F.col("_metadata.file_path").isin(file_paths))
        texts = source.select(
            *self._located_digest(), text_or_empty(self._text_col).alias("text")
        )
        in_bitmap = (
            (file_hash == F.col("file"))
            & (word_index == F.col("word"))
            & (mask.bitwiseAND(F.col("bits")) != 0)
        )
        return texts.join(
            broadcast_if_small(bitmaps.withColumn("file", F.xxhash64("file"))),
            in_bitmap,
            "left_semi",
        )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping the row selected by ``ExactDedup.groups`` with all its columns.

    Locators reference files, so the IDs and texts are first staged in the shared directory.
    """
    spark = docs.sparkSession
    staging_dir = resolve_output_dir(spark, "exact_dedup_texts")
    docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    ).write.parquet(staging_dir)
    return filter_documents(
        docs, ExactDedup(spark, staging_dir).update().groups(), id_col, text_col
    )


def _aggregate_dedup_state(log: DataFrame, key_col: str) -> DataFrame:
    return log.groupBy(key_col).agg(
        F.max(F.struct("identity.doc_id", "arrived", "locator")).alias("keeper"),
        F.min(F.struct("arrived", "locator")).alias("first"),
        F.max("arrived").alias("latest"),
        row_count().alias("group_size"),
    )


def _build_dedup_results(log: DataFrame, state: DataFrame, key_col: str) -> DataFrame:
    return join_skewed(
        log, state.select(key_col, "keeper", "group_size"), [key_col]
    ).selectExpr(
        "identity.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "locator = keeper.locator AS kept",
        "lower(hex(digest)) AS digest",
        "identity",
    )
