"""Event-sourced ledger of recommended actions.

An item is created by its first ``add`` event, and later status changes are applied in event-time order. State
depends only on the set of events, so late-arriving and duplicate events cannot corrupt it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import or_zero
from quayline.operators.combine import join_skewed
from quayline.operators.concurrency import run_concurrently
from quayline.operators.ranking import first_per_group, number_rows
from quayline.sources import files
from quayline.sources.stored import StoredTable, collect_partition_names
from quayline.sources.workspace import materialize

STATUSES = ("proposed", "accepted", "rejected", "done")
INITIAL_STATUS = "proposed"
DEFAULT_NUM_BUCKETS = 8

_EVENT_ORDER = ("event_ts", "event_id")


def get_proposals(events: DataFrame) -> DataFrame:
    """Return the earliest ``add`` event for each item."""
    return first_per_group(
        events.where("event_kind = 'add'"), ["item_id"], _EVENT_ORDER
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id`` and add the rejection reason as ``refusal`` (null for valid events)."""
    first_adds = get_proposals(events).select(
        "item_id", F.struct(*_EVENT_ORDER).alias("start")
    )
    joined_df = join_skewed(events, first_adds, ["item_id"], "left")
    sort_key = F.struct(*_EVENT_ORDER)
    first_add_key = F.col("start")
    event_kind = F.col("event_kind")
    rejection_reason = (
        F.when(event_kind == "add", F.when(sort_key != first_add_key, "already_added"))
        .when(event_kind != "set_status", "unknown_event_kind")
        .when(first_add_key.isNull(), "item_never_added")
        .when(sort_key < first_add_key, "before_item_was_added")
        .when(
            F.col("status").isNull() | ~F.col("status").isin(*STATUSES),
            "unknown_status",
        )
    )
    return joined_df.select(
        *events.columns, rejection_reason.alias("refusal")
    ).dropDuplicates(["event_id"])


def get_current_items(validated_events: DataFrame) -> DataFrame:
    """Return each created item's proposal, latest status and change count from the output of ``validate_events``."""
    accepted_events = validated_events.where("refusal IS NULL")
    status_changes = (
        accepted_events.where("event_kind = 'set_status'")
        .groupBy("item_id")
        .agg(
            F.max(F.struct(*_EVENT_ORDER, "status")).alias("last"),
            F.count("*").alias("changes"),
        )
    )
    return (
        accepted_events.where("event_kind = 'add'")
        .join(status_changes, "item_id", "left")
        .select(
            "item_id",
            "title",
            "dollars_at_stake",
            "owner_team",
            F.coalesce("last.status", F.lit(INITIAL_STATUS)).alias("status"),
            F.col("event_ts").alias("created_at"),
            F.coalesce("last.event_ts", "event_ts").alias("updated_at"),
            or_zero("changes").alias("changes"),
        )
    )


def build_status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per item, with each numbered step valid until the next one."""
    is_add = F.col("event_kind") == "add"
    status_events = (
        validate_events(
            events.select("item_id", *_EVENT_ORDER, "event_kind", "status", "note")
        )
        .where("refusal IS NULL")
        .select(
            "item_id",
            "event_id",
            F.when(is_add, INITIAL_STATUS).otherwise(F.col("status")).alias("status"),
            F.col("event_ts").alias("changed_at"),
            F.when(~is_add, F.col("note")).alias("note"),
        )
    )
    steps = number_rows(
        status_events, ["changed_at", "event_id"], by=["item_id"], name="step"
    )
    # Self-join on step instead of using lead(), which would process a very long item history in a single task.
    end_times = steps.selectExpr(
        "item_id", "step - 1 AS step", "changed_at AS valid_until"
    )
    return steps.join(end_times, ["item_id", "step"], "left").select(
        "item_id",
        F.col("step").cast("int"),
        "status",
        "changed_at",
        "note",
        "valid_until",
    )


class Ledger:
    """Persistent ledger of all received events (``journal``), current ``items`` and rejected events (``refused``)."""

    def __init__(
        self, spark: SparkSession, ledger_dir: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        """Open the three tables, hash-partitioned by item into ``buckets``. Existing ledgers keep their bucket count."""
        self.journal, self.items, self.refused = (
            StoredTable(spark, files.join(ledger_dir, name))
            for name in ("journal", "items", "refused")
        )
        layout_path = files.join(ledger_dir, "layout.json")
        if not files.exists(spark, layout_path):
            files.create_json(spark, layout_path, {"buckets": buckets})
        self._spark = spark
        self._buckets = files.read_json(spark, layout_path)["buckets"]

    def merge(self, events: DataFrame) -> None:
        """Merge a batch of events, reading only the batch's buckets and rewriting only those with new events.

        Affected items are recomputed from their full history, because a late-arriving ``add`` can change an item's
        creation time and make previously rejected status changes valid. The journal is committed last, so an
        interrupted batch can safely be replayed.
        """
        if self.journal.exists():
            seen_events = self.journal.read(
                collect_partition_names(events, self._bucket())
            )
            events = events.join(seen_events, "event_id", "left_anti").select(
                *events.columns
            )
        new_events = materialize(events.distinct())
        buckets = collect_partition_names(new_events, self._bucket())
        if self.journal.exists() and not buckets:
            return
        affected_ids = new_events.select("item_id").distinct()
        existing_events = self.journal.read_or_empty(new_events.schema, buckets)
        validated_events = materialize(
            validate_events(
                new_events.unionByName(
                    existing_events.join(affected_ids, "item_id", "left_semi")
                )
            )
        )
        run_concurrently(
            self._spark,
            lambda: self._restate(
                self.items, get_current_items(validated_events), affected_ids, buckets
            ),
            lambda: self._restate(
                self.refused,
                validated_events.where("refusal IS NOT NULL"),
                affected_ids,
                buckets,
            ),
        )
        self.journal.replace_partitions(
            new_events.unionByName(existing_events), self._bucket()
        )

    def _restate(
        self,
        table: StoredTable,
        df: DataFrame,
        affected_ids: DataFrame,
        buckets: set[str],
    ) -> None:
        if table.exists():
            df = df.unionByName(
                table.read(buckets).join(affected_ids, "item_id", "left_anti")
            )
        table.replace_partitions(df, self._bucket(), buckets)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("item_id"), F.lit(self._buckets))
