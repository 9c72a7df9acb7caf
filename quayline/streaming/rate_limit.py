"""An event-time sliding-window rate limiter in which rejected requests consume no quota.

Each decision depends on earlier ones, so a naive implementation processes all of a client's requests in one task.
That dependency only matters while a client is near its limit. Time is bucketed into slots one window long; if a slot
and its predecessor together stay within the limit, all of the slot's requests are admitted. Only the remaining bursts
are replayed sequentially, each independently. The replay takes request counts per timestamp and returns admitted
counts; the individual requests are then selected in parallel. Very long bursts are processed in slices, with one
window's admissions carried over as state.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.functions.core import row_count
from quayline.functions.dates import epoch_micros
from quayline.operators.combine import broadcast_if_small, join_skewed, union_by_name
from quayline.operators.ranking import number_rows, top_n_per_group
from quayline.sources import files
from quayline.sources.stored import StoredTable, collect_partition_names
from quayline.sources.workspace import resolve_output_dir, materialize
from quayline.streaming.runtime import Pace, start

ANONYMOUS = "anon"

_REQUEST_COLUMNS = ("request_id", "client", "ts")
_BURST_KEY = ("client", "burst")
_INSTANT_KEY = ("client", "micros")
_DECISION_SCHEMA = "request_id bigint, client string, ts timestamp_ntz, in_window int, admitted boolean"


@dataclass(frozen=True)
class RateLimit:
    """A limit of ``calls`` per client within ``seconds``. ``slice_rows`` caps a burst's timestamps per replay task."""

    calls: int = 60
    seconds: int = 60
    slice_rows: int = 2_000_000

    @property
    def micros(self) -> int:
        return self.seconds * 1_000_000


def decide(requests: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Apply the rate limit to deduplicated rows of ``request_id``, ``client`` and ``ts``.

    ``in_window`` counts the client's earlier admitted requests in the window preceding each request.
    """
    bucketed = materialize(
        requests.withColumn("micros", epoch_micros("ts")).withColumn(
            "slot", F.expr(f"micros DIV {limit.micros}")
        )
    )
    bursts = materialize(_burst_slots(bucketed, limit))
    joined = join_skewed(bucketed, bursts.drop("requests"), ["client", "slot"], "left")
    burst_requests = joined.where("burst IS NOT NULL")
    counts = burst_requests.groupBy(*_BURST_KEY, "micros").agg(
        row_count().alias("requests")
    )
    (max_burst_size,) = (
        bursts.groupBy(*_BURST_KEY)
        .agg(F.sum("requests").alias("size"))
        .agg(F.max("size"))
        .first()
    )
    quotas = (
        _replay(counts, limit)
        if (max_burst_size or 0) <= limit.slice_rows
        else _replay_in_slices(counts, limit)
    )
    ranked = top_n_per_group(
        bucketed.join(quotas, list(_INSTANT_KEY)),
        _INSTANT_KEY,
        ["request_id"],
        limit.calls,
    )
    within_quota = materialize(
        ranked.where("rank <= requests").select(*bucketed.columns)
    )

    # These windows contain only admitted requests, so the rate limit itself bounds the rows per client.
    trailing_window = (
        Window.partitionBy("client")
        .orderBy("micros")
        .rangeBetween(1 - limit.micros, -1)
    )
    tiebreak_window = Window.partitionBy(*_INSTANT_KEY).orderBy("request_id")
    prior_count = (
        row_count().over(trailing_window) + F.row_number().over(tiebreak_window) - 1
    )
    admitted = union_by_name([joined.where("burst IS NULL"), within_quota]).withColumn(
        "in_window", prior_count.cast("int")
    )
    rejected = burst_requests.join(within_quota, "request_id", "left_anti").withColumn(
        "in_window", F.lit(limit.calls)
    )
    decisions = union_by_name([admitted, rejected]).select(
        *_REQUEST_COLUMNS, "in_window"
    )
    return decisions.withColumn("admitted", F.col("in_window") < limit.calls)


class RateLimiter:
    """Maintains rate limit decisions for a stream of requests in a table partitioned by day.

    The table is also the limiter's state. A late request can change its client's subsequent decisions, so each client
    in a batch is recomputed from its earliest new request, seeded with its admissions in the preceding window.
    Only partitions with new or changed decisions are rewritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit: RateLimit = RateLimit()
    ):
        self._spark = spark
        self._folder = folder
        self._limit = limit
        self.table = StoredTable(spark, files.join(folder, "table"))

    def start(self, requests: DataFrame, pace: Pace = Pace()) -> StreamingQuery:
        client_requests = requests.select(
            "request_id", F.coalesce("actor", F.lit(ANONYMOUS)).alias("client"), "ts"
        )
        writer = client_requests.writeStream.foreachBatch(
            lambda batch_df, _batch_id: self.merge(batch_df)
        )
        return start(writer, self._spark, files.join(self._folder, "progress"), pace)

    def read(self) -> DataFrame:
        return self.table.read_or_empty(_DECISION_SCHEMA)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert decisions for a batch of possibly out-of-order requests, ignoring those already processed."""
        day = F.col("ts").cast("date")
        if not self.table.exists():
            self.table.replace_partitions(decide(batch_df.distinct(), self._limit), day)
            return
        batch_df = materialize(batch_df.distinct())
        new_requests = materialize(
            batch_df.join(
                self.table.read(collect_partition_names(batch_df, day)),
                "request_id",
                "left_anti",
            )
        )
        (min_ts,) = new_requests.agg(F.min("ts")).first()
        if min_ts is not None:
            updates = materialize(self._revisions(new_requests, min_ts))
            changed_days = collect_partition_names(updates, day)
            unchanged = self.table.read(changed_days).join(
                updates, "request_id", "left_anti"
            )
            self.table.replace_partitions(
                union_by_name([unchanged, updates]), day, changed_days
            )

    def _revisions(self, new_requests: DataFrame, min_ts: datetime) -> DataFrame:
        """Return decisions for the new requests, plus updates to any stored decisions they change."""
        window = timedelta(seconds=self._limit.seconds)
        days = [
            name
            for name in self.table.partitions()
            if name >= (min_ts - window).date().isoformat()
        ]
        affected_clients = broadcast_if_small(
            new_requests.groupBy("client").agg(F.min("ts").alias("since"))
        )
        needs_recompute = F.col("ts") >= F.col("since")
        in_lookback = F.col("ts") > F.col("since") - F.lit(window)
        stored = (
            self.table.read(days)
            .join(affected_clients, "client")
            .where(needs_recompute | (F.col("admitted") & in_lookback))
        )
        decisions = decide(
            union_by_name([stored.select(*_REQUEST_COLUMNS), new_requests]), self._limit
        )
        recomputed = decisions.join(affected_clients, "client").where(needs_recompute)
        return recomputed.join(stored, ["request_id", "in_window"], "left_anti").select(
            *decisions.columns
        )


def _burst_slots(bucketed: DataFrame, limit: RateLimit) -> DataFrame:
    """Return the slots to replay. A ``burst`` is a run of slots that may exceed the limit, plus the preceding slot."""
    slots = bucketed.groupBy("client", "slot").agg(row_count().alias("requests"))
    slot_window = Window.partitionBy("client").orderBy("slot")
    may_exceed = F.sum("requests").over(slot_window.rangeBetween(-1, 0)) > limit.calls
    next_may_exceed = (
        F.sum("requests").over(slot_window.rangeBetween(0, 1)) > limit.calls
    )
    is_consecutive = F.lag("slot").over(slot_window).eqNullSafe(F.col("slot") - 1)
    return (
        slots.withColumns(
            {
                "is_replayed": may_exceed | next_may_exceed,
                "continues": may_exceed & is_consecutive,
            }
        )
        .withColumn(
            "burst", F.max(F.when(~F.col("continues"), F.col("slot"))).over(slot_window)
        )
        .where("is_replayed")
        .select("client", "slot", "burst", "requests")
    )


def _replay_in_slices(counts: DataFrame, limit: RateLimit) -> DataFrame:
    """Run ``_replay`` once per slice of the longest burst. Sorting and slicing are done in parallel."""
    spark = counts.sparkSession
    slices, quotas = (
        StoredTable(spark, resolve_output_dir(spark, name))
        for name in ("burst_slices", "burst_quotas")
    )
    slices.replace_partitions(
        number_rows(counts, ["micros"], _BURST_KEY),
        F.expr(f"(rank - 1) DIV {limit.slice_rows}"),
    )
    carryover = counts.limit(0)
    for name in sorted(slices.partitions(), key=int):
        replayed = _replay(
            union_by_name([carryover, slices.read([name]).drop("rank")]), limit
        )
        quotas.append(replayed)
        # These rows are all readmitted at the start of the next slice, which restores the window state.
        carryover = top_n_per_group(
            replayed, _BURST_KEY, [F.desc("micros")], limit.calls
        ).drop("rank")
    return quotas.read().distinct()


def _replay(counts: DataFrame, limit: RateLimit) -> DataFrame:
    """Replay each burst and return the timestamps that have admissions, with the admitted count in ``requests``."""

    def replay_burst(burst: pa.Table) -> pa.Table:
        sorted_burst = burst.sort_by("micros")
        indices = _admitted_indices(
            sorted_burst["micros"].to_numpy(),
            sorted_burst["requests"].to_numpy(),
            limit,
        )
        unique_indices, admitted_counts = np.unique(indices, return_counts=True)
        return (
            sorted_burst.take(unique_indices)
            .drop_columns("requests")
            .append_column("requests", pa.array(admitted_counts))
        )

    return materialize(
        counts.groupBy(*_BURST_KEY).applyInArrow(
            replay_burst, counts.schema.toNullable()
        )
    )


def _admitted_indices(
    timestamps: np.ndarray, counts: np.ndarray, limit: RateLimit
) -> list[int]:
    """Return each admission's index in the sorted timestamps, skipping to the next expiry when the window is full."""
    indices = []
    position = 0
    remaining = counts.copy()
    while position < len(timestamps):
        indices.append(position)
        remaining[position] -= 1
        if not remaining[position]:
            position += 1
        if len(indices) >= limit.calls:
            position = max(
                position,
                timestamps.searchsorted(
                    timestamps[indices[-limit.calls]] + limit.micros
                ),
            )
    return indices
