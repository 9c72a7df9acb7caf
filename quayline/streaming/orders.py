"""Weekly metrics over a stream of order lines. The functions also work on batch DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.functions.core import (
    is_set,
    or_zero,
    percent,
    percent_of,
    row_count,
    total,
)
from quayline.functions.dates import week_start
from quayline.functions.sales import late_revenue, revenue
from quayline.operators.distinct import (
    ID_WORD,
    count_bitmap_ids,
    id_bitmap_agg,
    with_id_bits,
)
from quayline.sources import files
from quayline.sources.reports import write_summary
from quayline.sources.stored import StoredTable, collect_partition_names
from quayline.sources.workspace import materialize
from quayline.streaming.runtime import Pace, start

# A week is anomalous below this OTIF percentage, or above this late share of its revenue.
POOR_OTIF_PCT = 32
HIGH_LATE_SHARE = 0.7
ALLOWED_LATENESS_DAYS = 7

_TICK_SCHEMA = "week_start date, revenue double, late_revenue double, otif_pct double, orders bigint, kind string"
_ARRIVALS_SCHEMA = "week_start date, overdue boolean, lines bigint, revenue double"


def weekly_partial_aggregates(lines: DataFrame) -> DataFrame:
    """Compute partial aggregates for ``weekly_ticks``: running sums and an order ID bitmap per week and 64-ID bucket.

    Streaming aggregations do not support exact distinct counts, so IDs are tracked in bitmaps, which also keeps the
    state small. There is no watermark, so late data is never dropped.
    """
    return (
        with_id_bits(_with_week_start(lines), "order_id")
        .groupBy("week_start", ID_WORD)
        .agg(
            id_bitmap_agg().alias("orders"),
            revenue().alias("revenue"),
            late_revenue().alias("late_revenue"),
            row_count().alias("lines"),
            F.count_if(is_set("is_otif")).alias("otif_lines"),
        )
    )


def weekly_ticks(partial_aggs: DataFrame) -> DataFrame:
    """Return one row (tick) per order week with its revenue, OTIF percentage, exact order count and anomaly label."""
    weekly_metrics = partial_aggs.groupBy("week_start").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("late_revenue").alias("late_revenue"),
        percent_of(F.sum("otif_lines"), F.sum("lines")).alias("otif_pct"),
        count_bitmap_ids("orders").alias("orders"),
    )
    late_share = F.col("late_revenue") / F.greatest("revenue", F.lit(1.0))
    is_anomaly = (F.col("otif_pct") < POOR_OTIF_PCT) | (late_share > HIGH_LATE_SHARE)
    return weekly_metrics.withColumn(
        "kind", F.when(is_anomaly, "anomaly").otherwise("order_week")
    )


def tick_summary(weekly_metrics: DataFrame) -> DataFrame:
    """Return a single row with the week count, anomaly count and anomaly rate."""
    is_anomaly = F.col("kind") == "anomaly"
    return weekly_metrics.agg(
        row_count().alias("ticks"),
        F.count_if(is_anomaly).alias("anomalies"),
        or_zero(percent(is_anomaly)).alias("anomaly_rate_pct"),
    )


class WeeklyTicks:
    """Incrementally maintains weekly metrics for a stream of order lines, at a cost that does not grow with history.

    The stream emits only the partial aggregates that a micro-batch changed. They are upserted into a table partitioned
    by week, and only the affected weeks are recomputed. Reprocessing a batch after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._changes, self.tallies, self._ticks = (
            StoredTable(spark, files.join(folder, name))
            for name in ("changes", "tallies", "table")
        )

    def start(self, lines: DataFrame, trigger: Pace = Pace()) -> StreamingQuery:
        writer = (
            weekly_partial_aggregates(lines)
            .writeStream.outputMode("update")
            .foreachBatch(self._merge)
        )
        return start(writer, self._spark, files.join(self._folder, "progress"), trigger)

    def read(self) -> DataFrame:
        return self._ticks.read_or_empty(_TICK_SCHEMA)

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        self._changes.replace(batch_df)
        changes = self._changes.read()
        week = F.col("week_start")
        changed_weeks = collect_partition_names(changes, week)
        # The line count increases with every update, so the version with the highest count is the latest.
        versions = self.tallies.read_or_empty(
            changes.schema, changed_weeks
        ).unionByName(changes)
        latest = F.max_by(F.struct(*changes.columns), "lines").alias("newest")
        merged = versions.groupBy(week, ID_WORD).agg(latest).select("newest.*")
        self.tallies.replace_partitions(merged, week)
        self._ticks.replace(
            self.read()
            .where(~week.cast("string").isin(changed_weeks))
            .union(weekly_ticks(merged))
        )
        write_summary(
            tick_summary(self.read()), files.join(self._folder, "summary.json")
        )


def mark_overdue(
    lines: DataFrame, allowed_lateness_days: int = ALLOWED_LATENESS_DAYS
) -> DataFrame:
    """Add ``week_start`` and flag lines as ``overdue`` if they arrived after the week's end plus the allowed lateness.

    A watermark would drop late lines, and which ones would depend on how files were batched. Using the
    ingestion time keeps them and gives a deterministic result on replay.
    """
    cutoff_date = F.date_add("week_start", 7 + allowed_lateness_days)
    return _with_week_start(lines).withColumn(
        "overdue", F.col("landed_at").cast("date") >= cutoff_date
    )


class LateArrivals:
    """Stores weekly on-time and overdue totals, along with the ``overdue`` lines, in a single pass over a stream.

    Each micro-batch overwrites its own partition of both tables, so reprocessing it after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._weeks, self.overdue = (
            StoredTable(spark, files.join(folder, name))
            for name in ("weeks", "overdue")
        )

    def start(self, flagged_lines: DataFrame, trigger: Pace = Pace()) -> StreamingQuery:
        """Start the streaming query on the output of ``mark_overdue``."""
        writer = flagged_lines.writeStream.foreachBatch(self._store)
        return start(writer, self._spark, files.join(self._folder, "progress"), trigger)

    def read(self) -> DataFrame:
        filters = {"timely": ~F.col("overdue"), "overdue": F.col("overdue")}
        totals = (
            total(name, filters[status]).alias(f"{status}_{name}")
            for name in ("lines", "revenue")
            for status in filters
        )
        return (
            self._weeks.read_or_empty(_ARRIVALS_SCHEMA)
            .groupBy("week_start")
            .agg(*totals)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A single aggregation reduces on-time lines to one row per week and preserves overdue lines as structs.
        line = F.when(
            F.col("overdue"), F.struct(*batch_df.drop("overdue").columns)
        ).alias("line")
        grouped = batch_df.groupBy("week_start", "overdue", line)
        totals = materialize(
            grouped.agg(row_count().alias("lines"), revenue().alias("revenue"))
        )
        overdue_lines = (
            totals.where("overdue")
            .selectExpr("line", "explode(sequence(1, lines))")
            .select("line.*")
        )
        weekly_totals = (
            totals.groupBy("week_start", "overdue")
            .sum("lines", "revenue")
            .toDF(*totals.drop("line").columns)
        )
        for table, df in ((self.overdue, overdue_lines), (self._weeks, weekly_totals)):
            table.replace_partitions(df, F.lit(batch_id), regroup=False)


def _with_week_start(lines: DataFrame) -> DataFrame:
    return lines.where("order_ts IS NOT NULL").withColumn(
        "week_start", week_start("order_ts")
    )
