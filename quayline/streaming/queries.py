"""Query entry points for the streaming jobs. Each processes the available files and returns its stored result.

Rerun with the same ``out_dir``, a job resumes from its checkpoint and reads only new files. The ``pace`` trigger
configuration can keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.sources.workspace import resolve_output_dir
from quayline.streaming import orders, request_log
from quayline.streaming.rate_limit import RateLimiter
from quayline.streaming.runtime import (
    AppendLog,
    Pace,
    RunningTotals,
    await_all,
    read_table_stream,
)


def weekly_replay_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Weekly ticks of revenue and service with poor weeks flagged; ``summary.json`` has the anomaly rate."""
    job = orders.WeeklyTicks(spark, resolve_output_dir(spark, "weekly_ticks", out_dir))
    await_all(job.start(read_table_stream(spark, data_dir, "fact_orders", pace), pace))
    return job.read()


def late_arrival_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    allowed_lateness_days: int = orders.ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Return on-time and overdue totals per order week, and write the late-arriving lines to the ``overdue`` table."""
    job = orders.LateArrivals(
        spark, resolve_output_dir(spark, "late_arrivals", out_dir)
    )
    flagged_lines = orders.mark_overdue(
        read_table_stream(spark, data_dir, "fact_orders", pace), allowed_lateness_days
    )
    await_all(job.start(flagged_lines, pace))
    return job.read()


def rate_limit_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Return whether each request is admitted under a per-client rate limit of 60 calls per minute."""
    limiter = RateLimiter(spark, resolve_output_dir(spark, "rate_limit", out_dir))
    await_all(
        limiter.start(read_table_stream(spark, data_dir, "request_log", pace), pace)
    )
    return limiter.read().drop("ts")


def route_stats_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Return running call, latency, token, cache and cost metrics per model route."""
    totals = request_log.route_totals(
        read_table_stream(spark, data_dir, "request_log", pace)
    )
    sink = RunningTotals(totals, resolve_output_dir(spark, "route_stats", out_dir))
    await_all(sink.start(pace))
    return request_log.with_overall_hit_rate(sink.read())


def guardrail_report_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Return running guardrail match counts per day, surface and rule."""
    totals = request_log.guard_totals(
        read_table_stream(spark, data_dir, "request_log", pace)
    )
    sink = RunningTotals(totals, resolve_output_dir(spark, "guardrail_report", out_dir))
    await_all(sink.start(pace))
    return sink.read()


def audit_log_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Return the append-only audit log of investigations and SQL calls, with its JSON details parsed."""
    entries = request_log.audit_entries(
        read_table_stream(spark, data_dir, "request_log", pace)
    )
    sink = AppendLog(entries, resolve_output_dir(spark, "audit_log", out_dir))
    await_all(sink.start(pace))
    return request_log.decode_details(sink.read())
