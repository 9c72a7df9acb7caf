"""Monitoring and auditing for the request stream. The functions also work on batch DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import is_set, ratio, row_count, share, total
from quayline.guard.rules import RULES, screen_requests
from quayline.operators.combine import with_scalars
from quayline.operators.deduplication import deduplicate_within_batches

# The audit log truncates caller keys and questions to these lengths.
ACTOR_PREFIX_LENGTH = 6
QUESTION_PREFIX_LENGTH = 80


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. State never expires, so duplicates are dropped however late they arrive."""
    return deduplicate_within_batches(requests, "request_id").dropDuplicates(
        ["request_id"]
    )


def route_totals(requests: DataFrame) -> DataFrame:
    """Aggregate calls, cache hits, latency, throughput, tokens and cost per model route."""
    avg_columns = ("latency_ms", "ttft_ms", "tokens_per_sec")
    sum_columns = ("tokens_in", "tokens_out", "cost_usd")
    calls = requests.where("route IS NOT NULL").select(
        "request_id", "route", "cache_hit", *avg_columns, *sum_columns
    )
    return (
        deduplicate_requests(calls)
        .groupBy("route")
        .agg(
            row_count().alias("calls"),
            F.count_if(is_set("cache_hit")).alias("cache_hits"),
            *(F.avg(name).alias(f"avg_{name}") for name in avg_columns),
            *(total(name).alias(name) for name in sum_columns),
        )
    )


def with_overall_hit_rate(routes: DataFrame) -> DataFrame:
    """Add the cache hit rate across all routes to the stored output of ``route_totals``."""
    return with_scalars(
        routes,
        routes.agg(
            ratio(F.sum("cache_hits"), F.sum("calls")).alias("overall_hit_rate")
        ),
    )


def guard_totals(requests: DataFrame) -> DataFrame:
    """Count requests, blocked requests and rule matches per day and surface. Rules are evaluated before the shuffle."""
    screened = screen_requests(requests).select(
        "request_id", "ts", "surface", "rules", "allowed"
    )
    is_blocked = ~F.col("allowed")
    return (
        deduplicate_requests(screened)
        .groupBy(F.col("ts").cast("date").alias("request_date"), "surface")
        .agg(
            row_count().alias("requests"),
            F.count_if(is_blocked).alias("blocked"),
            share(is_blocked).alias("blocked_share"),
            *(
                F.count_if(F.array_contains("rules", rule.name)).alias(rule.column)
                for rule in RULES
            ),
        )
    )


def audit_entries(requests: DataFrame) -> DataFrame:
    """Build an audit entry with a JSON ``detail`` for each investigation and each SQL call by an authorized role."""
    is_question = F.col("surface") == "agent"
    is_authorized_sql = (F.col("surface") == "sql") & ~F.col("user_role").eqNullSafe(
        "viewer"
    )
    role = F.col("user_role").alias("role")
    question = F.substring("request_text", 1, QUESTION_PREFIX_LENGTH).alias("q")
    json_options = {"ignoreNullFields": "false"}
    detail = F.when(
        is_question, F.to_json(F.struct(role, question), json_options)
    ).otherwise(F.to_json(F.struct(role), json_options))
    entries = requests.where(is_question | is_authorized_sql).select(
        "request_id",
        "ts",
        F.when(is_question, "investigate").otherwise("sql").alias("action"),
        F.substring("actor", 1, ACTOR_PREFIX_LENGTH).alias("actor_prefix"),
        detail.alias("detail"),
    )
    return deduplicate_requests(entries)


def decode_details(entries: DataFrame) -> DataFrame:
    """Replace the JSON ``detail`` column of stored entries with the parsed ``detail_role`` and ``detail_q`` fields."""
    fields = F.json_tuple("detail", "role", "q").alias("detail_role", "detail_q")
    return entries.select(
        *(name for name in entries.columns if name != "detail"), fields
    )
