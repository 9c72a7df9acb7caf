"""Batch model gateway: apply guardrails, route prompts by length, and request one completion per distinct prompt."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import or_zero
from quayline.functions.text import or_empty
from quayline.guard.rules import apply_guardrails
from quayline.operators.combine import join_skewed
from quayline.sources import files
from quayline.sources.stored import StoredTable
from quayline.sources.workspace import materialize

# A model takes a route and a prompt. It runs on executors, so it must be picklable.
Model = Callable[[str, str], str]

BLOCKED, LARGEST_ROUTE = "blocked", "large"
# Exclusive upper bound on prompt length, in characters, for each smaller route.
ROUTE_LIMITS = {"mock": 120, "small": 800}

_CACHE_SCHEMA = (
    "cache_key string, first_request_id bigint, completion string, fell_back boolean"
)
_CALL_ID_SCHEMA = "request_id bigint"
_QUOTED_WORDS = 12


def offline_answer(route: str, prompt: str) -> str:
    """Return a placeholder completion without making a network call."""
    return f"No model was asked on the {route} route. The prompt began: {' '.join(prompt.split()[:_QUOTED_WORDS])}"


@dataclass(frozen=True)
class Provider:
    """A ``model`` with its retry settings and per-route prices in USD per 1,000 input and output tokens."""

    model: Model = offline_answer
    prices: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    attempts: int = 3
    first_pause_seconds: float = 0.2

    def answer(self, route: str, prompt: str) -> tuple[str, bool]:
        """Return ``(completion, fell_back)``, using the offline fallback if every attempt fails or is empty."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                if completion := self.model(route, prompt):
                    return completion, False
            except Exception:
                # Model clients can raise any exception type, and one prompt must not fail the batch.
                continue
        return offline_answer(route, prompt), True

    def cost(self) -> Column:
        """Compute a call's USD cost from ``route``, ``tokens_in`` and ``tokens_out``. A ``cache_hit`` is free."""
        cost_usd = F.when(F.col("cache_hit"), 0.0)
        for route, (input_price, output_price) in self.prices.items():
            route_cost = (
                F.col("tokens_in") * input_price + F.col("tokens_out") * output_price
            ) / 1000
            cost_usd = cost_usd.when(F.col("route") == route, route_cost)
        return cost_usd.otherwise(0.0)


class Gateway:
    """Model gateway that stores a non-expiring completion ``cache`` and a ``calls`` log under ``base_dir``."""

    def __init__(
        self, spark: SparkSession, base_dir: str, provider: Provider = Provider()
    ):
        self.cache, self.calls = (
            StoredTable(spark, files.join(base_dir, name))
            for name in ("cache", "calls")
        )
        self._provider = provider

    def complete(self, requests: DataFrame) -> DataFrame:
        """Complete the ``request_text`` of each distinct ``request_id``, and log allowed requests not yet logged.

        Only the earliest request for a prompt goes to the model; the rest are cache hits. Fallback completions
        for failed model calls are not persisted to the cache, so the next run retries those prompts.
        """
        routed = materialize(_route_requests(requests))
        cached = self.cache.read_or_empty(_CACHE_SCHEMA)
        first_request_id = F.min(F.struct("ts", "request_id"))["request_id"].alias(
            "first_request_id"
        )
        prompts = (
            routed.where("cache_key IS NOT NULL")
            .groupBy("cache_key", "route", "prompt")
            .agg(first_request_id)
        )
        new_completions = materialize(
            self._ask(prompts.join(cached, "cache_key", "left_anti"))
        )
        self.cache.append(new_completions.where("NOT fell_back"))
        responses = join_skewed(
            routed, cached.union(new_completions), ["cache_key"], "left"
        ).withColumns(
            {
                "cache_hit": F.expr("coalesce(first_request_id != request_id, false)"),
                "tokens_in": _estimate_token_count("prompt"),
                "tokens_out": _estimate_token_count("completion"),
            }
        )
        log_cols = (
            "request_id",
            "ts",
            "route",
            "tokens_in",
            "tokens_out",
            "cache_hit",
            "fell_back",
        )
        calls = responses.where("cache_key IS NOT NULL").select(
            *log_cols, self._provider.cost().alias("cost_usd")
        )
        self.calls.append(
            calls.join(
                self.calls.read_or_empty(_CALL_ID_SCHEMA), "request_id", "left_anti"
            )
        )
        return responses.select(
            "request_id",
            "route",
            "cache_key",
            "first_request_id",
            "cache_hit",
            "completion",
            "tokens_in",
            "tokens_out",
        )

    def _ask(self, prompts: DataFrame) -> DataFrame:
        provider = self._provider

        def generate_completions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                responses = [
                    provider.answer(row["route"], row["prompt"])
                    for row in batch.to_pylist()
                ]
                columns = dict(zip(("completion", "fell_back"), zip(*responses)))
                yield pa.record_batch(
                    {name: batch[name] for name in ("cache_key", "first_request_id")}
                    | columns
                )

        return prompts.mapInArrow(generate_completions, _CACHE_SCHEMA)


def _route_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and assign each a ``route`` and, unless blocked, a ``prompt`` and ``cache_key``."""
    prompt = or_empty("request_text")
    allowed = F.col("allowed")
    route = F.when(~allowed, BLOCKED)
    for name, limit in ROUTE_LIMITS.items():
        route = route.when(F.length(prompt) < limit, name)
    screened = apply_guardrails(
        requests.select("request_id", "ts", "request_text").distinct(),
        prompt,
        F.lit("prompt"),
    )
    routed = screened.select(
        "request_id",
        "ts",
        route.otherwise(LARGEST_ROUTE).alias("route"),
        F.when(allowed, prompt).alias("prompt"),
    )
    return routed.withColumn(
        "cache_key", F.sha2(F.concat("route", F.lit("::"), "prompt"), 256)
    )


def _estimate_token_count(text_col: str) -> Column:
    """Estimate tokens as the word count, with a minimum of 1. Null text counts as 0."""
    word_count = F.regexp_count(text_col, F.lit(r"\P{IsWhite_Space}+"))
    return or_zero(F.when(word_count == 0, 1).otherwise(word_count))
