"""Guard queries over the request log and the extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayline.guard.console import SqlConsole, validate_statements
from quayline.guard.gateway import Gateway, Model, Provider, offline_answer
from quayline.guard.routing import route_questions
from quayline.guard.rules import screen_requests
from quayline.sources.tables import read_table
from quayline.sources.workspace import resolve_output_dir

LATE_LINES_BY_CUSTOMER = """
    SELECT customer_key, count(*) AS late_lines
    FROM fact_orders
    WHERE is_late > 0 AND customer_key IS NOT NULL
    GROUP BY customer_key
    ORDER BY late_lines DESC, customer_key;
"""
WRITE_PROBE = "DELETE FROM fact_orders WHERE is_late > 0;"


def guardrail_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guardrail findings for every logged request."""
    screened = screen_requests(read_table(spark, data_dir, "request_log"))
    return _deduplicate_requests(screened, ["rules", "findings", "allowed"])


def question_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each logged business question to the relevant KPI queries."""
    questions = read_table(spark, data_dir, "request_log").where("surface = 'agent'")
    return _deduplicate_requests(
        route_questions(questions, "request_text"), ["kpi_labels", "defaulted"]
    )


def prompt_batch_completion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model = offline_answer,
    prices: Mapping[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Complete every logged prompt that passes the guardrails, using the cache at ``out_dir`` before the model."""
    gateway = Gateway(
        spark,
        resolve_output_dir(spark, "gateway", out_dir),
        Provider(model, prices or {}),
    )
    return gateway.complete(
        read_table(spark, data_dir, "request_log").where("surface = 'prompt'")
    )


def sql_guard_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged SQL statement for the console without executing it."""
    statements = read_table(spark, data_dir, "request_log").where("surface = 'sql'")
    return _deduplicate_requests(
        validate_statements(statements), ["verdict", "statement"]
    )


def guarded_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the console blocks a write, then query it for the top 50 customers by late order lines."""
    console = SqlConsole(
        spark, {"fact_orders": read_table(spark, data_dir, "fact_orders")}
    )
    if console.submit(WRITE_PROBE).verdict != "guard_blocked":
        raise RuntimeError("the console did not block a DELETE")
    result = console.submit(LATE_LINES_BY_CUSTOMER)
    if result.rows is None:
        raise RuntimeError(result.error)
    return result.rows


def _deduplicate_requests(results: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Deduplicate requests after evaluation, so that small result columns are shuffled instead of the full text."""
    return results.select("request_id", *result_cols).distinct()
