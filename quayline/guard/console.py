"""Read-only SQL console: statement validation and execution."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.text import matches, or_empty, strip
from quayline.guard.rules import apply_guardrails
from quayline.session import temporary_settings
from quayline.sources.literals import literal_frame
from quayline.sources.workspace import materialize

DEFAULT_ROW_LIMIT = 50

# Write keywords that the guardrails do not cover, and the keywords a query may start with.
WRITE_KEYWORD_PATTERN = r"\b(attach|copy|create|replace|pragma)\b"
QUERY_START_PATTERN = r"\A(select|with)\b"
# Spark SQL can invoke Java or a script from a SELECT, including through a dynamically built identifier.
CODE_EXECUTION_PATTERN = r"\b(reflect|try_reflect|java_method|identifier)\b|\b(transform|map|reduce)\b(?s:.*)\busing\b(?!\s*\()"


def validate_statements(requests: DataFrame) -> DataFrame:
    """Validate each ``request_text`` and ``user_role``, adding a ``verdict`` and, if accepted, the ``statement``.

    Keywords also match inside comments and literals: rejecting a harmless query is safer than allowing a write.
    """
    statement = F.rtrim(strip(or_empty("request_text")), F.lit(";"))
    verdict = (
        F.when(F.col("user_role") == "viewer", "role_refused")
        .when(~F.col("allowed"), "guard_blocked")
        .when(matches(statement, WRITE_KEYWORD_PATTERN), "not_read_only")
        .when(~matches(statement, QUERY_START_PATTERN), "bad_start")
        .otherwise("accepted")
    )
    validated = apply_guardrails(requests, F.col("request_text"), F.lit("sql")).select(
        *requests.columns, verdict.alias("verdict")
    )
    return validated.withColumn(
        "statement", F.when(F.col("verdict") == "accepted", statement)
    )


@dataclass(frozen=True)
class QueryResult:
    """Result of a console query: ``rows`` on success, or an ``error`` if it was rejected or failed."""

    verdict: str
    rows: DataFrame | None = None
    error: str | None = None


class SqlConsole:
    """Runs analysts' queries over the given tables.

    Validation guards against mistakes and casual misuse. Access control must be enforced by storage-level
    permissions.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self._spark = spark
        for name, df in tables.items():
            df.createOrReplaceTempView(name)

    def submit(
        self, query: str, user_role: str = "analyst", limit: int = DEFAULT_ROW_LIMIT
    ) -> QueryResult:
        """Validate a query and, if accepted, materialize its first ``limit`` rows. Never raises for invalid SQL."""
        verdict, statement = self._judge(query, user_role)
        if verdict != "accepted":
            return QueryResult(verdict, error=f"the statement was refused: {verdict}")
        try:
            # Prevent the statement from reading arbitrary files by using a path as a table name.
            with temporary_settings(self._spark, {"spark.sql.runSQLOnFiles": "false"}):
                df = self._spark.sql(statement)
            return QueryResult(verdict, rows=materialize(df.limit(limit)))
        except (PySparkException, Py4JJavaError) as exc:
            return QueryResult("failed", error=str(exc).strip())

    def _judge(self, query: str, user_role: str) -> tuple[str, str | None]:
        request = {"request_text": query, "user_role": user_role}
        validated = validate_statements(
            literal_frame(
                self._spark, [request], "request_text string, user_role string"
            )
        )
        verdict = F.when(
            matches("statement", CODE_EXECUTION_PATTERN), "runs_code"
        ).otherwise(F.col("verdict"))
        return tuple(validated.select(verdict, "statement").first())
