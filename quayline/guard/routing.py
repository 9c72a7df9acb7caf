"""Route a business question to the KPI queries that can answer it."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import ColumnOrName
from quayline.functions.text import contains_any_keyword


class KeywordRule(NamedTuple):
    keywords: Sequence[str]
    labels: Sequence[str]


# Keywords that route to each group of KPI queries, highest priority first.
KPI_RULES = (
    KeywordRule(
        ("otif", "on-time", "on time", "perfect order", "service"),
        ("otif", "late_by_warehouse", "late_by_carrier"),
    ),
    KeywordRule(
        ("freight", "carrier", "delay", "late", "logistics", "expedite"),
        ("logistics", "late_by_carrier"),
    ),
    KeywordRule(
        ("inventory", "stock", "coverage", "working capital"), ("inventory_coverage",)
    ),
    KeywordRule(
        (
            "revenue",
            "profit",
            "executive",
            "kpi",
            "sales",
            "margin",
            "growth",
            "decline",
            "stake",
            "dollar",
            "impact",
        ),
        ("exec_kpis", "category_revenue", "late_revenue"),
    ),
    KeywordRule(("forecast", "demand", "category"), ("category_revenue",)),
    KeywordRule(("churn", "customer", "retention", "ltv"), ("customer_kpis",)),
    KeywordRule(("fill", "in-full", "in full"), ("fill_rate",)),
)
DEFAULT_KPIS = ("exec_kpis", "otif", "logistics")
MAX_KPIS = 4


def match_labels(text: ColumnOrName, rules: Sequence[KeywordRule]) -> Column:
    """Return the distinct labels of all rules with a keyword in the text, in rule order."""
    label_arrays = (
        F.when(
            contains_any_keyword(text, rule.keywords), F.lit(list(rule.labels))
        ).otherwise(F.array())
        for rule in rules
    )
    return F.array_distinct(F.concat(*label_arrays))


def route_questions(questions: DataFrame, text_col: str) -> DataFrame:
    """Add up to four ``kpi_labels``. Unmatched questions get ``DEFAULT_KPIS`` and are flagged as ``defaulted``."""
    defaulted = F.size("_labels") == 0
    labels = F.when(defaulted, F.lit(list(DEFAULT_KPIS))).otherwise(
        F.slice("_labels", 1, MAX_KPIS)
    )
    labelled = questions.withColumn("_labels", match_labels(text_col, KPI_RULES))
    return labelled.select(
        *questions.columns, labels.alias("kpi_labels"), defaulted.alias("defaulted")
    )
