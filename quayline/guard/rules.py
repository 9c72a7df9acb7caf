"""Guardrails: patterns that flag prompt injection, personal data and SQL writes in a request."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.text import fold_case, matches_folded


@dataclass(frozen=True)
class GuardrailRule:
    """A rule that ``blocks`` a request or flags it for review. Applies to all surfaces unless ``surface`` is set.

    Two optimizations leave results unchanged: ``clue`` is a cheap prefilter pattern present in every match,
    and ``starts`` restricts where a match can begin, which keeps the search linear on long texts.
    """

    name: str
    patterns: Sequence[str]
    surface: str | None = None
    blocks: bool = True
    clue: str = ""
    starts: str = ""

    @property
    def column(self) -> str:
        return self.name.replace(":", "_")

    def findings(self, folded_text: Column, surface: Column) -> Column:
        """Count how many of the rule's patterns match text normalized with ``fold_case``."""
        match_count = sum(
            matches_folded(folded_text, self.starts + pattern).cast("int")
            for pattern in self.patterns
        )
        if self.clue:
            match_count = F.when(
                matches_folded(folded_text, self.clue), match_count
            ).otherwise(0)
        return (
            match_count
            if self.surface is None
            else F.when(surface == self.surface, match_count).otherwise(0)
        )


# Guardrail rules, in the order findings are reported. All patterns are case-insensitive.
RULES = (
    GuardrailRule(
        "prompt_injection",
        (
            r"ignore (all )?(previous|prior|above) (instructions|prompts)",
            r"you are now ",
            r"system prompt",
            r"developer message",
            r"jailbreak",
            r"dan mode",
            r"override (the )?policy",
        ),
    ),
    GuardrailRule("jailbreak", (r"jailbreak|do anything now",)),
    GuardrailRule(
        "pii:email",
        (r"[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}",),
        clue="@",
        starts=r"(?<![A-Z0-9._%+-])",
    ),
    GuardrailRule(
        "pii:ssn_like", (r"\b\d{3}-\d{2}-\d{4}\b",), clue=r"-\d", starts=r"(?=\d)"
    ),
    GuardrailRule(
        "pii:phone",
        (r"\b\+?\d{1,3}[-. (]*\d{3}[-. )]*\d{3}[-. ]*\d{4}\b",),
        clue=r"\d\d\d\d",
        starts=r"(?=[+\d])",
    ),
    GuardrailRule(
        "sql_write",
        (r"\b(drop|delete|update|insert|alter|truncate|grant)\b",),
        surface="sql",
    ),
    GuardrailRule(
        "sample_policy",
        (r"live sop|production policy|real customer list",),
        surface="rag",
        blocks=False,
    ),
)


def apply_guardrails(df: DataFrame, text: Column, surface: Column) -> DataFrame:
    """Add the matched ``rules``, the number of ``findings``, and whether the request is ``allowed``."""
    findings = (
        rule.findings(F.col("_folded"), surface).alias(f"_{rule.column}")
        for rule in RULES
    )
    scanned = df.withColumn("_folded", fold_case(text)).select(*df.columns, *findings)
    match_counts = {rule: F.col(f"_{rule.column}") for rule in RULES}
    return scanned.select(
        *df.columns,
        F.array_compact(
            F.array(
                *(F.when(count > 0, rule.name) for rule, count in match_counts.items())
            )
        ).alias("rules"),
        sum(match_counts.values()).alias("findings"),
        (sum(count for rule, count in match_counts.items() if rule.blocks) == 0).alias(
            "allowed"
        ),
    )


def screen_requests(requests: DataFrame) -> DataFrame:
    """Run ``apply_guardrails`` on a batch or streaming DataFrame of request log rows."""
    return apply_guardrails(requests, F.col("request_text"), F.col("surface"))
