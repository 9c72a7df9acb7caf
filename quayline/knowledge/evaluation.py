"""Evaluate retrieval against hand-written test questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import or_zero, ratio, share
from quayline.functions.text import drop_null_strings
from quayline.guard.rules import apply_guardrails
from quayline.operators.combine import with_global_aggregates


def collect_ranked_hits(hits: DataFrame, **columns_by_alias: str) -> DataFrame:
    """Collect the few hits per ``case_id`` into rank-ordered arrays, one for each ``alias=column`` argument."""
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("rank", *columns_by_alias.values()))
    )
    return hits.groupBy("case_id").agg(
        *(sorted_hits[column].alias(name) for name, column in columns_by_alias.items())
    )


def evaluate_retrieval(cases: DataFrame, hits: DataFrame) -> DataFrame:
    """Evaluate each case for a relevant document hit, precision@k, and required terms in the snippets.

    Each row also includes its ``citations`` and the overall recall@k, mean precision and term hit rate.
    """
    cases_with_hits = cases.join(
        collect_ranked_hits(
            hits, ids="chunk_id", snippets="snippet", citations="citation"
        ),
        "case_id",
        "left",
    )
    retrieved_ids = drop_null_strings("ids")
    relevant_ids = drop_null_strings("relevant_doc_ids")
    relevant_count = F.size(
        F.filter(
            retrieved_ids,
            lambda chunk_id: F.exists(
                relevant_ids, lambda doc_id: chunk_id.contains(doc_id)
            ),
        )
    )
    results = cases_with_hits.select(
        "case_id",
        (relevant_count > 0).alias("hit"),
        or_zero(ratio(relevant_count, F.size(retrieved_ids))).alias("precision_at_k"),
        (F.size(_find_missing_terms(F.concat_ws(" ", "snippets"))) == 0).alias(
            "terms_ok"
        ),
        drop_null_strings("citations").alias("citations"),
    )
    return with_global_aggregates(
        results,
        share(F.col("hit")).alias("recall_at_k"),
        F.avg("precision_at_k").alias("mean_precision"),
        share(F.col("terms_ok")).alias("term_hit_rate"),
    )


def evaluate_evidence(cases: DataFrame, hits: DataFrame) -> DataFrame:
    """Mark a case successful if it passes the guardrails and its snippets plus question contain all required terms."""
    screened = apply_guardrails(cases, F.col("question"), F.lit("agent"))
    cases_with_hits = screened.join(
        collect_ranked_hits(hits, snippets="snippet"), "case_id", "left"
    )
    missing_terms = _find_missing_terms(F.concat_ws(" ", "snippets", "question")).alias(
        "missing_terms"
    )
    results = cases_with_hits.select(
        "case_id", "agent", missing_terms, "allowed"
    ).withColumn("success", F.col("allowed") & (F.size("missing_terms") == 0))
    return with_global_aggregates(
        results, share(F.col("success")).alias("success_rate")
    )


def _find_missing_terms(evidence: Column) -> Column:
    return F.filter(
        drop_null_strings("must_include_terms"),
        lambda term: ~F.lower(evidence).contains(F.lower(term)),
    )
