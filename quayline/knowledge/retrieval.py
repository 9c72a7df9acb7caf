"""Exact top-k chunk retrieval using lexical, dense or hybrid scoring.

Questions have a ``case_id`` and a ``question``; chunks come from ``split_sections``. Every chunk is scored on its
full text, and ties are broken by document name and section, ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.text import first_line, search_tokens
from quayline.knowledge.embeddings import with_embedding
from quayline.knowledge.scoring import dense_scores, hybrid_scores, lexical_scores
from quayline.operators.matching import Matcher, top_k_matches

HITS_PER_QUESTION = 3
SNIPPET_LENGTH = 500
CHUNK_KEY = ("doc_name", "section")


def retrieve_lexical(
    questions: DataFrame, chunks: DataFrame, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Return up to ``k`` chunks per question, ranked by token overlap. Chunks with no overlap are excluded."""
    matcher = Matcher(
        lexical_scores,
        ("overlap", "score"),
        "case_id",
        CHUNK_KEY,
        ("chunk_id", "snippet"),
    )
    hits = top_k_matches(
        questions.select("case_id", search_tokens("question").alias("tokens")),
        chunks.select(
            *CHUNK_KEY,
            "chunk_id",
            _snippet(),
            search_tokens("chunk_text").alias("tokens"),
        ),
        matcher,
        k,
    )
    return hits.select(
        "case_id", "rank", "chunk_id", F.col("overlap").cast("int"), "score", "snippet"
    )


def retrieve_dense(
    questions: DataFrame, chunks: DataFrame, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Return the top ``k`` chunks per question by cosine similarity of their embeddings."""
    hits = top_k_matches(
        with_embedding(questions, "question").select("case_id", "embedding"),
        with_embedding(chunks, "chunk_text").select(
            *CHUNK_KEY, "chunk_id", "embedding"
        ),
        Matcher(dense_scores, ("similarity",), "case_id", CHUNK_KEY, ("chunk_id",)),
        k,
    )
    return hits.select("case_id", "rank", "chunk_id", "similarity")


def retrieve_hybrid(
    questions: DataFrame, chunks: DataFrame, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Return the top ``k`` chunks per question by combined lexical, dense and heading scores, with citations."""
    score_cols = ("score", "lexical_score", "dense_score", "bonus")
    passthrough_cols = ("chunk_id", "snippet", "title")
    question_features = with_embedding(questions, "question").select(
        "case_id", search_tokens("question").alias("tokens"), "embedding"
    )
    chunk_features = with_embedding(chunks, "chunk_text").select(
        *CHUNK_KEY,
        "chunk_id",
        "title",
        _snippet(),
        search_tokens("chunk_text").alias("tokens"),
        search_tokens(first_line("chunk_text")).alias("heading_tokens"),
        "embedding",
    )
    hits = top_k_matches(
        question_features,
        chunk_features,
        Matcher(hybrid_scores, score_cols, "case_id", CHUNK_KEY, passthrough_cols),
        k,
    )
    citation = F.format_string("%s (%s)", "title", "chunk_id").alias("citation")
    return hits.select("case_id", "rank", "chunk_id", *score_cols, "snippet", citation)


def _snippet() -> Column:
    return F.substring("chunk_text", 1, SNIPPET_LENGTH).alias("snippet")
