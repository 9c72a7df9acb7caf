"""Keyword search over notes on incidents, investigations, actions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import row_count
from quayline.functions.text import words
from quayline.operators.combine import broadcast_if_small
from quayline.operators.ranking import number_rows

MIN_TERM_LENGTH = 3


def search_notes(questions: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the notes containing any of a question's terms as a substring, ranked by the number of matching terms.

    Terms contain no whitespace, so a match cannot span words. Each term is therefore matched once against the
    notes' vocabulary, and notes are linked to questions with equi-joins on word and term.
    """
    terms = (
        questions.select("case_id", F.explode(words("question")).alias("term"))
        .where(F.length("term") >= MIN_TERM_LENGTH)
        .groupBy("case_id", "term")
        .agg(row_count().alias("repeats"))
    )
    note_words = notes.select(
        "doc_name",
        "written_at",
        F.explode(F.array_distinct(words(F.concat_ws(" ", "body", "tags")))).alias(
            "word"
        ),
    )
    term_matches = _find_substring_matches(
        note_words.select("word").distinct(), terms.select("term").distinct()
    )
    scores = (
        note_words.join(broadcast_if_small(term_matches), "word")
        .select("doc_name", "written_at", "term")
        .distinct()
        .join(terms, "term")
        .groupBy("case_id", "doc_name", "written_at")
        .agg(F.sum("repeats").cast("int").alias("score"))
    )
    sort_order = [F.desc("score"), F.desc_nulls_last("written_at"), "doc_name"]
    return number_rows(scores, sort_order, by=["case_id"]).drop("written_at")


def _find_substring_matches(vocabulary: DataFrame, terms: DataFrame) -> DataFrame:
    """Return pairs where ``word`` contains ``term``, by joining each term's prefix to the words' n-grams."""
    ngrams = F.array_distinct(
        F.regexp_extract_all("word", F.lit(f"(?=(.{{{MIN_TERM_LENGTH}}}))"), 1)
    )
    return (
        vocabulary.withColumn("gram", F.explode(ngrams))
        .join(terms.withColumn("gram", F.substring("term", 1, MIN_TERM_LENGTH)), "gram")
        .where(F.col("word").contains(F.col("term")))
        .select("word", "term")
    )
