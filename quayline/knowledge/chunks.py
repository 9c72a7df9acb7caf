"""Split Markdown documents into citable sections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.text import first_line, strip

MIN_CHUNK_LENGTH = 40


def split_sections(
    documents: DataFrame, min_length: int = MIN_CHUNK_LENGTH
) -> DataFrame:
    """Split each ``body`` at level-2 headings into one row per section, with its ``doc_name`` and document title.

    Sections are numbered before short ones are filtered out, so a ``chunk_id`` stays stable if another section grows.
    """
    with_title = documents.withColumn(
        "title", strip(F.ltrim(first_line("body"), F.lit("# ")))
    )
    sections = with_title.select(
        "doc_name",
        "title",
        F.posexplode(F.split("body", "\n(?=## )")).alias("section", "piece"),
    )
    return sections.select(
        "doc_name",
        "section",
        F.concat_ws("#sec", "doc_name", "section").alias("chunk_id"),
        "title",
        strip("piece").alias("chunk_text"),
    ).where(F.length("chunk_text") >= min_length)
