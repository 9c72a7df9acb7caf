"""Filter documents using keep/drop decisions computed on their digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import row_count
from quayline.llm.texts import text_or_empty
from quayline.operators.combine import broadcast_if_small


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a composite key of ``doc_id`` and text hash, to distinguish documents with null or duplicate ids."""
    text_hash = F.xxhash64(text_or_empty(text_col))
    return F.struct(F.col(id_col).alias("doc_id"), text_hash.alias("text_hash")).alias(
        "identity"
    )


def filter_documents(
    docs: DataFrame,
    decisions: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents whose ``identity`` key is in ``decisions`` but never marked ``kept``, preserving all columns.

    A kept key with multiple decisions is deduplicated to the row whose JSON sorts first. Texts are shuffled only if
    the keys to drop are too many to broadcast.
    """
    key_decisions = decisions.groupBy("identity").agg(
        F.bool_or("kept").alias("stays"), row_count().alias("rows")
    )
    affected_keys = broadcast_if_small(
        key_decisions.where("NOT stays OR rows > 1").drop("rows")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"), document_key(id_col, text_col)
    )
    unaffected_docs = keyed_docs.join(affected_keys, "identity", "left_anti")
    duplicate_keys = affected_keys.where("stays")
    if duplicate_keys.isEmpty():
        return unaffected_docs.select("document.*")
    first_doc = F.min_by("document", F.to_json("document")).alias("document")
    deduped_docs = (
        keyed_docs.join(duplicate_keys, "identity", "left_semi")
        .groupBy("identity")
        .agg(first_doc)
    )
    return unaffected_docs.unionByName(deduped_docs).select("document.*")
