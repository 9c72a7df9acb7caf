"""Extract mentions of graph nodes (by key or name) and node types from questions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import ColumnOrName
from quayline.functions.text import or_empty
from quayline.graph.build import node_id
from quayline.operators.combine import union_by_name
from quayline.sources.workspace import materialize

# Regex matching the synonyms for each node type.
NODE_TYPE_PATTERNS = {
    "supplier": "supplier|vendor",
    "warehouse": "warehouse|site",
    "segment": "segment|customer",
}
# Name lookup for each node type: (dimension table, key column, node ID column, name column).
_NAME_SOURCES = {
    "supplier": ("dim_vendor", "vendor_key", "vendor_key", "vendor_name"),
    "warehouse": ("dim_warehouse", "warehouse_key", "warehouse_key", "warehouse_name"),
    "segment": ("dim_customer", "customer_key", "segment", "segment"),
}
_NUMBERED_TYPES = ("supplier", "warehouse")


def find_mentioned_types(question: ColumnOrName) -> Column:
    """Return the node types mentioned in a question. 'Supplier 3' is a node mention, not a type mention."""
    normalized_text = F.array_join(_words(question), " ")
    type_matches = (
        F.when(normalized_text.rlike(rf"(^| )({pattern})s?($| (?!\d))"), node_type)
        for node_type, pattern in NODE_TYPE_PATTERNS.items()
    )
    return F.array_compact(F.array(*type_matches))


def find_mentioned_nodes(
    questions_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per ``case_id`` and node (``about``) mentioned in its ``question``, ignoring case and punctuation.

    Names are matched by an equi-join on the question's word n-grams. A name shared by several nodes matches them all.
    """
    names_df = materialize(
        union_by_name(
            tables[table]
            .where(F.col(key_col) >= 0)
            .select(
                node_id(node_type, id_col).alias("about"), F.col(name_col).alias("name")
            )
            for node_type, (table, key_col, id_col, name_col) in _NAME_SOURCES.items()
        )
        .distinct()
        .select("about", _words("name").alias("phrase"))
    )
    ngram_lengths = F.lit(
        names_df.agg(F.collect_set(F.size("phrase"))).first()[0]
    ).cast("array<int>")
    tokenized_df = questions_df.select("case_id", _words("question").alias("words"))
    ngrams_df = (
        tokenized_df.select("*", F.posexplode("words").alias("start", "word"))
        .withColumn("length", F.explode(F.array_remove(ngram_lengths, 0)))
        .selectExpr("case_id", "slice(words, start + 1, length) AS phrase")
    )
    mention_dfs = [ngrams_df.join(names_df, "phrase").select("case_id", "about")]
    for node_type in _NUMBERED_TYPES:
        pattern = rf"(?:^| )(?:{NODE_TYPE_PATTERNS[node_type]})s? (\d+(?: (?:and |or )?\d+)*)(?= |$)"
        keys_text = F.array_join(
            F.regexp_extract_all(F.array_join("words", " "), F.lit(pattern), 1), " "
        )
        keys_df = tokenized_df.select(
            "case_id",
            F.explode(F.regexp_extract_all(keys_text, F.lit(r"0*(\d+)"), 1)).alias(
                "key"
            ),
        )
        mention_dfs.append(
            keys_df.select("case_id", node_id(node_type, "key").alias("about"))
        )
    return union_by_name(mention_dfs).distinct()


def _words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(
        F.lower(or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
