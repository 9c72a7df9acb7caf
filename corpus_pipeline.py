"""Preprocess raw documents into token IDs for model training.

Stages run in order: toxicity filtering, exact deduplication, near-deduplication, benchmark decontamination and
tokenization. Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except tokenization preserve the input columns, regardless of their names.

Every stage treats null text as empty, processes long text without truncation, preserves nulls in other columns and
returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.llm import bpe
from quayline.llm.decontamination import drop_contaminated
from quayline.llm.exact_dedup import drop_exact_copies
from quayline.llm.pieces import resolve_tokenizer_path
from quayline.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    WORD_TOKENIZER,
    read_corpus_table,
    train_toxicity_model,
)
from quayline.llm.simhash import drop_near_duplicates
from quayline.llm.toxicity import drop_toxic
from quayline.sources import files
from quayline.sources.stored import StoredTable
from quayline.sources.workspace import resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the labels in ``sf_dir``.

    Ties are kept, and nothing is dropped if there are no labels. Duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID. Only one row is kept on ties."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash near-duplicate cluster. Only one row is kept on ties."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Duplicate rows are all kept or all dropped."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, and return ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` text."""
    tokenized_df = bpe.encode_and_decode(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return tokenized_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet for the next stage to read.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_dir = resolve_output_dir(spark, "corpus_pipeline", out_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        table = StoredTable(spark, files.join(output_dir, name))
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs
