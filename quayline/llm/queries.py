"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm import bpe
from quayline.llm.decontamination import flag_contamination
from quayline.llm.exact_dedup import ExactDedup
from quayline.llm.html_extraction import extract_main_text
from quayline.llm.language_id import fit_language_model, identify_language
from quayline.llm.lm_scoring import fit_suffix_tree, score_texts
from quayline.llm.pieces import resolve_tokenizer_path
from quayline.llm.sharding import assign_shards
from quayline.llm.simhash import group_near_copies
from quayline.llm.token_files import read_token_files, write_token_files
from quayline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from quayline.sources.tables import table_path
from quayline.sources.workspace import resolve_output_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
HOLDOUT_FOLD = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model with three severity levels (clean, mild, severe) on the ``toxic`` flags in ``labels``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_toxicity(
        read_corpus_table(spark, data_dir), labels, "toxic", split_top_grade=True
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity and flag toxic documents."""
    return score_toxicity(
        read_corpus_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = bpe.encode_and_decode(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = _is_holdout(folds=4)
    predictions = identify_language(docs, fit_language_model(docs.where(~is_holdout)))
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes. Adding shards recomputes the whole assignment."""
    return assign_shards(read_corpus_table(spark, data_dir), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def exact_copies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. Reruns with the same ``out_dir`` ingest only new files."""
    groups = (
        ExactDedup(spark, table_path(data_dir, "documents"), out_dir).update().groups()
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_copies(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read back each document's offset, length and checksum."""
    token_dir = resolve_output_dir(spark, "token_files", out_dir)
    write_token_files(
        read_corpus_table(spark, data_dir),
        token_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return read_token_files(spark, token_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability, holding out a seventh of the documents from language model training."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = _is_holdout(folds=7)
    scores = score_texts(docs, fit_suffix_tree(docs.where(~is_holdout)))
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def _is_holdout(folds: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(HOLDOUT_FOLD)
