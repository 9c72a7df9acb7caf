"""Score texts with a probabilistic suffix tree trained on a corpus with Spark.

The root is the add-one smoothed distribution over the full vocabulary. Longer sequences are counted level by level
over all training texts. The root and levels grow with the corpus, so they remain tables that are joined to each text's
rare words and sequences. The number of common sequences is bounded, so they are copied to each task, which keeps hot
keys out of the join.

Each step materializes its result and deletes its shuffle files, limiting disk usage to the model plus one step.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import row_count, total
from quayline.llm.sequences import (
    END,
    MIN_BUCKET_TOKENS,
    SLICE_BYTES,
    START,
    BloomFilter,
    bucket_column,
    bucket_count,
    count_sequences,
)
from quayline.llm.suffix_tree import select_contexts, smooth_level, join_parent_states
from quayline.llm.term_sums import (
    STAT_COLUMNS,
    CommonTerms,
    sum_common_terms,
    sum_rare_terms,
)
from quayline.llm.texts import limit_arrow_batch_size, map_slices, split_words
from quayline.operators.combine import union_by_name
from quayline.session import temporary_settings
from quayline.sources import files
from quayline.sources.workspace import resolve_output_dir, get_checkpoint_dir

# Split a large join into passes with a minimum number of groups each, so only part of its shuffle is on disk at once.
_MAX_TURNS, _MIN_TURN_GROUPS = 8, 48


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for fitting the suffix tree.

    A context or successor must occur at least ``min_count`` times, regardless of corpus size. Contexts have up to
    ``max_depth`` tokens. ``penalty`` scales the divergence threshold: 1 gives the Bayesian information criterion.
    """

    max_depth: int = 3
    min_count: int = 3
    prior: float = 4.0
    penalty: float = 1.0


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree with its ``vocabulary`` (``token``, ``count``) and the total and distinct token counts.

    Each depth has one table of retained ``contexts`` and one of ``sequences`` that are one token longer.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    sequences: list[DataFrame]
    contexts: list[DataFrame]


def fit_suffix_tree(
    docs: DataFrame,
    config: SuffixTreeConfig = SuffixTreeConfig(),
    text_col: str = "text",
) -> SuffixTreeModel:
    """Fit the tree on all rows. Each text is ASCII-lowercased, split on ASCII whitespace and given an end token."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    limit_arrow_batch_size(spark)
    counts = map_slices(
        _count_tokens, texts, "token string, count long", 4 * SLICE_BYTES
    )
    vocabulary = _materialize(
        counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    is_end = F.col("token") == END
    n_tokens, vocab_size = vocabulary.agg(total("count"), row_count()).first()

    # Every text has one start and one end, so START reuses the END count.
    level = vocabulary.where(F.col("count") >= config.min_count).select(
        F.explode(
            F.when(is_end, F.lit([START, END])).otherwise(F.array("token"))
        ).alias("sequence"),
        "count",
        F.lit(None).cast("long").alias("hash"),
        ((F.col("count") + 1) / (n_tokens + vocab_size + 1)).alias("probability"),
        F.lit(0).alias("state"),
    )
    sequences = []
    contexts = []
    min_divergence = config.penalty * math.log(max(n_tokens, 1)) / 2
    for depth in range(1, config.max_depth + 1):
        counts = count_sequences(
            texts,
            depth + 1,
            config.min_count,
            n_tokens,
            _build_bloom_filter(level) if sequences else None,
        )
        with files.scratch_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
            successors = _materialize(
                join_parent_states(counts, level, depth), scratch_dir
            )
            if successors.isEmpty():
                break
            contexts.append(
                _materialize(
                    select_contexts(
                        successors, level, depth, config.prior, min_divergence
                    )
                )
            )
            level = _materialize(
                smooth_level(successors, contexts[-1], depth, config.prior)
            )
        sequences.append(level)
    return SuffixTreeModel(vocabulary, n_tokens, vocab_size, sequences, contexts)


def score_texts(
    docs: DataFrame,
    model: SuffixTreeModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_share: float = 1e-6,
) -> DataFrame:
    """Return each row's ``doc_id`` and its full text's log10 probability: ``score``, and unigram ``base_score``.

    The output also includes ``n_tokens``, ``n_known`` (tokens seen in training), the model's ``train_tokens``,
    ``perplexity`` and ``mean_context`` (mean context length). Null or empty text is scored as a single end token. A
    model trained on no rows scores every text 0. Null ids and duplicate rows are preserved and scored independently,
    empty input yields empty output, and other columns are ignored. Rows are not ranked, so no tie-breaking applies.

    Sequences that account for at least ``common_share`` of the training tokens use a map-side lookup; the rest use a
    join. This threshold affects the query plan but not the results.
    """
    spark, terms, n_buckets = (
        docs.sparkSession,
        _build_score_terms(model),
        bucket_count(model.train_tokens),
    )
    limit_arrow_batch_size(spark)
    sum_exprs = [total(name).alias(name) for name in STAT_COLUMNS]
    is_common = F.col("count") >= common_share * model.train_tokens
    with _eager_shuffle_cleanup(spark):
        common_terms = CommonTerms(
            terms.where(is_common).groupBy("sequence", "hash").agg(*sum_exprs).toArrow()
        )
    terms = terms.where("gain IS NOT NULL").withColumn(
        "bucket", bucket_column(n_buckets)
    )
    bloom_filter = _build_bloom_filter(terms.where("length > 1"))

    texts = docs.select(
        F.col(id_col), F.col(text_col), F.monotonically_increasing_id()
    ).toDF("doc_id", "text", "row")
    with files.scratch_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        # Materialize the row ids before downstream tasks depend on them, so a task retry cannot change them.
        partials = _materialize(
            sum_common_terms(
                texts, common_terms, bloom_filter, len(model.sequences) + 1, n_buckets
            ),
            scratch_dir,
        )
        rare_sums = [
            _materialize(df, scratch_dir)
            for df in _score_rare_sequences(partials, terms, model.train_tokens)
        ]
        common_sums = partials.where("bucket IS NULL").select(
            "row", "doc_id", "n_tokens", *STAT_COLUMNS
        )
        first_exprs = (
            F.first(name, ignorenulls=True).alias(name)
            for name in ("doc_id", "n_tokens")
        )
        doc_stats = _materialize(
            union_by_name([common_sums, *rare_sums])
            .groupBy("row")
            .agg(*first_exprs, *sum_exprs)
        )
    known, weight, gain, depth = map(F.col, STAT_COLUMNS)
    n_tokens = F.col("n_tokens")
    denominator = model.train_tokens + model.distinct_tokens + 1
    base_score = weight - n_tokens * math.log10(denominator)
    score = base_score + gain
    return doc_stats.select(
        "doc_id",
        n_tokens,
        known.cast("long").alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
        (depth / n_tokens).alias("mean_context"),
    )


def _build_score_terms(model: SuffixTreeModel) -> DataFrame:
    """Return each sequence's score terms as a unigram, context and successor. A null ``gain`` means no contribution."""
    stat_exprs = (
        "1D AS known",
        "log10(count + 1) AS weight",
        "0D AS gain",
        "0D AS depth",
    )
    unigrams = model.vocabulary.selectExpr(
        "token AS sequence", "count", "bigint(NULL) AS hash", *stat_exprs
    )
    tables = [
        (1, unigrams),
        *enumerate(model.contexts, start=1),
        *enumerate(model.sequences, start=2),
    ]
    terms = union_by_name(
        table.withColumn("length", F.lit(length)) for length, table in tables
    )
    return terms.withColumn("hash", F.coalesce("hash", F.xxhash64("sequence")))


def _score_rare_sequences(
    partials: DataFrame, terms: DataFrame, train_tokens: int
) -> list[DataFrame]:
    """Return partial sums over each text's rare sequences, as one DataFrame per join pass.

    Buckets are sized for the training corpus. Much larger inputs are salted on the ``lane`` column, with the terms
    replicated for every salt value.
    """
    with _eager_shuffle_cleanup(partials.sparkSession):
        (n_tokens,) = partials.agg(total("n_tokens")).first()
    n_salts = n_tokens // (2 * max(train_tokens, MIN_BUCKET_TOKENS)) + 1
    salted = partials.where("bucket IS NOT NULL").withColumn(
        "lane", F.pmod(F.xxhash64("slice"), F.lit(n_salts))
    )
    n_passes = min(
        max(bucket_count(train_tokens) * n_salts // _MIN_TURN_GROUPS, 1), _MAX_TURNS
    )
    pass_sums = []
    for pass_index in range(n_passes):
        first_salt = F.pmod(pass_index - F.col("bucket"), F.lit(n_passes))
        pass_salts = F.sequence(first_salt, F.lit(n_salts - 1), F.lit(n_passes))
        replicated_terms = terms.where(first_salt < n_salts).withColumn(
            "lane", F.explode(pass_salts)
        )
        pass_sums.append(
            sum_rare_terms(
                salted.where(F.col("lane") % n_passes == first_salt), replicated_terms
            )
        )
    return pass_sums


def _count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens, counts = (
        split_words(pc.ascii_lower(batch["text"])).values.value_counts().flatten()
    )
    tokens = pa.concat_arrays([tokens, pa.array([END])])
    counts = np.append(counts, len(batch))
    return pa.record_batch({"token": tokens, "count": counts})


def _eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete an action's shuffle files when it finishes instead of waiting for garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _build_bloom_filter(rows: DataFrame) -> BloomFilter:
    with _eager_shuffle_cleanup(rows.sparkSession):
        return BloomFilter(rows)


def _materialize(rows: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Truncate the lineage by writing Parquet to shared storage. Unlike a checkpoint, this allows column pruning."""
    spark = rows.sparkSession
    path = (
        files.join(scratch_dir, files.unique_name())
        if scratch_dir
        else resolve_output_dir(spark, "lm_scoring")
    )
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
