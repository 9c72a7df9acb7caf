"""A word-level probabilistic suffix tree (based on Ron, Singer and Tishby, 1996), stored as DataFrames.

Each level holds the n-grams of one length. An n-gram consists of a context and a successor token; dropping its first
token gives its parent in the previous level. A context is retained only if its next-token distribution diverges from
that of its longest retained suffix. A retained context assigns smoothed estimates to its listed successors and backs
off to that suffix for the remaining probability mass.

A level stores each ``sequence`` with its ``count`` and ``hash``, the conditional ``probability`` of its last token,
and the length of the context that provides it (``state``). States are stored as deltas from their parents, so values
are additive along a path: over a text's n-grams, ``gain`` sums to the log10 ratio of the text's probability to its
probability under the root, and ``depth`` sums to the total length of its states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPSILON = 2.0**-52


def join_parent_states(
    ngram_counts: DataFrame, parent_level: DataFrame, depth: int
) -> DataFrame:
    """Add each n-gram's ``context`` of ``depth`` tokens, and its parent's probability (``inherited``) and ``state``."""
    parents = parent_level.selectExpr(
        "sequence AS parent", "probability AS inherited", "state"
    )
    return (
        ngram_counts.withColumn("parent", F.substring_index("sequence", " ", -depth))
        .join(parents, "parent")
        .withColumn("context", F.substring_index("sequence", " ", depth))
        .drop("parent")
    )


def select_contexts(
    successors: DataFrame,
    parent_level: DataFrame,
    depth: int,
    prior: float,
    min_divergence: float,
) -> DataFrame:
    """Return the retained contexts of one length. ``gain`` is the log10 backoff weight for unlisted successors.

    Estimates are smoothed toward the parent state with ``prior`` pseudo-counts. A context is retained if its count
    times its Kullback-Leibler divergence from the parent is at least ``min_divergence`` per listed successor.
    """
    count = F.col("count")
    parent_prob = F.col("inherited")
    smoothed_count = count + prior * parent_prob
    context_stats = successors.groupBy(F.col("context").alias("sequence")).agg(
        F.count("*").alias("successors"),
        F.sum(count).alias("listed"),
        F.sum(parent_prob).alias("inherited"),
        F.sum(smoothed_count).alias("mass"),
        F.sum(smoothed_count * F.log(smoothed_count / parent_prob)).alias("log_mass"),
        F.max("state").alias("state"),
    )
    parent_unlisted_prob = F.greatest(1 - parent_prob, F.lit(_EPSILON))
    unlisted_prob = (count - F.col("listed") + prior * parent_unlisted_prob) / (
        count + prior
    )
    backoff = unlisted_prob / parent_unlisted_prob
    listed_divergence = (F.col("log_mass") - F.col("mass") * F.log(count + prior)) / (
        count + prior
    )
    return (
        context_stats.join(parent_level.select("sequence", "count", "hash"), "sequence")
        .where(
            count * (listed_divergence + unlisted_prob * F.log(backoff))
            >= min_divergence * F.col("successors")
        )
        .select(
            "sequence",
            "count",
            "hash",
            F.log10(backoff).alias("gain"),
            (depth - F.col("state")).alias("depth"),
        )
    )


def smooth_level(
    successors: DataFrame, contexts: DataFrame, depth: int, prior: float
) -> DataFrame:
    """Build the successors' smoothed level. ``gain`` adds to the context's gain, and is null for pruned contexts."""
    retained = contexts.selectExpr(
        "sequence AS context", "count AS seen", "gain AS backoff"
    )
    smoothed_prob = (F.col("count") + prior * F.col("inherited")) / (
        F.col("seen") + prior
    )
    return successors.join(retained, "context", "left").select(
        "sequence",
        "count",
        "hash",
        F.coalesce(smoothed_prob, "inherited").alias("probability"),
        F.when(smoothed_prob.isNull(), F.col("state")).otherwise(depth).alias("state"),
        (F.log10(smoothed_prob / F.col("inherited")) - F.col("backoff")).alias("gain"),
    )
