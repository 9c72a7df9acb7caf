"""Isolation forest (Liu, Ting and Zhou, 2008), which MLlib does not provide.

Anomalies take fewer random splits to isolate than normal rows. By design each tree is trained on a small
subsample, so Spark draws the samples and builds one tree per group. The forest's size is bounded, so it can be
broadcast to every scoring task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import is_finite, row_count
from quayline.operators.quantiles import exact_percentiles
from quayline.operators.ranking import top_n_per_group
from quayline.sources import files

SAMPLE_SIZE = 256

_LEAF = -1
# Nodes use binary heap indexing: the root is 1, and the children of n are 2n and 2n + 1. ``value`` is
# the split threshold for an internal node, and the expected path length for a leaf.
_NODE_SCHEMA = "tree int, node int, feature int, value double"


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest.

    ``scaling`` holds each feature's mean and standard deviation. Raw scores above ``offset`` indicate anomalies.
    """

    scaling: Mapping[str, Sequence[float]]
    nodes: pd.DataFrame
    sample_size: int
    offset: float = 0.0

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the anomaly score as ``output_col``: higher for more easily isolated rows, and positive for anomalies."""
        broadcast_forest = df.sparkSession.sparkContext.broadcast(
            _nodes_to_matrices(self.nodes)
        )
        expected_length = max(_expected_path_length(self.sample_size), 1.0)

        @F.pandas_udf("double")
        def compute_raw_score(*features: pd.Series) -> pd.Series:
            return pd.Series(
                2
                ** (
                    -_mean_path_length(
                        np.column_stack(features), *broadcast_forest.value
                    )
                    / expected_length
                )
            )

        return df.withColumn(
            output_col,
            compute_raw_score(*_standardize_features(self.scaling)) - self.offset,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.write_json(
            spark,
            files.join(model_dir, "forest.json"),
            {**vars(self), "nodes": self.nodes.to_dict("list")},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> IsolationForest:
        model_data = files.read_json(spark, files.join(model_dir, "forest.json"))
        return cls(**{**model_data, "nodes": pd.DataFrame(model_data["nodes"])})


def fit_forest(
    df: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str],
    num_trees: int,
    anomalous_pct: int,
    seed: int = 42,
) -> IsolationForest | None:
    """Fit a forest that flags about ``anomalous_pct`` percent of rows as anomalies. Return None if ``df`` is empty.

    Rows are sampled by hashing ``key_cols``, so samples are deterministic regardless of partitioning or retries.
    """
    moment_exprs = (
        F.array(F.avg(_finite_or_zero(name)), F.stddev_pop(_finite_or_zero(name)))
        for name in features
    )
    num_rows, *feature_stats = df.agg(row_count(), *moment_exprs).first()
    if not num_rows:
        return None
    scaling = {
        name: (mean, stddev or 1.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    }
    sample_size = min(SAMPLE_SIZE, num_rows)

    # Each tree samples the rows with the lowest hashes (``lot``). Pre-filter far higher hashes to avoid sorting them.
    candidates_df = df.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1)))
    ).select(
        "tree",
        (F.xxhash64("tree", F.lit(seed), *key_cols) / 2.0**64 + 0.5).alias("lot"),
        *_standardize_features(scaling),
    )
    samples_df = top_n_per_group(
        candidates_df.where(F.col("lot") <= 2 * SAMPLE_SIZE / num_rows),
        ["tree"],
        ["lot"],
        sample_size,
    )

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["tree"].iloc[0])
        return _grow_tree(
            sample[list(features)].to_numpy(), np.random.default_rng([seed, tree_id])
        ).assign(tree=tree_id)

    nodes = (
        samples_df.groupBy("tree")
        .applyInPandas(fit_tree, _NODE_SCHEMA)
        .toArrow()
        .to_pandas()
    )
    forest = IsolationForest(scaling, nodes, sample_size)
    threshold_row = exact_percentiles(
        forest.score(df, "isolation"), "isolation", [100 - anomalous_pct]
    ).first()
    return replace(forest, offset=threshold_row["value"])


def _finite_or_zero(feature: str) -> Column:
    return F.when(is_finite(feature), F.col(feature).cast("double")).otherwise(0.0)


def _standardize_features(scaling: Mapping[str, Sequence[float]]) -> list[Column]:
    return [
        ((_finite_or_zero(name) - mean) / stddev).alias(name)
        for name, (mean, stddev) in scaling.items()
    ]


def _expected_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return max(num_points - 1.0, 0.0)
    return 2 * (
        math.log(num_points - 1) + np.euler_gamma - (num_points - 1) / num_points
    )


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> pd.DataFrame:
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, stack = [], [(1, sample)]
    while stack:
        node_id, points = stack.pop()
        depth = node_id.bit_length() - 1
        splittable_features = (
            np.flatnonzero(np.ptp(points, axis=0))
            if depth < max_depth and len(points) > 1
            else ()
        )
        if not len(splittable_features):
            nodes.append((node_id, _LEAF, depth + _expected_path_length(len(points))))
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        nodes.append((node_id, feature, threshold))
        stack += [
            (2 * node_id, points[values <= threshold]),
            (2 * node_id + 1, points[values > threshold]),
        ]
    return pd.DataFrame(nodes, columns=["node", "feature", "value"])


def _nodes_to_matrices(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Convert the node table to feature and value matrices indexed by tree and node ID."""
    shape = (nodes["tree"].max() + 1, nodes["node"].max() + 1)
    features = np.full(shape, _LEAF)
    values = np.zeros(shape)
    features[nodes["tree"], nodes["node"]] = nodes["feature"]
    values[nodes["tree"], nodes["node"]] = nodes["value"]
    return features, values


def _mean_path_length(
    points: np.ndarray, features: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return each point's mean path length across all trees, using a vectorized traversal of each tree."""
    point_indices = np.arange(len(points))
    total_lengths = np.zeros(len(points))
    for tree_features, tree_values in zip(features, values):
        node_ids = np.ones(len(points), dtype=np.intp)
        while (is_internal := tree_features[node_ids] != _LEAF).any():
            node_ids = np.where(
                is_internal,
                2 * node_ids
                + (
                    points[point_indices, tree_features[node_ids]]
                    > tree_values[node_ids]
                ),
                node_ids,
            )
        total_lengths += tree_values[node_ids]
    return total_lengths / len(features)
