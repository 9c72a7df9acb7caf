"""A persistent inverted file (IVF) index, for when there are too many questions for brute-force search.

Hierarchical k-means clusters all chunks into coarse cells, then each of those into fine cells. A question is compared
with the coarse centroids, then the fine centroids in its nearest coarse cells, then the chunks in its nearest fine
cells. This trades a little accuracy for far fewer comparisons. Centroids are stored as rows like the chunks, so
neither level has to fit on one machine.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import content_hash, or_zero, ratio
from quayline.functions.text import strip
from quayline.knowledge.embeddings import VECTOR_SIZE, with_embedding
from quayline.knowledge.retrieval import HITS_PER_QUESTION
from quayline.knowledge.scoring import dense_scores
from quayline.operators.combine import join_skewed, union_by_name
from quayline.operators.matching import Matcher, top_k_matches_in_cells
from quayline.operators.ranking import first_per_group
from quayline.sources.stored import StoredTable
from quayline.sources.workspace import materialize, materialize_counted

CENTROID_LEVELS = 2
PROBED_CELLS = 8


class VectorIndex:
    """IVF index rows: ``level``, ``cell``, ``embedding``, and a centroid's ``child`` cell or a leaf's ``chunk_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.vectors = StoredTable(spark, path)

    def refresh(self, chunks: DataFrame, iterations: int = 1) -> None:
        """Rebuild the index from ``chunks``, unless it is intact and the content hash is unchanged."""
        texts = chunks.select("chunk_id", "chunk_text")
        observation = Observation()
        hash_expr = content_hash(texts).alias("content_hash")
        if (
            self.vectors.is_intact()
            and self.vectors.note()["content_hash"] == texts.agg(hash_expr).first()[0]
        ):
            return
        embedded = with_embedding(texts, "chunk_text").observe(observation, hash_expr)
        assignments, chunk_count = materialize_counted(
            embedded.selectExpr("chunk_id", "embedding", "0L AS cell")
        )
        # Target 2 * sqrt(chunk_count) fine cells, with the same branching factor at each level.
        branching_factor = max(2 * math.sqrt(chunk_count), 1) ** (1 / CENTROID_LEVELS)
        levels = []
        for level in range(CENTROID_LEVELS):
            centroids, assignments = _split_cells(
                assignments,
                max(round(chunk_count / branching_factor ** (level + 1)), 1),
                iterations,
            )
            levels.append(centroids)
        level_dfs = (
            df.withColumn("level", F.lit(level))
            for level, df in enumerate([*levels, assignments])
        )
        self.vectors.replace(union_by_name(level_dfs), lambda: observation.get)

    def search(
        self,
        questions: DataFrame,
        key: str,
        text: str,
        k: int = HITS_PER_QUESTION,
        probed_cells: int = PROBED_CELLS,
    ) -> DataFrame:
        """Return the approximate top ``k`` chunks per distinct ``key`` with non-blank ``text``, with exact cosines.

        Each distinct text is searched once. No cell is empty and at least ``k`` are probed, so every question
        gets ``k`` hits if the index has that many. Increasing ``probed_cells`` improves recall.
        """
        index = self.vectors.read()
        hashed_questions = questions.select(
            key, text, F.unhex(F.sha2(text, 256)).alias("wording")
        )
        distinct_questions = with_embedding(
            hashed_questions.where(strip(text) != "")
            .select("wording", text)
            .distinct(),
            text,
        )
        probes = vectors = materialize(
            distinct_questions.selectExpr("wording", "embedding", "0L AS cell")
        )
        for level in range(CENTROID_LEVELS):
            nearest_cells = _find_nearest_cells(
                probes,
                "wording",
                index.where(F.col("level") == level),
                max(probed_cells, k),
            )
            probes = materialize(vectors.drop("cell").join(nearest_cells, "wording"))
        matcher = Matcher(dense_scores, ("similarity",), "wording", ("chunk_id",))
        hits = top_k_matches_in_cells(
            probes, index.where(F.col("level") == CENTROID_LEVELS), matcher, k
        )
        results = join_skewed(
            hashed_questions.select(key, "wording").distinct(), hits, ["wording"]
        )
        return results.select(key, "rank", "chunk_id", "similarity")


def _split_cells(
    assignments: DataFrame, cell_size: int, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Run k-means within each cell. Return the centroids of non-empty clusters and the reassigned chunks."""

    def reassign_chunks(centroids: DataFrame) -> DataFrame:
        return assignments.withColumnRenamed("cell", "parent").join(
            _find_nearest_cells(assignments, "chunk_id", centroids, 1), "chunk_id"
        )

    # Seed k-means by hash-sampling about one in every ``cell_size`` chunks, with at least one seed per cell.
    candidates = assignments.select(
        "cell", F.xxhash64("cell", "chunk_id").alias("child"), "embedding"
    )
    seeds = candidates.where(F.col("child") % cell_size == 0).union(
        first_per_group(candidates, ["cell"], ["child"])
    )
    centroids = materialize(seeds.dropDuplicates(["child"]))
    for _ in range(iterations):
        sums = F.expr(
            f"array({', '.join(f'sum(embedding[{dim}])' for dim in range(VECTOR_SIZE))})"
        )
        cluster_sums = (
            reassign_chunks(centroids)
            .groupBy("parent", "cell")
            .agg(sums)
            .toDF("cell", "child", "sums")
        )
        cluster_sums = cluster_sums.withColumn(
            "length",
            F.sqrt(F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + x * x)),
        )
        unit_vector = F.transform("sums", lambda x: or_zero(ratio(x, "length")))
        centroids = materialize(
            cluster_sums.select("cell", "child", unit_vector.alias("embedding"))
        )
    chunks = materialize(reassign_chunks(centroids).drop("parent"))
    return (
        centroids.join(
            chunks.selectExpr("cell AS child").distinct(), "child", "left_semi"
        ),
        chunks,
    )


def _find_nearest_cells(
    vectors: DataFrame, key: str, centroids: DataFrame, num_cells: int
) -> DataFrame:
    """For each ``key``, return the child cells of the ``num_cells`` nearest centroids within its current cells."""
    matcher = Matcher(dense_scores, (), key, ("child",))
    nearest = top_k_matches_in_cells(
        vectors, centroids.select("cell", "child", "embedding"), matcher, num_cells
    )
    return nearest.select(key, F.col("child").alias("cell"))
