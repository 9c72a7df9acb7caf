"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayline.functions.core import row_count
from quayline.operators.combine import join_skewed
from quayline.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``root``. Edges must have ``high`` > ``low``.

    The edge count never grows, a chain of n nodes converges in about log n iterations, and each one is checkpointed.
    Neighbours are aggregated with min and never collected, so a high-degree node does not overload a single task.
    """
    while True:
        edges = materialize(edges.distinct())
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("root"), row_count().alias("links")
        )
        observation = Observation()
        nodes = materialize(
            nodes.observe(
                observation, F.expr("count_if(root < node AND links > 1) AS unsettled")
            )
        )
        if not observation.get["unsettled"]:
            return nodes.drop("links")
        large_star = edges.join(
            nodes.selectExpr("node AS low", "root"), "low"
        ).selectExpr("high", "root AS low")
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        edges_with_min = join_skewed(large_star, min_neighbours, ["high"])
        edges = edges_with_min.selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )
