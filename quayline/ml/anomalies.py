"""Detect anomalies in weekly warehouse service levels and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import row_count
from quayline.ml.isolation_forest import fit_forest
from quayline.ml.registry import TrainingRun
from quayline.operators.ranking import top_n
from quayline.sources.workspace import materialize

MODEL_ID = "anomaly_otif_v1"
KEY = ("week_start", "warehouse_key")
FEATURES = ("line_count", "otif_rate", "late_rate", "perfect_rate", "revenue")


def train_anomaly(
    weeks: DataFrame, trees: int = 200, anomalous_pct: int = 5
) -> TrainingRun:
    """Fit an isolation forest on ``warehouse_weeks`` output and flag the highest-scoring rows as anomalies."""
    weeks = materialize(weeks)
    forest = fit_forest(weeks, KEY, FEATURES, trees, anomalous_pct)
    scored_df = (
        forest.score(weeks, "anomaly_score")
        if forest
        else weeks.withColumn("anomaly_score", F.lit(0.0))
    )
    predictions_df = materialize(
        scored_df.withColumn("is_anomaly", F.col("anomaly_score") > 0)
    )
    num_rows, num_anomalies = predictions_df.agg(
        row_count(), F.count_if("is_anomaly")
    ).first()
    metrics = {"anomaly_count": num_anomalies if forest else None}
    parameters = {"trees": trees, "anomalous_pct": anomalous_pct}
    return TrainingRun(
        MODEL_ID, forest, num_rows, parameters, metrics, "anomaly_count", predictions_df
    )


def get_top_anomalies(scored_df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the warehouse weeks with the highest anomaly scores."""
    return top_n(scored_df, [F.desc("anomaly_score"), *KEY], limit)
