"""The churn and stockout classifiers."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import or_zero, ratio, row_count
from quayline.ml.boosting import (
    SEED,
    BoostedModel,
    BoostingParams,
    LabelEncoding,
    FeatureSpec,
    fit_classifier,
)
from quayline.ml.features import STOCK_AVERAGES, collect_sorted_distinct
from quayline.ml.registry import TrainingRun
from quayline.operators.concurrency import map_concurrently
from quayline.operators.ranking import number_rows
from quayline.sources.workspace import materialize

CHURN_MODEL_ID = "churn_v1"
STOCKOUT_MODEL_ID = "stockout_v1"
# Recency and stockout rate define the churn and stockout labels, so both are excluded to avoid target leakage.
CHURN_FEATURES = ("frequency", "monetary", "tenure_days", "avg_otif", "avg_late")
STOCKOUT_FEATURES = (*STOCK_AVERAGES, "coverage", "abc_code")
BOOSTING = BoostingParams(depth=3, trees=100, learning_rate=0.1)


@dataclass(frozen=True)
class LabelledDataset:
    """Materialized rows with a boolean ``label``, split into training and holdout sets by ``in_holdout``."""

    rows: DataFrame
    label: str

    def fit(
        self, feature_spec: FeatureSpec, boosting: BoostingParams
    ) -> BoostedModel | None:
        """Fit a classifier on the training set, or return None if the set does not contain both classes."""
        train_df = self.rows.where("NOT in_holdout")
        has_both_classes = train_df.select(self.label).distinct().count() == 2
        return (
            fit_classifier(train_df, self.label, feature_spec, boosting)
            if has_both_classes
            else None
        )

    def score(self, models: dict[str, BoostedModel | None]) -> DataFrame:
        """Score all rows, adding one probability column per key in ``models``; null where the model is None."""
        df = self.rows
        for output_col, model in models.items():
            df = (
                model.score(df, output_col)
                if model
                else df.withColumn(output_col, F.lit(None).cast("double"))
            )
        return materialize(df)


def stratified_split(
    df: DataFrame, key_col: str, label_col: str, holdout_share: float
) -> LabelledDataset:
    """Hold out the same fraction of each class, selecting rows by key hash so the split is deterministic."""
    ranked_df = number_rows(
        df,
        [F.xxhash64(key_col, F.lit(SEED)), key_col],
        by=[label_col],
        name="draw",
        size="class_size",
    )
    in_holdout = F.col("draw") <= F.round(F.col("class_size") * holdout_share)
    return LabelledDataset(
        materialize(ranked_df.select(*df.columns, in_holdout.alias("in_holdout"))),
        label_col,
    )


def compute_holdout_metrics(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Compute holdout ROC AUC (None unless both classes occur), and precision, recall and F1 at a 0.5 threshold."""
    holdout_df = scored_df.where(
        F.col("in_holdout") & F.col(probability_col).isNotNull()
    )
    actual_positives = F.count_if(label_col)
    predicted_positives = F.count_if(F.col(probability_col) >= 0.5)
    true_positives = F.count_if(F.col(label_col) & (F.col(probability_col) >= 0.5))
    metric_exprs = {
        "precision": ratio(true_positives, predicted_positives),
        "recall": ratio(true_positives, actual_positives),
        "f1": ratio(2 * true_positives, predicted_positives + actual_positives),
    }
    num_rows, num_positives, *values = holdout_df.agg(
        row_count(), actual_positives, *map(or_zero, metric_exprs.values())
    ).first()
    metrics = {
        "auc": None,
        **{
            name: value if num_rows else None
            for name, value in zip(metric_exprs, values)
        },
    }
    if 0 < num_positives < num_rows:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=probability_col, labelCol=label_col, numBins=0
        )
        metrics["auc"] = evaluator.evaluate(
            holdout_df.select(probability_col, F.col(label_col).cast("double"))
        )
    return metrics


def train_churn(
    customers: DataFrame, boosting: BoostingParams = BOOSTING, show_leak: bool = True
) -> TrainingRun:
    """Train the churn model on ``customer_features`` and score every customer.

    With ``show_leak``, a second model also uses recency, which defines the label. Its near-perfect AUC is
    reported to demonstrate target leakage, and the model itself is discarded.
    """
    dataset = stratified_split(customers, "customer_key", "churned", holdout_share=0.25)
    feature_specs = {"churn_probability": FeatureSpec(CHURN_FEATURES)}
    if show_leak:
        feature_specs["leaky_probability"] = FeatureSpec(
            (*CHURN_FEATURES, "recency_days")
        )
    models = dict(
        zip(
            feature_specs,
            map_concurrently(
                customers.sparkSession,
                lambda spec: dataset.fit(spec, boosting),
                feature_specs.values(),
            ),
        )
    )
    scored_df = dataset.score(models).select(
        "customer_key", "churned", "in_holdout", *models
    )

    metrics = compute_holdout_metrics(scored_df, "churned", "churn_probability")
    metrics["auc_without_recency"] = metrics.pop("auc")
    if show_leak:
        metrics["auc_with_recency"] = compute_holdout_metrics(
            scored_df, "churned", "leaky_probability"
        )["auc"]
    model = models["churn_probability"]
    return TrainingRun(
        CHURN_MODEL_ID,
        model,
        scored_df.count(),
        asdict(boosting),
        metrics,
        "auc_without_recency",
        scored_df,
    )


def train_stockout(
    products: DataFrame, boosting: BoostingParams = BOOSTING
) -> TrainingRun:
    """Train the stockout-risk model on ``product_features`` and score every product."""
    dataset = stratified_split(products, "product_key", "high_risk", holdout_share=0.30)
    (abc_classes,) = dataset.rows.agg(collect_sorted_distinct("abc_class")).first()
    model = dataset.fit(
        FeatureSpec(
            STOCKOUT_FEATURES, {"abc_code": LabelEncoding("abc_class", abc_classes)}
        ),
        boosting,
    )
    scored_df = dataset.score({"stockout_risk": model}).select(
        "product_key", "high_risk", "in_holdout", "stockout_risk"
    )
    metrics = compute_holdout_metrics(scored_df, "high_risk", "stockout_risk")
    return TrainingRun(
        STOCKOUT_MODEL_ID,
        model,
        scored_df.count(),
        asdict(boosting),
        metrics,
        "auc",
        scored_df,
    )
