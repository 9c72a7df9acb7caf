"""Gradient-boosted trees from MLlib, bundled with the feature list and encodings they were trained on."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import is_finite, row_count
from quayline.sources import files
from quayline.sources.workspace import materialize, materialize_counted

SEED = 42
# Boosting runs one job per tree level, so use one partition per core unless tasks would be too small or too large.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. ``bins`` is the number of candidate split thresholds per feature."""

    depth: int
    trees: int
    learning_rate: float
    bins: int = 255


@dataclass(frozen=True)
class LabelEncoding:
    """Encodes a string column as its index in ``labels``: -1 for null, and 0 for a label not seen in training."""

    source: str
    labels: Sequence[str]

    def code(self) -> Column:
        position = F.array_position(
            F.lit(list(self.labels)).cast("array<string>"), F.col(self.source)
        )
        return F.when(F.col(self.source).isNull(), -1).otherwise(
            F.greatest(position - 1, F.lit(0))
        )


@dataclass(frozen=True)
class FeatureSpec:
    """A model's ordered features. Those in ``encodings`` are label-encoded; the rest are read directly from columns."""

    features: Sequence[str]
    encodings: Mapping[str, LabelEncoding] = field(default_factory=dict)

    def numbers(self) -> list[Column]:
        """Return the features as unscaled doubles, replacing null and non-finite values with 0."""
        columns = (
            self.encodings[name].code() if name in self.encodings else F.col(name)
            for name in self.features
        )
        imputed_columns = (
            F.when(is_finite(column), column.cast("double")).otherwise(0.0)
            for column in columns
        )
        return [
            column.alias(name) for name, column in zip(self.features, imputed_columns)
        ]


@dataclass(frozen=True)
class BoostedModel:
    inputs: FeatureSpec
    trees: GBTRegressionModel | GBTClassificationModel

    @property
    def is_classifier(self) -> bool:
        return isinstance(self.trees, GBTClassificationModel)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the predicted value or, for a classifier, the positive-class probability."""
        scored_df = self.trees.transform(
            df.withColumn("features", array_to_vector(F.array(*self.inputs.numbers())))
        )
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if self.is_classifier
            else F.col("prediction")
        )
        return scored_df.select(*df.columns, prediction.alias(output_col))

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the total impurity reduction."""
        return dict(
            zip(self.inputs.features, self.trees.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.trees.save(files.join(model_dir, "trees"))
        metadata = {**asdict(self.inputs), "is_classifier": self.is_classifier}
        files.write_json(spark, files.join(model_dir, "inputs.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> BoostedModel:
        metadata = files.read_json(spark, files.join(model_dir, "inputs.json"))
        encodings = {
            name: LabelEncoding(**encoding)
            for name, encoding in metadata["encodings"].items()
        }
        model_class = (
            GBTClassificationModel if metadata["is_classifier"] else GBTRegressionModel
        )
        return cls(
            FeatureSpec(metadata["features"], encodings),
            model_class.load(files.join(model_dir, "trees")),
        )


def fit_regressor(
    df: DataFrame, target_col: str, feature_spec: FeatureSpec, boosting: BoostingParams
) -> BoostedModel:
    """Fit a gradient-boosted regressor with squared error loss."""
    return _fit(GBTRegressor(), df, target_col, feature_spec, boosting)


def fit_classifier(
    df: DataFrame, label_col: str, feature_spec: FeatureSpec, boosting: BoostingParams
) -> BoostedModel:
    """Fit a gradient-boosted classifier that predicts the probability of a boolean label."""
    return _fit(GBTClassifier(), df, label_col, feature_spec, boosting)


def _fit(
    estimator: GBTRegressor | GBTClassifier,
    df: DataFrame,
    label_col: str,
    feature_spec: FeatureSpec,
    boosting: BoostingParams,
) -> BoostedModel:
    estimator.setParams(
        maxDepth=boosting.depth,
        maxIter=boosting.trees,
        stepSize=boosting.learning_rate,
        maxBins=boosting.bins,
        weightCol="weight",
        seed=SEED,
    )
    return BoostedModel(
        feature_spec,
        estimator.fit(_deduplicate_with_weights(df, label_col, feature_spec)),
    )


def _deduplicate_with_weights(
    df: DataFrame, label_col: str, feature_spec: FeatureSpec
) -> DataFrame:
    """Deduplicate training rows and weight each by its count, since boosting scans them hundreds of times."""
    examples_df = df.select(
        *feature_spec.numbers(), F.col(label_col).cast("double").alias("label")
    )
    weighted_df, num_rows = materialize_counted(
        examples_df.groupBy(*examples_df.columns).agg(row_count().alias("weight"))
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, math.ceil(num_rows / MIN_ROWS_PER_TASK)),
        math.ceil(num_rows / MAX_ROWS_PER_TASK),
    )
    # A deterministic row order makes training reproducible regardless of input partitioning.
    repartitioned_df = weighted_df.repartition(
        num_partitions, *examples_df.columns
    ).sortWithinPartitions(*examples_df.columns)
    return materialize(
        repartitioned_df.select(
            array_to_vector(F.array(*feature_spec.features)).alias("features"),
            "label",
            "weight",
        )
    )
