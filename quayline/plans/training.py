"""Retrain and register all four models, and run batch scoring with the registered models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.ml import anomalies, classifiers, features, forecast
from quayline.ml.registry import Registry, TrainingRun
from quayline.operators.combine import union_by_name
from quayline.operators.concurrency import map_concurrently, run_concurrently
from quayline.sources import files
from quayline.sources.reports import write_summary
from quayline.sources.stored import StoredTable
from quayline.sources.tables import open_tables
from quayline.sources.workspace import resolve_output_dir, materialize


@dataclass(frozen=True)
class ModelJob:
    """A model's feature builder, input tables and training function, plus SQL expressions for its score keys."""

    build_features: Callable[..., DataFrame]
    tables: Sequence[str]
    train: Callable[[DataFrame], TrainingRun]
    entity: str
    period: str = "'all'"


MODEL_JOBS = {
    forecast.MODEL_ID: ModelJob(
        lambda orders_df, products_df: features.build_demand_series(
            orders_df, products_df
        ).drop("orders"),
        ("fact_orders", "dim_product"),
        forecast.train_forecast,
        entity="category_name",
        period="week_start",
    ),
    anomalies.MODEL_ID: ModelJob(
        features.warehouse_weeks,
        ("fact_orders",),
        anomalies.train_anomaly,
        entity="coalesce(CAST(warehouse_key AS STRING), 'none')",
        period="week_start",
    ),
    classifiers.CHURN_MODEL_ID: ModelJob(
        features.customer_features,
        ("fact_orders", "dim_customer"),
        partial(classifiers.train_churn, show_leak=False),
        entity="customer_key",
    ),
    classifiers.STOCKOUT_MODEL_ID: ModelJob(
        features.product_features,
        ("fact_inventory", "dim_product"),
        classifiers.train_stockout,
        entity="product_key",
    ),
}


def model_training_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain and register the demand, anomaly, churn and stockout models at ``out_dir``; return registry entries."""
    registry = Registry(spark, resolve_output_dir(spark, "models", out_dir))
    train_models(registry, build_feature_tables(spark, open_tables(spark, data_dir)))
    return registry.entries()


def model_batch_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all four feature tables with the models registered at ``out_dir``, and store the scores there.

    Unregistered models are trained first; registered models are not retrained.
    """
    registry = Registry(spark, resolve_output_dir(spark, "models", out_dir))
    feature_tables = build_feature_tables(spark, open_tables(spark, data_dir))
    registered_ids = registry.model_ids()
    train_models(
        registry,
        {
            model_id: features_df
            for model_id, features_df in feature_tables.items()
            if model_id not in registered_ids
        },
    )
    scores_table = StoredTable(spark, files.join(registry.folder, "scores"))
    scores_table.replace(score_tables(registry, feature_tables))
    return scores_table.read()


def build_feature_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build and materialize each model's feature table, keyed by model ID."""

    def build(job: ModelJob) -> DataFrame:
        return materialize(job.build_features(*(tables[name] for name in job.tables)))

    return dict(zip(MODEL_JOBS, map_concurrently(spark, build, MODEL_JOBS.values())))


def train_models(registry: Registry, feature_tables: Mapping[str, DataFrame]) -> None:
    """Train and register the models in ``feature_tables`` concurrently, and report demand input drift."""

    def train(model_id: str) -> None:
        registry.register(MODEL_JOBS[model_id].train(feature_tables[model_id]))

    def report_drift() -> None:
        if forecast.MODEL_ID in feature_tables:
            write_summary(
                forecast.compute_input_drift(feature_tables[forecast.MODEL_ID]),
                files.join(registry.folder, "drift.json"),
            )

    run_concurrently(
        registry.spark,
        *(partial(train, model_id) for model_id in feature_tables),
        report_drift,
    )


def score_tables(
    registry: Registry, feature_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Score each table with its registered model, returning one row per ``model_id``, ``entity`` and ``period``.

    Raises ``KeyError`` for an unregistered model ID. Scores are null for models with insufficient training data.
    """

    def score(model_id: str) -> DataFrame:
        model = registry.load(model_id)
        features_df = feature_tables[model_id]
        scored_df = (
            model.score(features_df, "score")
            if model
            else features_df.withColumn("score", F.lit(None).cast("double"))
        )
        job = MODEL_JOBS[model_id]
        return scored_df.select(
            F.lit(model_id).alias("model_id"),
            F.expr(job.entity).cast("string").alias("entity"),
            F.expr(job.period).cast("string").alias("period"),
            "score",
        )

    return union_by_name(map_concurrently(registry.spark, score, feature_tables))
