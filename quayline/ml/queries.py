"""Feature and model queries over a directory of extracts. Models, run logs and reports are written to ``out_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.ml import anomalies, classifiers, features, forecast
from quayline.ml.registry import Registry, TrainingRun
from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.reports import write_snapshot, write_summary
from quayline.sources.tables import open_tables, read_table
from quayline.sources.workspace import resolve_output_dir

_FORECAST_ERRORS_SCHEMA = (
    "train_rows bigint, test_rows bigint, naive_mae double, mae double, rmse double, mape_pct double, "
    "wape_pct double, lift_pct double"
)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly demand per category with the lag features used by the demand model."""
    tables = open_tables(spark, data_dir)
    return features.build_demand_series(tables["fact_orders"], tables["dim_product"])


def demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and register the demand model, and return predictions for the most recent (holdout) weeks."""
    return _register_run(
        spark, forecast.train_forecast(demand_features(spark, data_dir)), out_dir
    )


def forecast_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the demand model's holdout errors and its lift over a naive previous-week baseline.

    Reuses the metrics of a run registered at ``out_dir`` for the same demand series; otherwise trains a new model.
    """
    output_dir = resolve_output_dir(spark, "forecast_evaluation", out_dir)
    demand_df = demand_features(spark, data_dir)
    metrics_by_hash = {
        run["parameters"].get("data"): run["metrics"]
        for run in Registry(spark, output_dir).runs(forecast.MODEL_ID)
    }
    metrics = (
        metrics_by_hash and metrics_by_hash.get(forecast.series_hash(demand_df))
    ) or forecast.train_forecast(demand_df).metrics
    return write_summary(
        literal_frame(spark, [metrics], _FORECAST_ERRORS_SCHEMA),
        files.join(output_dir, "forecast_errors.json"),
    )


def forecast_feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the feature importances of the demand model registered at ``out_dir``, training one if none exists."""
    registry = Registry(spark, resolve_output_dir(spark, "models", out_dir))
    if forecast.MODEL_ID in registry.model_ids():
        return forecast.rank_feature_importances(
            spark, registry.load(forecast.MODEL_ID)
        )
    return forecast.rank_feature_importances(
        spark, forecast.train_forecast(demand_features(spark, data_dir)).model
    )


def feature_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report drift in the demand model's features between the first and second half of the history."""
    drift_df = forecast.compute_input_drift(demand_features(spark, data_dir))
    return write_summary(
        drift_df,
        files.join(resolve_output_dir(spark, "feature_drift", out_dir), "drift.json"),
    )


def service_anomaly_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all warehouse weeks, register the model, export the scores as CSV and report the top anomalies."""
    output_dir = resolve_output_dir(spark, "service_anomalies", out_dir)
    run = anomalies.train_anomaly(
        features.warehouse_weeks(read_table(spark, data_dir, "fact_orders"))
    )
    write_summary(
        anomalies.get_top_anomalies(run.scored),
        files.join(output_dir, "top_anomalies.json"),
    )
    return write_snapshot(
        _register_run(spark, run, output_dir),
        files.join(output_dir, "anomaly_scores"),
        "csv",
    )


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's features and 180-day inactivity label."""
    tables = open_tables(spark, data_dir)
    return features.customer_features(tables["fact_orders"], tables["dim_customer"])


def churn_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and register the churn model and score every customer, with a target-leakage model for comparison."""
    return _register_run(
        spark, classifiers.train_churn(churn_features(spark, data_dir)), out_dir
    )


def stockout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's features and high-risk label."""
    return _load_product_features(spark, data_dir).drop("abc_class")


def stockout_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and register the stockout-risk model and score every product."""
    return _register_run(
        spark,
        classifiers.train_stockout(_load_product_features(spark, data_dir)),
        out_dir,
    )


def _load_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return features.product_features(tables["fact_inventory"], tables["dim_product"])


def _register_run(
    spark: SparkSession, run: TrainingRun, out_dir: str | None
) -> DataFrame:
    Registry(spark, resolve_output_dir(spark, "models", out_dir)).register(run)
    return run.scored
