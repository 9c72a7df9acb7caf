"""Weekly demand forecasting, evaluated on the latest weeks against a naive previous-week baseline."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.functions.core import round_to_cents, content_hash, ratio, row_count
from quayline.ml.boosting import (
    BoostedModel,
    BoostingParams,
    LabelEncoding,
    FeatureSpec,
    fit_regressor,
)
from quayline.ml.features import collect_sorted_distinct
from quayline.ml.registry import TrainingRun
from quayline.operators.drift import population_stability_index
from quayline.sources.literals import literal_frame
from quayline.sources.workspace import materialize, materialize_counted

MODEL_ID = "demand_forecast_v1"
FEATURES = ("lag1", "lag2", "lag4", "roll4", "week_of_year", "month_number", "cat_code")
BOOSTING = BoostingParams(depth=4, trees=120, learning_rate=0.08)


def holdout_length(weeks: int) -> int:
    """Return the holdout size in weeks: 16 if the history exceeds 20 weeks, otherwise a fifth of it (minimum 4)."""
    return 16 if weeks > 20 else max(4, weeks // 5)


def train_forecast(
    series: DataFrame, boosting: BoostingParams = BOOSTING
) -> TrainingRun:
    """Train on ``build_demand_series`` output, holding out the latest weeks. Only the holdout is scored."""
    # Order counts are by far the most expensive column to compute, and the model does not use them.
    series, num_rows = materialize_counted(series.drop("orders"))
    weeks, categories = series.agg(
        collect_sorted_distinct("week_start"), collect_sorted_distinct("category_name")
    ).first()
    in_holdout = F.col("week_start").isin(weeks[-holdout_length(len(weeks)) :])
    train_df = series.where(~in_holdout)
    holdout_df = series.where(in_holdout)
    num_train_rows = train_df.count()

    if num_train_rows:
        feature_spec = FeatureSpec(
            FEATURES, {"cat_code": LabelEncoding("category_name", categories)}
        )
        model = fit_regressor(train_df, "units", feature_spec, boosting)
        predictions_df = model.score(holdout_df, "predicted_units")
    else:
        model = None
        predictions_df = holdout_df.withColumn(
            "predicted_units", F.lit(None).cast("double")
        )
    eval_df = predictions_df.selectExpr(
        "category_name", "week_start", "units", "lag1 AS naive_units", "predicted_units"
    )
    metrics = {
        "train_rows": num_train_rows,
        **forecast_errors(eval_df).first().asDict(),
    }
    parameters = {
        **asdict(boosting),
        "holdout_weeks": holdout_length(len(weeks)),
        "data": series_hash(series),
    }
    return TrainingRun(
        MODEL_ID,
        model,
        num_rows,
        parameters,
        metrics,
        "mae",
        eval_df if model else eval_df.limit(0),
    )


def series_hash(series: DataFrame) -> str:
    """Return a content hash identifying the demand data used by a training run."""
    demand_df = series.select("category_name", "week_start", "units", *FEATURES[:-1])
    return demand_df.agg(content_hash(demand_df)).first()[0]


def forecast_errors(eval_df: DataFrame) -> DataFrame:
    """Return one row of error metrics for ``predicted_units`` against ``units``, with the lift over ``naive_units``."""
    abs_error = F.abs(F.col("units") - F.col("predicted_units"))
    abs_actual = F.abs("units")
    naive_mae = F.avg(F.abs(F.col("units") - F.col("naive_units")))
    return eval_df.agg(
        row_count().alias("test_rows"),
        naive_mae.alias("naive_mae"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        (100 * F.avg(abs_error / F.greatest(abs_actual, F.lit(1)))).alias("mape_pct"),
        (100 * F.sum(abs_error) / F.greatest(F.sum(abs_actual), F.lit(1))).alias(
            "wape_pct"
        ),
        (100 * (1 - ratio(F.avg(abs_error), naive_mae))).alias("lift_pct"),
    )


def rank_feature_importances(
    spark: SparkSession, model: BoostedModel | None
) -> DataFrame:
    """Rank the demand model's features by descending importance. All importances are zero if ``model`` is None."""
    importances = model.importances() if model else dict.fromkeys(FEATURES, 0.0)
    sorted_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    rows = (
        {"feature": name, "importance": importances[name], "rank": rank}
        for rank, name in enumerate(sorted_features, 1)
    )
    return literal_frame(spark, rows, "feature string, importance double, rank int")


def compute_input_drift(series: DataFrame) -> DataFrame:
    """Compute drift (PSI) in units, revenue and ``lag1`` between the two halves of ``build_demand_series`` output."""
    series = materialize(
        series.select(
            "week_start", "units", round_to_cents("revenue").alias("revenue"), "lag1"
        )
    )
    middle_week_df = series.agg(
        collect_sorted_distinct("week_start").alias("weeks")
    ).selectExpr("get(weeks, CAST(size(weeks) DIV 2 AS INT))")
    return population_stability_index(
        series,
        ["units", "revenue", "lag1"],
        F.col("week_start") > middle_week_df.scalar(),
    )
