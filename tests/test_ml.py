import math
import random
from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest

from quayline.ml import anomalies, classifiers, forecast, queries
from quayline.ml.boosting import BoostingParams, FeatureSpec, fit_regressor
from quayline.ml.registry import Registry
from quayline.sources.literals import literal_frame
from tests.support import make_df, read_json, values, write_extracts

FIRST_MONDAY = date(2015, 1, 5)
# Small ensembles show the same behaviour as the full ones, which test_plans.py trains.
FEW_REGRESSION_TREES = replace(forecast.BOOSTING, trees=12)
FEW_CLASSIFIER_TREES = replace(classifiers.BOOSTING, trees=8)


def week_date_key(week):
    return int(f"{FIRST_MONDAY + timedelta(weeks=week):%Y%m%d}")


def write_demand_extracts(data_dir, weeks):
    """Write extracts for categories of different sizes. Demand alternates weekly, so a naive forecast does poorly."""
    rng = random.Random(1)
    lines = [
        {
            "order_date_key": week_date_key(week),
            "product_key": size,
            "quantity": size * (10 + week % 2 * 10) + noise,
        }
        for week in range(weeks)
        for size in (1, 2, 3, 4)
        for noise in [rng.randint(-1, 1)]
    ]
    invalid = [
        {"order_date_key": 20150230, "product_key": 1, "quantity": 999},
        {"order_date_key": week_date_key(0)},
    ]
    products = [
        {"product_key": key, "category_name": name}
        for key, name in enumerate(["b", "Ä", "a", None], 1)
    ]
    return write_extracts(data_dir, fact_orders=lines + invalid, dim_product=products)


def area_under_curve(labelled_scores):
    negatives = sorted(score for label, score in labelled_scores if not label)
    ranks = [
        (bisect_left(negatives, s) + bisect_right(negatives, s)) / 2
        for label, s in labelled_scores
        if label
    ]
    return sum(ranks) / len(ranks) / len(negatives)


def customers(spark, count):
    rng, rows = random.Random(7), []
    for key in range(count):
        recency = rng.randrange(400)
        tenure = max(0, round(rng.gauss(400 - recency, 90)))
        rows.append(
            (
                key,
                rng.randint(1, 9),
                rng.choice([math.nan, 5.0]),
                recency,
                tenure,
                None,
                0.5,
                recency > 180,
            )
        )
    schema = (
        "customer_key bigint, frequency bigint, monetary double, recency_days int, tenure_days int, avg_otif double, "
        "avg_late double, churned boolean"
    )
    return make_df(spark, schema, rows)


@pytest.fixture(scope="module")
def series(spark, tmp_path_factory):
    return queries.demand_features(
        spark, write_demand_extracts(tmp_path_factory.mktemp("demand"), weeks=64)
    )


@pytest.fixture(scope="module")
def demand_run(series):
    return forecast.train_forecast(series, FEW_REGRESSION_TREES)


def test_holdout_length():
    assert [forecast.holdout_length(weeks) for weeks in (3, 20, 21)] == [4, 4, 16]


def test_forecast_beats_naive_baseline_on_holdout(demand_run):
    holdout = demand_run.scored.collect()
    metrics = demand_run.metrics
    assert {row.week_start for row in holdout} == {
        FIRST_MONDAY + timedelta(weeks=week) for week in range(48, 64)
    }
    errors = np.array([abs(row.units - row.predicted_units) for row in holdout])
    units = np.array([row.units for row in holdout])
    naive = np.array([row.naive_units for row in holdout])
    assert metrics == pytest.approx(
        {
            "train_rows": 3 * 44,
            "test_rows": 3 * 16,
            "naive_mae": abs(units - naive).mean(),
            "mae": errors.mean(),
            "rmse": math.sqrt((errors**2).mean()),
            "mape_pct": 100 * (errors / units).mean(),
            "wape_pct": 100 * errors.sum() / units.sum(),
            "lift_pct": 100 * (1 - errors.mean() / abs(units - naive).mean()),
        }
    )
    assert metrics["lift_pct"] > 80


def test_training_does_not_depend_on_partitioning(series, demand_run):
    rerun = forecast.train_forecast(series.repartition(5), FEW_REGRESSION_TREES)
    assert values(rerun.scored, *rerun.scored.columns) == values(
        demand_run.scored, *rerun.scored.columns
    )


def test_feature_importance_uses_registered_model_without_retraining(
    spark, tmp_path, demand_run
):
    Registry(spark, str(tmp_path)).register(demand_run)
    ranked = queries.forecast_feature_importance(
        spark, str(tmp_path / "no data"), str(tmp_path)
    ).collect()
    assert sorted(row.feature for row in ranked) == sorted(forecast.FEATURES)
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert ranked[0].rank == 1 and ranked[0].feature in ("lag2", "lag4")


def test_forecast_is_empty_with_insufficient_history(spark, tmp_path):
    data_dir = write_demand_extracts(tmp_path, weeks=7)
    assert queries.demand_forecast(spark, data_dir).count() == 0
    metrics = queries.forecast_evaluation(spark, data_dir).first()
    assert (metrics.train_rows, metrics.test_rows, metrics.mae, metrics.wape_pct) == (
        0,
        9,
        None,
        None,
    )
    assert metrics.naive_mae > 0
    assert (
        values(queries.forecast_feature_importance(spark, data_dir), "importance")
        == [0.0] * 7
    )


def test_loaded_model_reproduces_scores_and_handles_unseen_input(
    spark, tmp_path, series, demand_run
):
    registry = Registry(spark, str(tmp_path))
    registry.register(demand_run)
    loaded = registry.load(forecast.MODEL_ID)

    def predict(model, df):
        return values(model.score(df, "score"), "week_start", "units", "score")

    assert predict(loaded, series) == predict(demand_run.model, series)
    base_df = series.drop("category_name", "lag2")
    unseen_df = base_df.selectExpr(
        "*", "'new' AS category_name", "CAST(NULL AS BIGINT) AS lag2"
    )
    assert predict(loaded, unseen_df) == predict(
        loaded, base_df.selectExpr("*", "'a' AS category_name", "0 AS lag2")
    )


def test_registry_keeps_history_and_recovers_from_interruption(
    spark, tmp_path, demand_run, stop_before_commit
):
    registry = Registry(spark, str(tmp_path))
    stop_before_commit("runs")
    with pytest.raises(InterruptedError):
        registry.register(demand_run)
    with pytest.raises(KeyError):
        registry.load(forecast.MODEL_ID)
    registry.register(demand_run)
    registry.register(demand_run)
    first, second = registry.runs(forecast.MODEL_ID)
    assert (
        first["run_id"] != second["run_id"]
        and first["parameters"]["holdout_weeks"] == 16
    )
    assert values(registry.entries(), "run_id", "metric_value") == [
        (second["run_id"], demand_run.metrics["mae"])
    ]


def test_split_is_deterministic_and_stratified(spark):
    df = customers(spark, 400)
    splits = [
        classifiers.stratified_split(data, "customer_key", "churned", 0.25)
        for data in (df, df.repartition(3))
    ]
    first, second = (
        values(split.rows, "customer_key", "churned", "in_holdout") for split in splits
    )
    assert first == second
    for label in (True, False):
        assert np.mean(
            [holdout for _, churned, holdout in first if churned == label]
        ) == pytest.approx(0.25, abs=0.005)


def test_churn_model_excludes_recency_to_avoid_target_leakage(spark):
    run = classifiers.train_churn(customers(spark, 800), FEW_CLASSIFIER_TREES)
    holdout = run.scored.where("in_holdout").collect()
    auc = area_under_curve([(row.churned, row.churn_probability) for row in holdout])
    assert run.metrics["auc_without_recency"] == pytest.approx(auc)
    assert 0.85 < auc < 0.97 and run.metrics["auc_with_recency"] > 0.99
    flagged_labels = [row.churned for row in holdout if row.churn_probability >= 0.5]
    assert run.metrics["precision"] == pytest.approx(np.mean(flagged_labels))
    assert run.metrics["recall"] == pytest.approx(
        sum(flagged_labels) / sum(row.churned for row in holdout)
    )
    assert "recency_days" not in run.model.inputs.features and run.scored.count() == 800


def test_classifier_scores_are_null_for_single_class_data(spark, tmp_path):
    keys = range(6)
    data_dir = write_extracts(
        tmp_path,
        fact_orders=[{"customer_key": key, "order_date_key": 20170101} for key in keys],
        dim_customer=[{"customer_key": key} for key in keys],
        fact_inventory=[{"product_key": key} for key in keys],
        dim_product=[{"product_key": key} for key in keys],
    )
    assert (
        values(
            queries.churn_model(spark, data_dir),
            "churn_probability",
            "leaky_probability",
        )
        == [(None, None)] * 6
    )
    assert (
        values(queries.stockout_model(spark, data_dir), "stockout_risk") == [None] * 6
    )


def test_stockout_risk_is_learned_from_stock_levels(spark):
    rng = random.Random(3)
    stock = [rng.uniform(0, 100) for _ in range(500)]
    records = [
        {
            "product_key": key,
            "avg_on_hand": units,
            "abc_class": abc_class,
            "high_risk": rng.gauss(units, 15) < 50,
        }
        for key, (units, abc_class) in enumerate(
            zip(stock, rng.choices(["A", "C", None], k=500))
        )
    ]
    feature_schema = ", ".join(
        f"{name} double" for name in classifiers.STOCKOUT_FEATURES
    )
    df = literal_frame(
        spark,
        records,
        f"product_key bigint, abc_class string, high_risk boolean, {feature_schema}",
    )
    run = classifiers.train_stockout(df, FEW_CLASSIFIER_TREES)
    holdout = run.scored.where("in_holdout").collect()
    baseline_auc = area_under_curve(
        [(row.high_risk, -stock[row.product_key]) for row in holdout]
    )
    assert (
        len(holdout) == pytest.approx(150, abs=1)
        and run.metrics["auc"] > baseline_auc - 0.05
    )


def test_disrupted_weeks_have_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(9)
    disrupted = {(30, 1), (71, None)}
    lines = []
    for week in range(100):
        for warehouse_key in (1, None):
            line_count, late_rate = (
                (90, 1.0)
                if (week, warehouse_key) in disrupted
                else (rng.randint(25, 35), 0.3)
            )
            for late in (rng.random() < late_rate for _ in range(line_count)):
                measures = {
                    "is_late": int(late),
                    "is_otif": int(not late),
                    "is_revenue": 1,
                    "net_sales": rng.random(),
                }
                lines.append(
                    {
                        "order_date_key": week_date_key(week),
                        "warehouse_key": warehouse_key,
                        **measures,
                    }
                )
    lines += [{"order_date_key": week_date_key(0), "warehouse_key": 2}] * 19
    data_dir = write_extracts(tmp_path / "in", fact_orders=lines)
    scored_df = queries.service_anomaly_detection(spark, data_dir, str(tmp_path))

    weeks = scored_df.orderBy("anomaly_score").collect()
    assert {
        ((row.week_start - FIRST_MONDAY).days // 7, row.warehouse_key)
        for row in weeks[-2:]
    } == disrupted
    assert [row.is_anomaly for row in weeks] == [False] * 190 + [True] * 10
    assert np.percentile([row.anomaly_score for row in weeks], 95) == pytest.approx(
        0, abs=1e-12
    )
    assert len(read_json(tmp_path / "top_anomalies.json")["rows"]) == 15
    (version_dir,) = (tmp_path / "anomaly_scores").iterdir()
    assert spark.read.csv(str(version_dir), header=True).columns == scored_df.columns
    rescored_df = (
        Registry(spark, str(tmp_path))
        .load(anomalies.MODEL_ID)
        .score(scored_df, "again")
    )
    assert rescored_df.where("again != anomaly_score").count() == 0


def test_identical_weeks_are_not_anomalous(spark, tmp_path):
    lines = [{"order_date_key": week_date_key(week)} for week in range(3)] * 20
    scored_df = queries.service_anomaly_detection(
        spark, write_extracts(tmp_path, fact_orders=lines)
    )
    assert values(scored_df, "anomaly_score", "is_anomaly") == [(0.0, False)] * 3


def test_features_keep_precision_and_missing_values_become_zero(spark):
    features = [None, math.nan, 1000.0, 1000.0001, 123456.789]
    df = make_df(spark, "x double, y double", zip(features, [0.0, 0.0, 1.0, 2.0, 3.0]))
    spec = FeatureSpec(["x"])
    assert values(df.select(*spec.numbers()), "x") == [0, 0, *features[2:]]
    model = fit_regressor(
        df, "y", spec, BoostingParams(depth=3, trees=1, learning_rate=1.0)
    )
    assert values(model.score(df, "predicted"), "predicted") == [0, 0, 1, 2, 3]


def test_evaluation_reuses_registered_run_only_for_same_data(
    spark, tmp_path, small_dir, sample_dir, monkeypatch
):
    run = forecast.train_forecast(
        queries.demand_features(spark, small_dir), replace(forecast.BOOSTING, trees=1)
    )
    Registry(spark, str(tmp_path)).register(run)
    monkeypatch.setattr(
        forecast, "train_forecast", lambda series: replace(run, metrics={"mae": -1.0})
    )
    errors = [
        queries.forecast_evaluation(spark, path, str(tmp_path)).first().mae
        for path in (small_dir, sample_dir)
    ]
    assert errors == [run.metrics["mae"], -1]
