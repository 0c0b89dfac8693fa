"""Model jobs on the small tables, checked by their laws rather than by fixed values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dailycast.operators import model as gbt
from dailycast.plans import training
from dailycast.sources.store import Warehouse


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    wh = Warehouse(str(tmp_path_factory.mktemp("registry")))
    result = training.model_train_evaluate(spark, small_dir, wh).first()
    return wh, result


def test_model_beats_training_mean(spark, small_dir, trained):
    _, result = trained
    baseline = training.mean_baseline_metrics(spark, small_dir).first()
    assert result["n_test"] == baseline["n_test"]
    assert result["rmse"] < baseline["rmse"]
    assert math.isclose(result["rmse"], math.sqrt(result["mse"]))


def test_split_sizes_match_the_holdout(spark, small_dir, trained):
    _, result = trained
    counts = training.split_row_counts(spark, small_dir).where(F.col("shelter_id").isNull()).first()
    assert (result["n_train"], result["n_test"]) == (counts["n_train"], counts["n_test"])


def test_per_shelter_errors_weight_back_to_the_overall_error(spark, small_dir, trained):
    wh, result = trained
    rows = training.per_shelter_holdout_metrics(spark, small_dir, wh).collect()
    total = sum(r["n_test"] for r in rows)
    assert total == result["n_test"]
    assert math.isclose(sum(r["n_test"] * r["mse"] for r in rows) / total, result["mse"], rel_tol=1e-9)


def test_backtest_reproduces_reported_test_error(spark, small_dir, trained):
    wh, result = trained
    scored = training.feature_table_scoring(spark, small_dir, wh)
    test = scored.where("split = 'test'")
    mse = test.agg(F.avg((F.col("prediction") - F.col("total_children_in_shelter")) ** 2)).first()[0]
    assert math.isclose(mse, result["mse"], rel_tol=1e-9)
    assert scored.count() == training.holdout_split(spark, small_dir).count()


def test_reloaded_model_scores_as_the_fitted_one(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setitem(gbt.GBT_PARAMS, "maxIter", 5)
    rows = training.model_reload_scoring(spark, small_dir, Warehouse(str(tmp_path)))
    assert rows.count() > 0
    assert rows.where(F.col("prediction_fitted") != F.col("prediction_reloaded")).count() == 0


def test_top_features_are_ranked_shares(spark, small_dir, trained):
    wh, _ = trained
    top = training.feature_importance_top5(spark, small_dir, wh).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    values = [r["importance"] for r in top]
    assert values == sorted(values, reverse=True) and all(0 <= v <= 1 for v in values)
    assert sum(values) <= 1 + 1e-9


def test_recording_a_run_again_replaces_its_row(spark, small_dir, tmp_path, monkeypatch):
    wh, errors = Warehouse(str(tmp_path)), []
    for trees in (2, 5):
        monkeypatch.setitem(gbt.GBT_PARAMS, "maxIter", trees)
        runs = training.model_run_log(spark, small_dir, wh).collect()
        assert [(r["name"], r["version"]) for r in runs] == [(training.MODEL_NAME, training.MODEL_VERSION)]
        errors.append(runs[0]["rmse"])
    assert errors[0] != errors[1]
    assert runs[0]["input_example"].startswith("{") and "children_lag_1" in runs[0]["input_example"]
