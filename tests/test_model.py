"""The regressor on a learnable made-up series: it beats the mean, reloads exactly, explains itself."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dailycast.columns import COUNTS, TARGET
from dailycast.operators import model as gbt
from dailycast.operators.features import feature_rows, model_features
from dailycast.operators.holdout import holdout_split
from tests.test_semantics import DAILY_SCHEMA


def learnable_rows():
    """Five made-up series of 730 days with a yearly cycle, a weekend bump and a small repeating term."""
    rows = []
    start = dt.datetime(2022, 1, 1)
    for s in range(5):
        for t in range(730):
            when = start + dt.timedelta(days=t)
            weekend = 1 if when.weekday() >= 5 else 0
            target = round(1000 + 100 * s + 80 * math.sin(2 * math.pi * t / 365) + 20 * weekend + (7 * t + 3 * s) % 5)
            counts = {c: target // 2 + s for c in COUNTS}
            counts[TARGET] = target
            rows.append((s, when, *[counts[c] for c in COUNTS]))
    return rows


@pytest.fixture(scope="module")
def fitted(spark):
    daily = spark.createDataFrame(learnable_rows(), DAILY_SCHEMA)
    dim = spark.createDataFrame([(y, 100.0 + y) for y in (2022, 2023)], "join_year int, indicator double")
    split = holdout_split(feature_rows(daily, dim)).checkpoint()
    features = model_features(["indicator"])
    model = gbt.fit(split.where("split = 'train'"), features)
    return split, features, model


def test_model_beats_the_training_mean(fitted):
    split, _, model = fitted
    test = gbt.score(model, split.where("split = 'test'"))
    train_mean = split.where("split = 'train'").agg(F.avg(TARGET)).first()[0]
    m = test.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col(TARGET)) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col(TARGET)) ** 2)).alias("baseline"),
    ).first()
    assert m["rmse"] < m["baseline"]


def test_importances_are_a_distribution_led_by_a_lag(fitted):
    _, features, model = fitted
    scores = dict(gbt.importances(model))
    assert list(scores) == features
    assert all(v >= 0 for v in scores.values())
    assert math.isclose(sum(scores.values()), 1.0, rel_tol=1e-9)
    assert max(scores, key=scores.get).endswith(("_lag_1", "_lag_7"))


def test_saved_model_scores_exactly_like_the_fitted_one(fitted, tmp_path):
    split, _, model = fitted
    path = str(tmp_path / "model")
    gbt.save(model, path)
    reloaded = gbt.load(path)
    test = split.where("split = 'test'")
    a = gbt.score(model, test, "a")
    both = gbt.score(reloaded, a, "b")
    assert both.where(F.col("a") != F.col("b")).count() == 0


def test_metrics_agree_with_regression_evaluator(fitted):
    from pyspark.ml.evaluation import RegressionEvaluator

    from dailycast.operators.metrics import error_metrics

    split, _, model = fitted
    scored = gbt.score(model, split.where("split = 'test'")).withColumn("label", F.col(TARGET).cast("double"))
    ours = error_metrics(scored, F.col("prediction") - F.col(TARGET)).first()
    for name in ("rmse", "mae", "mse"):
        theirs = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName=name).evaluate(scored)
        assert math.isclose(ours[name], theirs, rel_tol=1e-9)
