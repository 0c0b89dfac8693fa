"""Forecasts of unseen days, the walk-forward test and the drift report; models are kept small."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dailycast.operators import model as gbt
from dailycast.operators.drift import feature_distances
from dailycast.plans import backfill, forecast, training
from dailycast.plans.common import clean_daily
from dailycast.sources.store import Warehouse, read_keyed


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setitem(gbt.GBT_PARAMS, "maxIter", 3)


def test_distances_of_small_groups(spark):
    train = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 5)], "a int, b int")
    new = spark.createDataFrame([(3, 9), (4, 9)], "a int, b int")
    got = {r[0]: tuple(r)[1:] for r in feature_distances(train, new, ["a", "b"]).collect()}
    # Half of the training rows lie at 2 or below in a, none of the new ones; in b the ranges are apart.
    assert got == {"a": (4, 2, 2.5, 3.5, 0.5), "b": (4, 2, 5.0, 9.0, 1.0)}
    none = feature_distances(train, new.limit(0), ["a"]).first()
    assert tuple(none) == ("a", 4, 0, 2.5, None, None)
    assert tuple(feature_distances(train.limit(0), new.limit(0), ["a"]).first()) == ("a", 0, 0, None, None, None)


def test_forecast_of_an_unseen_day(spark, small_dir):
    rows = forecast.next_day_forecast(spark, small_dir, forecast_day="2026-06-15").collect()
    city = [r for r in rows if r["shelter_id"] is None]
    shelters = [r for r in rows if r["shelter_id"] is not None]
    assert len(city) == 1 and shelters
    for name in ("predicted_children", "children_lag_1", "children_lag_7"):
        assert city[0][name] == sum(r[name] for r in shelters)
    assert city[0]["last_observed"] == max(r["last_observed"] for r in shelters)
    daily = clean_daily(spark, small_dir).where(F.col("date_of_census") < "2026-06-15")
    for r in shelters[:2]:
        series = daily.where(F.col("shelter_id") == r["shelter_id"]).orderBy(F.desc("date_of_census")).take(7)
        assert r["last_observed"] == series[0]["date_of_census"]
        assert r["children_lag_1"] == series[0]["total_children_in_shelter"]
        assert r["children_lag_7"] == series[6]["total_children_in_shelter"]


def test_forecast_without_open_shelters(spark, small_dir):
    only = forecast.next_day_forecast(spark, small_dir, forecast_day="1990-01-01").collect()
    assert [tuple(r) for r in only] == [(None, dt.datetime(1990, 1, 1), None, 0.0, 0.0, 0)]


def test_walk_forward_counts_and_baselines(spark, small_dir):
    rows = training.walk_forward_backtest(spark, small_dir, ("1990-01-01", "2026-07-01")).collect()
    assert [r["origin"] for r in rows] == [dt.date(2026, 7, 1)]
    features = backfill.features_in_memory(spark, small_dir)
    before, day = features.where("date_of_census < '2026-07-01'"), F.col("date_of_census")
    after = features.where((day >= "2026-07-01") & (day < "2026-10-01"))
    assert (rows[0]["n_train"], rows[0]["n_test"]) == (before.count(), after.count())
    squared = after.agg(F.avg((F.col("children_lag_1") - F.col("total_children_in_shelter")) ** 2)).first()[0]
    assert math.isclose(rows[0]["persistence_rmse"], math.sqrt(squared))
    assert math.isclose(rows[0]["rmse"], math.sqrt(rows[0]["mse"]))


def test_second_feature_version_leaves_the_first_unchanged(spark, small_dir, tmp_path):
    wh = Warehouse(str(tmp_path))
    first = backfill.feature_table_backfill(spark, small_dir, wh).collect()
    second = backfill.point_in_time_feature_version(spark, small_dir, wh)
    assert sorted(read_keyed(spark, wh.feature_version(1)).collect()) == sorted(first)
    keys = ["shelter_id", "date_of_census", "children_lag_1", "children_lag_7"]
    assert second.count() > 0
    assert second.select(keys).exceptAll(read_keyed(spark, wh.features).select(keys)).isEmpty()


def test_drift_report_has_every_feature(spark, small_dir):
    rows = forecast.feature_drift_report(spark, small_dir).collect()
    assert len(rows) == 14 and len({(r["n_train"], r["n_new"]) for r in rows}) == 1
    assert all(0 <= r["distance"] <= 1 for r in rows)
    # New rows all lie in the last months, after most training rows.
    assert {r["feature"]: r["distance"] for r in rows}["year"] > 0.5


@pytest.mark.parametrize("job", [training.feature_table_scoring, forecast.forecast_intervals])
def test_feature_rows_are_derived_once_for_fit_and_scores(spark, small_dir, monkeypatch, job):
    derived = []
    monkeypatch.setattr(
        training, "features_in_memory", lambda *args: derived.append(args) or backfill.features_in_memory(*args)
    )
    assert job(spark, small_dir, Warehouse.fresh(spark)).count()
    assert len(derived) == 1
