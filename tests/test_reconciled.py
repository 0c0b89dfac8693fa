"""Forecasts that add up: a small case solved as a linear system, and the job on small models."""

from __future__ import annotations

import numpy as np
import pytest

from dailycast.operators import model as gbt
from dailycast.operators.reconcile import reconcile
from dailycast.plans import forecast


def solved(shelters, boroughs, city):
    """The shelters' values by weighted least squares over all series with a base."""
    names = [b for b, *_ in boroughs]
    rows, values, weights = [], [], []
    for i, (_, _, base, variance) in enumerate(shelters):
        rows.append([float(i == j) for j in range(len(shelters))])
        values.append(base)
        weights.append(variance ** -0.5)
    totals = [([float(s[0] == name) for s in shelters], b, v) for name, (_, b, v) in zip(names, boroughs)]
    for members, base, variance in [*totals, ([1.0] * len(shelters), *city)]:
        if base is not None:
            rows.append(members)
            values.append(base)
            weights.append(variance ** -0.5)
    w = np.array(weights)
    return np.linalg.lstsq(np.array(rows) * w[:, None], np.array(values) * w, rcond=None)[0]


@pytest.mark.parametrize("city", [(70.0, 9.0), (None, 1.0)])
def test_small_case_is_the_least_squares_solution(spark, city):
    shelters = [("bronx", 1, 10.0, 1.0), ("bronx", 2, 20.0, 4.0), (None, 3, 5.0, 2.0), ("queens", 4, 8.0, 1.5)]
    boroughs = [("bronx", 36.0, 2.0), (None, 4.0, 1.0), ("queens", None, 1.0)]
    got = reconcile(
        spark.createDataFrame(shelters, "borough string, shelter_id bigint, base double, variance double"),
        spark.createDataFrame(boroughs, "borough string, base double, variance double"),
        spark.createDataFrame([city], "base double, variance double"),
    ).collect()
    want = solved(shelters, boroughs, city)
    value = {(r["level"], r["borough"], r["shelter_id"]): r["reconciled"] for r in got}
    assert len(got) == len(value) == 8
    for (borough, shelter, *_), expected in zip(shelters, want):
        assert value["shelter", borough, shelter] == pytest.approx(expected)
    for borough, *_ in boroughs:
        members = [x for s, x in zip(shelters, want) if s[0] == borough]
        assert value["borough", borough, None] == pytest.approx(sum(members))
    assert value["city", None, None] == pytest.approx(sum(want))


def test_levels_of_a_forecast_agree(spark, small_dir, monkeypatch):
    monkeypatch.setitem(gbt.GBT_PARAMS, "maxIter", 3)
    rows = forecast.reconciled_forecasts(spark, small_dir, forecast_day="2026-06-15").collect()
    at = {level: [r for r in rows if r["level"] == level] for level in ("shelter", "borough", "city")}
    assert len(at["city"]) == 1 and at["city"][0]["base"] is not None and len(at["shelter"]) > 1
    assert all(r["variance"] >= 1 for r in rows)
    for borough in at["borough"]:
        members = [r["reconciled"] for r in at["shelter"] if r["borough"] == borough["borough"]]
        assert borough["reconciled"] == pytest.approx(sum(members))
    assert at["city"][0]["reconciled"] == pytest.approx(sum(r["reconciled"] for r in at["borough"]))
    none = forecast.reconciled_forecasts(spark, small_dir, forecast_day="1990-01-01").collect()
    assert [tuple(r) for r in none] == [("city", None, None, None, 1.0, 0.0)]
