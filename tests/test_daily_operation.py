"""One warehouse through its daily life: failed writes, stopped runs, its own model, forecasts and reports."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dailycast.columns import DAY, SHELTER
from dailycast.operators import model as gbt
from dailycast.plans import  forecast
from dailycast.plans.backfill import store_clean_census
from dailycast.sources import store
from dailycast.sources.store import Warehouse, read_keyed, upsert
from tests.test_reruns import export_rows, rows_of


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setitem(gbt.GBT_PARAMS, "maxIter", 3)


def test_a_failed_backfill_write_loses_no_day(spark, tmp_path, monkeypatch):
    wh = Warehouse(str(tmp_path))
    store_clean_census(spark, "", wh, raw=export_rows(spark, range(15)))
    first = read_keyed(spark, wh.daily).orderBy(DAY).limit(1)
    upsert(spark, first.withColumn(DAY, F.lit(dt.datetime(2024, 5, 1))), wh.daily, [SHELTER, DAY])
    before = rows_of(read_keyed(spark, wh.daily))
    written = store.write_partitions
    broken = lambda df, path, *by: written(df.where(F.raise_error(F.lit("disk full")).isNull()), path, *by)
    with monkeypatch.context() as patch:
        patch.setattr(store, "write_partitions", broken)
        with pytest.raises(Exception, match="disk full"):
            store_clean_census(spark, "", wh, raw=export_rows(spark, range(15)))
    assert rows_of(read_keyed(spark, wh.daily)) == before and len(before) == 16
    store_clean_census(spark, "", wh, raw=export_rows(spark, range(15)))
    assert rows_of(read_keyed(spark, wh.daily)) == before


def test_forecast_days_feed_the_days_after_them(spark, small_dir):
    one = {r[SHELTER]: r for r in forecast.next_day_forecast(spark, small_dir).collect()}
    rows = forecast.multi_day_forecast(spark, small_dir, n_days=9).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r[DAY].day, {})[r[SHELTER]] = r
    assert sorted(by_day) == list(range(1, 10)) and by_day[1].keys() == one.keys()
    for shelter, r in by_day[1].items():
        assert [r[c] for c in ("children_lag_1", "children_lag_7", "predicted_children")] == [
            one[shelter][c] for c in ("children_lag_1", "children_lag_7", "predicted_children")
        ]
    for day in range(2, 10):
        for shelter in by_day[day].keys() - {None}:
            assert by_day[day][shelter]["children_lag_1"] == by_day[day - 1][shelter]["predicted_children"]
            if day > 7:
                assert by_day[day][shelter]["children_lag_7"] == by_day[day - 7][shelter]["predicted_children"]
        shelters = [r for s, r in by_day[day].items() if s is not None]
        assert by_day[day][None]["predicted_children"] == sum(r["predicted_children"] for r in shelters)


def test_margins_by_hand(spark):
    rows = [(1, float(e)) for e in range(1, 20)] + [(2, float(e)) for e in range(8)]
    errors = spark.createDataFrame(rows, f"{SHELTER} int, error double")
    # 90 * 20 / 100 = 18 of 19 errors; 90 * 9 / 100 = 8.1, so 9 of 8, which is none.
    assert rows_of(forecast.error_margins(errors, 90)) == [(1, 19, 18.0), (2, 8, None)]
    assert rows_of(forecast.error_margins(errors, 50)) == [(1, 19, 10.0), (2, 8, 4.0)]


def test_intervals_hold_most_counts(spark, small_dir):
    rows = forecast.forecast_intervals(spark, small_dir).collect()
    inside = [r["lower"] <= r["total_children_in_shelter"] <= r["upper"] for r in rows if r["lower"] is not None]
    assert len(inside) > 0 and sum(inside) > 0.7 * len(inside)
    widths = {}
    for r in rows:
        if r["lower"] is not None:
            width = widths.setdefault(r[SHELTER], r["upper"] - r["lower"])
            assert math.isclose(width, r["upper"] - r["lower"], abs_tol=1e-6)
