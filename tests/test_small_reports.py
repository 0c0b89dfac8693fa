"""Reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from dailycast.columns import COUNTS
from dailycast.operators import model as gbt
from dailycast.plans import  training
from dailycast.sources import tables


def day(k: int) -> dt.datetime:
    return dt.datetime(2025, 3, k)


def census_row(record, shelter, k, children):
    """An export row whose other counts are all 50."""
    counts = [children if c == "total_children_in_shelter" else 50 for c in COUNTS]
    return (record, shelter, "P", day(k).strftime("%m/%d/%Y"), *counts, None, day(28))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Shelters 1 and 2 in the Bronx and 3 in Queens; six census days; a log of two model versions."""
    folder = str(tmp_path_factory.mktemp("tables"))
    opened = dt.date(2020, 1, 1)
    boroughs = {1: "Bronx ", 2: "BRONX", 3: "Queens"}
    feed_counts = {c: "50" for c in COUNTS}
    rows = {
        "shelter_census": [
            census_row(1, 1, 1, 10), census_row(2, 2, 1, 20), census_row(3, 3, 1, 5),
            census_row(4, 1, 2, 12), census_row(5, 1, 3, 13), census_row(6, 1, 3, 14), census_row(7, 3, 4, 6),
        ],
        "shelters": [
            (i, f"S{i}", "P", b, "Adult Families", 10, opened, None, day(1)) for i, b in boroughs.items()
        ],
        "prediction_log": [
            (1, day(1), 11, 10, 1, day(1)), (1, day(1), 14, 10, 2, day(2)),
            (1, day(2), 15, 12, 1, day(2)), (1, day(2), 11, 12, 2, day(3)),
            (2, day(1), 30, None, 1, day(1)), (3, day(2), 9, None, 1, day(2)),
        ],
        "census_feed": [
            ("same", "1", "2025-03-01", *(feed_counts | {"total_children_in_shelter": "10"}).values(), day(9)),
            ("other", "1", "2025-03-02", *(feed_counts | {"total_children_in_shelter": "99"}).values(), day(9)),
            ("gap", "3", "2025-03-02", *feed_counts.values(), day(9)),
            ("new", "3", "2025-03-05", *feed_counts.values(), day(9)),
        ],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, tables.SCHEMAS[name]).write.parquet(tables.table_path(folder, name))
    return folder


def test_changed_tables_get_a_registry_of_their_own(spark, data_dir, tmp_path):
    folder = str(tmp_path)
    for name in ("shelter_census", "econ_forecasts"):
        source = spark.createDataFrame([], tables.SCHEMAS[name])
        source.coalesce(1).write.parquet(tables.table_path(folder, name))
    before = training.registry(spark, folder)
    assert training.registry(spark, folder) == before
    tables.census(spark, data_dir).write.mode("append").parquet(tables.table_path(folder, "shelter_census"))
    assert training.registry(spark, folder) != before


def test_citywide_model_is_measured_on_the_latest_fifth(spark, small_dir, monkeypatch):
    monkeypatch.setitem(gbt.GBT_PARAMS, "maxIter", 3)
    got = training.citywide_model_train(spark, small_dir).first()
    assert got["n_test"] == math.ceil((got["n_train"] + got["n_test"]) / 5)
    assert got["mae"] <= got["rmse"] and math.isclose(got["rmse"] ** 2, got["mse"])
