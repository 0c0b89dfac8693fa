"""Stateful jobs run twice against one warehouse: reruns replace, replays change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailycast.plans import backfill
from dailycast.plans.backfill import store_clean_census
from dailycast.sources.store import Warehouse, read_keyed, upsert
from dailycast.sources.tables import SHELTER_CENSUS


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def warehouse(tmp_path):
    return Warehouse(str(tmp_path / "wh"))


def test_backfills_rerun_without_duplicates(spark, small_dir, warehouse):
    first = rows_of(backfill.feature_table_backfill(spark, small_dir, warehouse))
    daily_rows = rows_of(read_keyed(spark, warehouse.daily))
    second = rows_of(backfill.feature_table_backfill(spark, small_dir, warehouse))
    assert first == second
    assert rows_of(read_keyed(spark, warehouse.daily)) == daily_rows
    assert len({(r[0], r[1]) for r in second}) == len(second)


EXPORT_START = dt.datetime(2024, 3, 10)


def export_rows(spark, days, conflict=None):
    """Census export rows made up for one shelter; day ``conflict`` gets two versions loaded together."""
    rows = []
    for i in [*days, *([conflict] if conflict is not None else [])]:
        day = EXPORT_START + dt.timedelta(days=i)
        children = 100 + i + len(rows)
        counts = [children + k for k in range(7)]
        rows.append((len(rows), 1, "P", day.strftime("%m/%d/%Y"), *counts, None, dt.datetime(2024, 6, 1)))
    return spark.createDataFrame(rows, SHELTER_CENSUS)


def test_backfill_rerun_keeps_feed_days_and_drops_rejected_keys(spark, warehouse):
    store_clean_census(spark, "", warehouse, raw=export_rows(spark, range(15)))
    stored = read_keyed(spark, warehouse.daily)
    later = stored.where(F.col("date_of_census") == F.lit(EXPORT_START)).crossJoin(spark.range(15, 35))
    fed = later.withColumn("date_of_census", F.expr("date_of_census + make_dt_interval(int(id))")).drop("id")
    upsert(spark, fed, warehouse.daily, ["shelter_id", "date_of_census"])
    before = rows_of(read_keyed(spark, warehouse.daily))
    assert len(before) == 35
    store_clean_census(spark, "", warehouse, raw=export_rows(spark, range(15)))
    assert rows_of(read_keyed(spark, warehouse.daily)) == before
    store_clean_census(spark, "", warehouse, raw=export_rows(spark, range(15), conflict=8))
    days = {r["date_of_census"] for r in read_keyed(spark, warehouse.daily).collect()}
    assert len(days) == 34 and EXPORT_START + dt.timedelta(days=8) not in days
