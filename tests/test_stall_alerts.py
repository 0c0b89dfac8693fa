"""Alerts about silent shelters equal those of the whole feed, and no restart loses or repeats one."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dailycast.plans.backfill import prepare_warehouse
from dailycast.plans.feed_sql import STALL_ALERTS_SQL
from dailycast.sources import tables
from dailycast.sources.store import Warehouse
from dailycast.streaming.stall_stream import stall_alert_stream
from tests.conftest import duck, normalise


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_alerts_equal_those_of_the_whole_feed(spark, request, which, tmp_path):
    data_dir, wh, landing = request.getfixturevalue(which), Warehouse(str(tmp_path / "wh")), str(tmp_path / "feed")
    prepare_warehouse(spark, data_dir, wh)
    feed = tables.feed(spark, data_dir)
    middle = feed.agg(F.expr("timestamp_micros(cast(avg(unix_micros(fetched_at)) AS bigint))")).first()[0]
    for part in (F.col("fetched_at") <= F.lit(middle), F.col("fetched_at") > F.lit(middle)):
        feed.where(part).coalesce(1).write.mode("append").parquet(landing)
        got = stall_alert_stream(spark, landing, wh)
    want = duck(data_dir).execute(STALL_ALERTS_SQL).fetchall()
    assert want and normalise(got.collect()) == normalise(want)


def test_alert_falls_due_without_a_record_of_its_shelter(spark, tmp_path):
    # Records made up for this test: (hours since the start, shelter, census day).
    parts = [
        [(0, 1, 1), (0, 2, 1), (10, 1, 1), (36, 2, 2)],
        [(37, 2, 1)],
        [(40, 1, 1), (50, 1, 2), (72, 2, 2)],
        [(73, 2, 3)],
    ]
    start, wh, landing = datetime(2026, 3, 1), Warehouse(str(tmp_path / "wh")), str(tmp_path / "feed")
    schema, seen = tables.CENSUS_FEED, []
    for part in parts:
        rows = [
            {"record_key": f"{at}-{shelter}", "shelter_id": str(shelter), "date_of_census": f"2026-03-0{day}T00:00:00.000",
             "fetched_at": start + timedelta(hours=at)}
            for at, shelter, day in part
        ]
        full = [tuple(row.get(name) for name in schema.names) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(landing)
        alerts = stall_alert_stream(spark, landing, wh).collect()
        hours = lambda t: t and (t - start) / timedelta(hours=1)
        seen.append(sorted((r["shelter_id"], hours(r["stalled_since"]), hours(r["resumed_at"])) for r in alerts))
    assert seen == [[], [(1, 0, None)], [(1, 0, 50)], [(1, 0, 50), (2, 36, 73)]]
