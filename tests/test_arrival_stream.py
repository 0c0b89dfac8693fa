"""Totals published from the running feed equal those of all records, whatever the order of arrival."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dailycast.plans.feed_sql import ARRIVAL_TOTALS_SQL
from dailycast.sources import tables
from dailycast.sources.store import Warehouse, read_keyed
from dailycast.streaming.arrival_stream import arrival_totals_stream
from tests.conftest import duck, normalise


@pytest.mark.parametrize("which,first_half", [("small_dir", "early"), ("odd_dir", "late"), ("odd_dir", "mixed")])
def test_order_and_restarts_change_nothing(spark, request, which, first_half, tmp_path):
    data_dir, wh, landing = request.getfixturevalue(which), Warehouse(str(tmp_path / "wh")), str(tmp_path / "feed")
    feed = tables.feed(spark, data_dir)
    middle = feed.agg(F.expr("timestamp_micros(cast(avg(unix_micros(fetched_at)) AS bigint))")).first()[0]
    early = F.col("fetched_at") <= F.lit(middle)
    first = {"early": early, "late": ~early, "mixed": F.crc32("record_key") % 2 == 0}[first_half]
    feed.where(first).coalesce(1).write.mode("append").parquet(landing)
    part = arrival_totals_stream(spark, landing, wh)
    assert not part.isEmpty()
    published = {r["date_of_census"]: r for r in read_keyed(spark, wh.table("arrival_totals")).collect()}
    feed.where(~first).coalesce(1).write.mode("append").parquet(landing)
    got = arrival_totals_stream(spark, landing, wh).collect()
    assert normalise(got) == normalise(duck(data_dir).execute(ARRIVAL_TOTALS_SQL).fetchall())
    if first_half == "early":
        # Later records leave the totals of published days alone and only add to the late ones.
        after = {r["date_of_census"]: r for r in got}
        assert published and all(after[d][:5] == r[:5] and after[d]["n_late"] >= r["n_late"] for d, r in published.items())
