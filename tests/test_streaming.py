"""Stream jobs over small landed files built here: stream equals batch, restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt


from dailycast.columns import COUNTS
from dailycast.operators.ingest import validate_feed
from dailycast.sources.store import Warehouse
from dailycast.sources.tables import CENSUS_FEED
from dailycast.streaming.feed_stream import update_stream, validate_stream
from dailycast.streaming.forecast_stream import latest_forecast_stream
from tests.test_semantics import day, series_rows


def feed_text(rows, fetched, prefix):
    """Made-up landed API records (all text) from daily rows."""
    out = []
    for i, row in enumerate(rows):
        shelter, when, *counts = row
        out.append(
            (f"{prefix}{i}", f" {shelter} ", when.strftime("%Y-%m-%dT00:00:00.000"),
             *[None if c is None else f"{c:,}" for c in counts], fetched)
        )
    return out


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_validate_stream_resumes_without_loss_or_repeat(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    landing = str(tmp_path / "landing")
    first = feed_text(series_rows([1, 2]), dt.datetime(2024, 6, 1), "a")
    bad = [("bad", "x", "2024-01-01", *["1"] * len(COUNTS), dt.datetime(2024, 6, 1))]
    land(spark, first + bad, CENSUS_FEED, landing)
    validate_stream(spark, landing, wh)
    again = first[:1] + feed_text(series_rows([3]), dt.datetime(2024, 6, 2), "b")
    land(spark, again, CENSUS_FEED, landing)
    got = validate_stream(spark, landing, wh).collect()
    everything = spark.createDataFrame(first + bad + again, CENSUS_FEED)
    want = validate_feed(everything).clean.collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert sorted(r["record_key"] for r in got) == ["a0", "a1", "b0"]


def test_stream_reads_with_declared_schema(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, feed_text(series_rows([1]), dt.datetime(2024, 6, 1), "a"), CENSUS_FEED, landing)
    from dailycast.streaming.feed_stream import feed_stream

    stream = feed_stream(spark, landing)
    assert stream.isStreaming
    assert [f.name for f in stream.schema.fields] == [f.name for f in CENSUS_FEED.fields]
