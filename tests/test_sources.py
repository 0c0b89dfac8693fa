"""Sources: export CSV files with their own headers, and feed records landed as JSON."""

from __future__ import annotations

import datetime as dt

import pytest

from dailycast.operators.ingest import validate_feed
from dailycast.sources.census_export import EXPORT_HEADERS, normalize_header, read_census_export, write_census_export
from dailycast.sources.landed_feed import read_landed_feed
from dailycast.sources.store import Warehouse, read_since, upsert
from dailycast.sources.tables import CENSUS_FEED, SHELTER_CENSUS
from dailycast.streaming.feed_stream import validate_stream
from tests.conftest import plan_text


def census_rows():
    """Made-up export rows, one with a null count, one with an unreadable day and a long comment."""
    t = dt.datetime(2024, 1, 2, 6, 30, 1, 123456)
    return [
        (1, 10, "HSP-1", "01/01/2024", 1, 2, 3, 0, 0, 1, 0, None, t),
        (2, 10, None, "2024-01-02", 1, None, 3, 0, 0, 1, 0, "late, re-sent", t),
        (3, 11, "HSP-2", "N/A", 5, 6, 11, 1, 1, 2, 0, "x" * 5000, t),
    ]


def test_headers_normalise_to_raw_names():
    assert [normalize_header(h) for h in EXPORT_HEADERS] == SHELTER_CENSUS.fieldNames()


def test_export_round_trip(spark, tmp_path):
    raw = spark.createDataFrame(census_rows(), SHELTER_CENSUS)
    path = str(tmp_path / "export")
    write_census_export(raw, path)
    back = read_census_export(spark, path)
    assert back.columns == SHELTER_CENSUS.fieldNames()
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.collect()))


def test_export_with_wrong_header_fails(spark, tmp_path):
    path = str(tmp_path / "wrong")
    raw = spark.createDataFrame(census_rows(), SHELTER_CENSUS)
    raw.write.option("header", True).csv(path)
    with pytest.raises(Exception):
        read_census_export(spark, path).collect()


def test_feed_landed_as_json_streams_like_parquet(spark, tmp_path):
    # Made-up landed API records, with a duplicate key and an unreadable day.
    fetched = dt.datetime(2024, 6, 1, 22)
    rows = [
        ("a", "7", "2024-05-31", "1", "2", "3", "0", "0", "1", "0", fetched),
        ("a", "7", "2024-05-31", "1", "2", "3", "0", "0", "1", "0", fetched),
        ("b", "7", "31/05/2024", "1", "2", "3", "0", "0", "1", "0", fetched),
        ("c", "8", "2024-05-31T23:00:00-05:00", "1,000", "N/A", "", "0", "0", "1", "0", fetched),
    ]
    landing = str(tmp_path / "landing")
    spark.createDataFrame(rows, CENSUS_FEED).coalesce(1).write.json(landing)
    got = validate_stream(spark, landing, Warehouse(str(tmp_path / "wh")), fmt="json").collect()
    want = validate_feed(spark.createDataFrame(rows, CENSUS_FEED)).clean.collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert {r["record_key"]: r["date_of_census"] for r in got} == {
        "a": dt.datetime(2024, 5, 31), "c": dt.datetime(2024, 6, 1),
    }


def test_landed_feed_range_keeps_unreadable_days(spark, tmp_path):
    # Made-up landed API records spanning three days, one with an unreadable day.
    fetched = dt.datetime(2024, 6, 3)
    rows = [
        (k, "7", d, "1", "2", "3", "0", "0", "1", "0", fetched)
        for k, d in [("a", "2024-05-31"), ("b", "2024-06-01T10:00:00Z"), ("c", "2024-06-02"), ("d", "junk")]
    ]
    path = str(tmp_path / "landed")
    spark.createDataFrame(rows, CENSUS_FEED).write.json(path)
    got = read_landed_feed(spark, path, day_from="2024-06-01", day_to="2024-06-01")
    assert sorted(r["record_key"] for r in got.collect()) == ["b", "d"]


def test_read_since_prunes_months(spark, tmp_path):
    wh = Warehouse(str(tmp_path))
    schema = "shelter_id bigint, date_of_census timestamp, v long"
    rows = [(1, dt.datetime(2024, m, 15), m) for m in range(1, 7)]
    upsert(spark, spark.createDataFrame(rows, schema), wh.daily, ["shelter_id", "date_of_census"])
    recent = read_since(spark, wh.daily, dt.datetime(2024, 4, 20))
    assert sorted(r["v"] for r in recent.collect()) == [5, 6]
    assert any("PartitionFilters" in line and "census_month" in line for line in plan_text(recent).splitlines())
