"""Hand-computed cases on small rows built here: lags, drops, splits, ingest, metrics, upserts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from dailycast.columns import COUNTS, DAY, SHELTER, SHELTER_SERIES
from dailycast.operators.features import feature_rows
from dailycast.operators.holdout import holdout_split
from dailycast.operators.ingest import ingest_census, validate_feed
from dailycast.operators.metrics import error_metrics
from dailycast.sources.store import MONTH, Warehouse, read_keyed, upsert
from tests.conftest import plan_text

START = dt.datetime(2024, 3, 1)
DAILY_SCHEMA = f"{SHELTER} bigint, {DAY} timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS)


def series_rows(days, shelter=1, start=START, target=None):
    """Day k (numbered from 1) has target 100 + k and covariates k, k+1, k+2, k+3."""
    rows = []
    for k in days:
        value = 100 + k if target is None else target(k)
        counts = {c: k for c in COUNTS}
        counts["total_children_in_shelter"] = value
        counts["single_adult_men_in_shelter"] = k + 1
        counts["single_adult_women_in_shelter"] = k + 2
        counts["families_with_children_in_shelter"] = k + 3
        rows.append((shelter, start + dt.timedelta(days=k - 1), *[counts[c] for c in COUNTS]))
    return rows


def dimension(spark, years=(2024,)):
    return spark.createDataFrame([(y, 1.0 * y) for y in years], "join_year int, indicator double")


def features_of(spark, rows, dim=None, start_years=(2024,)):
    daily = spark.createDataFrame(rows, DAILY_SCHEMA)
    out = feature_rows(daily, dim if dim is not None else dimension(spark, start_years))
    return {r[DAY]: r for r in out.collect()}


def day(k, start=START):
    return start + dt.timedelta(days=k - 1)


def test_first_seven_rows_have_no_lag_7(spark):
    got = features_of(spark, series_rows(range(1, 11)))
    assert sorted(got) == [day(8), day(9), day(10)]
    assert (got[day(8)]["children_lag_1"], got[day(8)]["children_lag_7"]) == (107.0, 101.0)


def test_lags_count_rows_not_days(spark):
    got = features_of(spark, series_rows([k for k in range(1, 12) if k != 5]))
    assert sorted(got) == [day(9), day(10), day(11)]
    assert (got[day(9)]["children_lag_1"], got[day(9)]["children_lag_7"]) == (108.0, 101.0)


def test_null_target_drops_its_row_and_the_rows_lagging_it(spark):
    rows = series_rows(range(1, 21), target=lambda k: None if k == 10 else 100 + k)
    got = features_of(spark, rows)
    dropped = {k for k in range(1, 21) if day(k) not in got}
    assert dropped == {1, 2, 3, 4, 5, 6, 7, 10, 11, 17}


def test_year_without_indicators_is_dropped_after_lags(spark):
    start = dt.datetime(2023, 12, 23)
    rows = series_rows(range(1, 11), start=start)
    got = features_of(spark, rows, dim=dimension(spark, years=(2024,)))
    assert sorted(got) == [dt.datetime(2024, 1, 1)]
    first = got[dt.datetime(2024, 1, 1)]
    assert (first["children_lag_1"], first["children_lag_7"]) == (109.0, 103.0)


def test_series_never_read_each_other(spark):
    rows = series_rows(range(1, 11), shelter=1) + series_rows(range(1, 11), shelter=2, target=lambda k: 5000 + k)
    out = feature_rows(spark.createDataFrame(rows, DAILY_SCHEMA), dimension(spark)).collect()
    for r in out:
        base = 100 if r[SHELTER] == 1 else 5000
        assert r["children_lag_1"] - base < 100


def test_holdout_sizes(spark):
    rows = []
    for shelter, n in [(1, 10), (2, 11), (3, 1)]:
        rows += [(shelter, day(k)) for k in range(1, n + 1)]
    split = holdout_split(spark.createDataFrame(rows, f"{SHELTER} bigint, {DAY} timestamp"))
    counts = {(r[SHELTER], r["split"]): r["count"] for r in split.groupBy(SHELTER, "split").count().collect()}
    assert counts == {(1, "train"): 8, (1, "test"): 2, (2, "train"): 8, (2, "test"): 3, (3, "test"): 1}
    later = split.where("split = 'test'").groupBy(SHELTER).agg(F.min(DAY).alias("first_test"))
    trains = split.where("split = 'train'").groupBy(SHELTER).agg(F.max(DAY).alias("last_train"))
    assert all(r["first_test"] > r["last_train"] for r in later.join(trains, SHELTER).collect())


def test_census_duplicates_and_conflicts(spark):
    # Made-up export rows: an exact copy, a restatement under a new id, a conflict and a bad date.
    cols = "record_id bigint, shelter_id bigint, provider_code string, date_of_census string, " + ", ".join(
        f"{c} bigint" for c in COUNTS
    ) + ", report_comment string, loaded_at timestamp"
    counts = (1, 2, 3, None, 5, 6, 7)
    other = (1, 2, 4, None, 5, 6, 7)
    t = dt.datetime(2024, 1, 2)
    raw = spark.createDataFrame(
        [
            (1, 10, "P", "01/01/2024", *counts, None, t),
            (1, 10, "P", "01/01/2024", *counts, None, t),
            (2, 10, "P", "2024-01-01", *counts, None, t),
            (3, 11, "P", "01/01/2024", *counts, None, t),
            (4, 11, "P", "2024-01-01T00:00:00.000", *other, None, t),
            (5, 12, "P", "N/A", *counts, None, t),
            (6, 12, None, None, *counts, None, t),
        ],
        cols,
    )
    result = ingest_census(raw)
    clean = result.clean.collect()
    assert [(r[SHELTER], r[DAY], r["total_individuals_in_shelter"]) for r in clean] == [(10, dt.datetime(2024, 1, 1), 3)]
    reasons = sorted((r["record_id"], r["reason"]) for r in result.rejected.collect())
    assert reasons == [(3, "conflict"), (4, "conflict"), (5, "bad_date"), (6, "bad_date")]


def test_feed_validation_reasons(spark):
    # Made-up feed records covering each rejection reason and the lenient count rule.
    def rec(key, sid, day_text, children="5"):
        return (key, sid, day_text, "1", children, "6", "0", "0", "1", "0", dt.datetime(2024, 1, 3))

    raw = spark.createDataFrame(
        [
            rec("a", " 7 ", "2024-01-01T00:00:00Z"),
            rec("a", " 7 ", "2024-01-01T00:00:00Z"),
            rec("b", "x7", "2024-01-01"),
            rec("c", "7", "01/01/2024"),
            rec("d", "7", "2024-01-02", children="5.5"),
            rec("e", "7", "2024-01-02", children="1,200.0"),
        ],
        "record_key string, shelter_id string, date_of_census string, "
        + ", ".join(f"{c} string" for c in COUNTS)
        + ", fetched_at timestamp",
    )
    strict = validate_feed(raw)
    assert sorted(r["record_key"] for r in strict.clean.collect()) == ["a", "e"]
    assert sorted((r["record_key"], r["reason"]) for r in strict.rejected.collect()) == [
        ("b", "bad_shelter"), ("c", "bad_date"), ("d", "bad_count"),
    ]
    lenient = {r["record_key"]: r for r in validate_feed(raw, lenient=True).clean.collect()}
    assert sorted(lenient) == ["a", "d", "e"]
    assert lenient["d"]["total_children_in_shelter"] is None and lenient["d"]["count_errors"] == 1
    assert lenient["e"]["total_children_in_shelter"] == 1200


def test_error_metrics_example(spark):
    df = spark.createDataFrame([(10, 12), (20, 18), (30, 34), (40, 40)], "actual long, predicted long")
    m = error_metrics(df, F.col("predicted") - F.col("actual"), bias=True).first()
    assert (m["n"], m["mse"], m["mae"], m["bias"]) == (4, 6.0, 2.0, 1.0)
    assert math.isclose(m["rmse"], math.sqrt(6))


def test_keyed_upsert_replaces_adds_and_is_idempotent(spark, tmp_path):
    wh = Warehouse(str(tmp_path))
    schema = f"{SHELTER} bigint, {DAY} timestamp, v string"
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    upsert(spark, spark.createDataFrame([(1, jan, "a"), (2, feb, "b")], schema), wh.daily, [SHELTER, DAY])
    january = sorted((tmp_path / "tables" / "daily" / f"{MONTH}=2024-01-01").iterdir())
    batch = spark.createDataFrame([(2, feb, "c"), (3, feb, "d")], schema)
    upsert(spark, batch, wh.daily, [SHELTER, DAY])
    upsert(spark, batch, wh.daily, [SHELTER, DAY])
    got = sorted((r[SHELTER], r["v"]) for r in read_keyed(spark, wh.daily).collect())
    assert got == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted((tmp_path / "tables" / "daily" / f"{MONTH}=2024-01-01").iterdir()) == january


def test_feature_plan_broadcasts_the_dimension_and_shares_one_window(spark):
    daily = spark.createDataFrame(series_rows(range(1, 30)), DAILY_SCHEMA)
    plan = plan_text(feature_rows(daily, dimension(spark)))
    assert "BroadcastHashJoin" in plan
    nodes = [line.strip() for line in plan.splitlines() if line.startswith("(")]
    assert sum(node.endswith(") Window") for node in nodes) == 1
    assert sum(node.endswith(") Exchange") for node in nodes) == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_lag_names_follow_spec():
    assert SHELTER_SERIES.lag_names[:2] == ["children_lag_1", "children_lag_7"]
    assert SHELTER_SERIES.max_lag == 7


def test_ingest_ignores_input_order_and_partitioning(spark, odd_dir):
    from dailycast.sources import tables

    raw = tables.census(spark, odd_dir)
    shuffled = raw.repartition(7).orderBy(F.rand(seed=3))
    a, b = ingest_census(raw), ingest_census(shuffled)
    assert sorted(map(tuple, a.clean.collect())) == sorted(map(tuple, b.clean.collect()))
    assert sorted(map(tuple, a.rejected.collect()), key=repr) == sorted(map(tuple, b.rejected.collect()), key=repr)


def test_replace_keys_deletes_missing_rows_and_empties_months(spark, tmp_path):
    from dailycast.sources.store import replace_keys

    wh = Warehouse(str(tmp_path))
    schema = f"{SHELTER} bigint, {DAY} timestamp, v string"
    jan, jan2, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6), dt.datetime(2024, 2, 5)
    upsert(spark, spark.createDataFrame([(1, jan, "a"), (1, jan2, "b"), (2, feb, "c")], schema), wh.daily, [SHELTER, DAY])
    replaced = spark.createDataFrame([(1, jan), (1, jan2)], f"{SHELTER} bigint, {DAY} timestamp")
    replace_keys(spark, spark.createDataFrame([(1, jan, "z")], schema), replaced, wh.daily, [SHELTER, DAY])
    assert sorted((r[DAY], r["v"]) for r in read_keyed(spark, wh.daily).collect()) == [(jan, "z"), (feb, "c")]
    only_feb = spark.createDataFrame([(2, feb)], f"{SHELTER} bigint, {DAY} timestamp")
    replace_keys(spark, spark.createDataFrame([], schema), only_feb, wh.daily, [SHELTER, DAY])
    assert [r["v"] for r in read_keyed(spark, wh.daily).collect()] == ["z"]
