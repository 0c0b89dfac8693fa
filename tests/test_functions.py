"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest

from dailycast.functions import (
    census_day,
    clean_decimal,
    count_status,
    day_of_week,
    feed_day,
    is_weekend,
    sanitize_label,
    shelter_id_text,
    whole_number,
)
from dailycast.functions.labels import sanitize_label_text
from dailycast.operators.indicators import column_names
from tests.conftest import plan_text


def one_column(spark, values, expr, schema="t string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_decimal(spark):
    got = one_column(spark, ['"1,234.5"', "12", None, "N/A", "", "7,000"], clean_decimal("t"))
    assert got == [1234.5, 12.0, None, None, None, 7000.0]


def test_clean_decimal_strict_and_lenient(spark):
    assert one_column(spark, ["abc"], clean_decimal("t", strict=False)) == [None]
    with pytest.raises(Exception):
        one_column(spark, ["abc"], clean_decimal("t", strict=True))


def test_sanitize_label(spark):
    labels = ["Flag A - Avg. Price", "A/B (x).", "City Personal Income ", "City  Average Wage Rate"]
    expected = ["flag_a_avg_price", "a/b_(x)_", "city_personal_income_", "city_average_wage_rate"]
    assert one_column(spark, labels, sanitize_label("t")) == expected
    assert [sanitize_label_text(x) for x in labels] == expected


def test_label_collision_is_an_error():
    with pytest.raises(ValueError):
        column_names(["a b", "a-b"])


def test_weekday_and_weekend(spark):
    days = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d timestamp")
    got = [(r[0], r[1]) for r in df.select(day_of_week("d"), is_weekend("d")).collect()]
    assert got == [(0, 0), (5, 1), (6, 1)]


def test_feed_day(spark):
    texts = [
        "2025-12-27T00:00:00.000",
        "2025-12-27T00:00:00-05:00",
        "2025-12-27T22:30:00-05:00",
        "2025-12-27T01:00:00+02:00",
        "2025-12-27Z",
        "2025-12-27T25:00:00",
        None,
        "2025-12-27",
    ]
    got = one_column(spark, texts, feed_day("t"))
    day = dt.datetime(2025, 12, 27)
    assert got == [day, day, dt.datetime(2025, 12, 28), dt.datetime(2025, 12, 26), None, None, None, day]


def test_census_day(spark):
    texts = ["07/30/2014", "2014-07-30", "2014-07-30T00:00:00.000", "2014-07-30T05:00:00.000", "7/30/2014",
             "02/30/2020", "N/A", None]
    got = one_column(spark, texts, census_day("t"))
    day = dt.datetime(2014, 7, 30)
    assert got == [day, day, day, None, None, None, None, None]


def test_whole_number_and_status(spark):
    texts = ["1,234", "12.0", '"56"', "12.5", "N/A", "", None, "x1", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(whole_number("t"), count_status("t")).collect()]
    assert got == [
        (1234, "ok"), (12, "ok"), (56, "ok"), (None, "bad"), (None, "missing"), (None, "missing"),
        (None, "missing"), (None, "bad"), (None, "bad"),
    ]


def test_shelter_id_text(spark):
    got = one_column(spark, [" 42 ", "42", "4 2", "", None, "-1"], shelter_id_text("t"))
    assert got == [42, 42, None, None, None, None]


def test_no_python_udf_in_expressions(spark):
    df = spark.createDataFrame([("1,2", "2024-01-01")], "a string, b string")
    plan = plan_text(df.select(clean_decimal("a"), feed_day("b"), census_day("b"), whole_number("a")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
