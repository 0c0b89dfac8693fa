"""The census as known at past instants: a restatement made up by hand, and the SQL statement on the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from dailycast.columns import COUNTS, DAY, SHELTER
from dailycast.plans import history, history_sql
from tests.conftest import duck, normalise


def test_a_restatement_shows_both_versions(spark):
    day, at = dt.datetime(2026, 1, 5), lambda n: dt.datetime(2026, 2, n)
    # The second version repeats the first; nulls are equal to each other.
    versions = [(at(1), 10), (at(2), 10), (at(3), 12), (at(4), None), (at(5), None), (at(6), 10)]
    rows = [(1, day, *[n] * len(COUNTS), since) for since, n in versions]
    schema = f"{SHELTER} int, {DAY} timestamp, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", known_since timestamp"
    found = history.with_validity(spark.createDataFrame(rows, schema)).orderBy("known_since").collect()
    assert [(r["known_since"].day, r["superseded_at"] and r["superseded_at"].day, r[COUNTS[0]]) for r in found] == [
        (1, 3, 10), (3, 4, 12), (4, 6, None), (6, None, 10)
    ]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_known_census_matches_statement(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = normalise(history.census_as_known_on(spark, data_dir).collect())
    assert got and got == normalise(duck(data_dir).execute(history_sql.CENSUS_AS_KNOWN_ON_SQL).fetchall())
