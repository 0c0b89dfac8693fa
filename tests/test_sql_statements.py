"""Each job against the DuckDB statement of its result, on the small and the odd tables."""

from __future__ import annotations

import pytest

from dailycast.plans import (
    backfill,
    backfill_sql,
)
from tests.conftest import duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_point_in_time_features_match_statement(spark, request, which):
    """Means over many forecasts can end in a five, so they are compared as numbers, not as rounded text."""
    data_dir = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in backfill.point_in_time_feature_version(spark, data_dir).collect())
    want = sorted(duck(data_dir).execute(backfill_sql.POINT_IN_TIME_FEATURE_ROWS_SQL).fetchall())
    assert [r[:2] for r in got] == [r[:2] for r in want]
    for mine, stated in zip(got, want):
        assert mine[2:] == pytest.approx(stated[2:], rel=1e-12)
