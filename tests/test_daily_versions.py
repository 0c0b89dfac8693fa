"""Versions of a shelter-day agree only if all counts do, and grouping them takes bounded memory per task."""

from __future__ import annotations

from itertools import product

from dailycast.columns import COUNTS
from dailycast.operators.ingest import collapse_versions
from dailycast.session import use_utc


def test_versions_agree_only_when_all_counts_are_equal_or_missing(spark):
    # Made-up counts: all pairs of versions that differ in two columns at most, each pair under its own key.
    values = list(product((None, 0, 5), repeat=2))
    pairs = list(enumerate(product(values, values)))
    rows = [(k, *v, *[1] * 5) for k, pair in pairs for v in pair]
    table = spark.createDataFrame(rows, "key int, " + ", ".join(f"{c} bigint" for c in COUNTS))
    found = {r["key"]: r for r in collapse_versions(table, ["key"]).collect()}
    for k, (one, other) in pairs:
        assert found[k]["agree"] == (one == other) and found[k]["n_rows"] == 2
        if one == other:
            assert (found[k][COUNTS[0]], found[k][COUNTS[1]]) == one


def test_a_scan_task_reads_a_small_part_of_a_file(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
