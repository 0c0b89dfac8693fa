"""Level shifts in made-up series, against a search through every cut."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from dailycast.operators.level_shifts import best_cut, level_shifts
from dailycast.plans import quality


def every_cut(counts: list[int], min_rows: int, share: Fraction) -> tuple[int, ...]:
    """The best cut by the definition: all cuts are tried, in fractions."""
    n, mean = len(counts), Fraction(sum(counts), len(counts))

    def total(cut):
        parts = [counts[a:b] for a, b in zip(cut, (*cut[1:], n))]
        squares = sum((x - Fraction(sum(p), len(p))) ** 2 for p in parts for x in p)
        return squares + len(parts) * min_rows * (share * mean) ** 2, len(cut), cut

    cuts = [(0, *inner) for k in range(n // min_rows or 1) for inner in combinations(range(1, n), k)]
    return min((c for c in cuts if len(c) == 1 or min(np.diff((*c, n))) >= min_rows), key=total)


def test_no_other_cut_is_better():
    draw = random.Random(5)
    for _ in range(300):
        counts = [draw.choice([0, 1, 2, 4, 9]) for _ in range(draw.randint(1, 11))]
        min_rows, share = draw.randint(1, 4), draw.choice(["0.1", "0.5", "1"])
        assert best_cut(np.array(counts), min_rows, float(share)) == every_cut(counts, min_rows, Fraction(share)), counts


def test_planted_shifts_are_found(spark):
    first = dt.datetime(2026, 1, 1)
    series = {1: [10] * 30 + [40] * 28, 2: [7] * 80, 3: [5] * 27 + [90] * 27, 4: [20, 22] * 20 + [60] * 30 + [21] * 40}
    rows = [(s, first + dt.timedelta(days=i), n) for s, counts in series.items() for i, n in enumerate(counts)]
    made = spark.createDataFrame(rows, "shelter_id bigint, date_of_census timestamp, total_children_in_shelter bigint")
    found = sorted(tuple(r) for r in level_shifts(made.orderBy(F.rand(1)), 28, 0.5).collect())
    day = [first + dt.timedelta(days=n) for n in range(80)]
    assert found == [(1, day[30], 10.0, 40.0, 28), (4, day[40], 21.0, 60.0, 30), (4, day[70], 60.0, 21.0, 40)]


def test_report_on_odd_tables(spark, odd_dir):
    rows = quality.level_shift_report(spark, odd_dir, min_rows=5, share=0.1).collect()
    assert all(r["n_after"] >= 5 and r["mean_before"] != r["mean_after"] for r in rows)
