"""Lasting changes of level in a series of counts, found by dynamic programming over all ways to cut it."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dailycast.columns import DAY, SHELTER, TARGET

SHIFTS = f"{SHELTER} bigint, shift_day timestamp, mean_before double, mean_after double, n_after bigint"


def best_cut(counts: np.ndarray, min_rows: int, share: float) -> tuple[int, ...]:
    """The first row of each segment of the cut with the least sum, starting with row 0.

    The sum is that of all squared deviations from the segments' means, and
    ``min_rows * (share * mean of all counts) ** 2`` per segment. Cuts that look
    equal in floating point are compared as fractions; of equal ones the one with the
    fewest segments, then the earliest shifts, is taken.
    """
    n = len(counts)
    if n < 2 * min_rows or (counts == counts[0]).all():
        return (0,)
    price = min_rows * (Fraction(str(share)) * Fraction(int(counts.sum()), n)) ** 2
    centred = counts - round(float(counts.mean()))
    sums = np.concatenate([[0], np.cumsum(centred)])
    # The squares of all counts are the same for every cut, so only the squared segment sums are weighed.
    least = np.full(n + 1, np.inf)
    least[0] = 0
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    rounding = 1e-9 * (float((centred.astype(float) ** 2).sum()) + float(price))

    def exact(cut: tuple[int, ...], end: int) -> tuple:
        parts = zip(cut, (*cut[1:], end))
        explained = sum(Fraction(int(sums[b] - sums[a]) ** 2, int(b - a)) for a, b in parts)
        return len(cut) * price - explained, len(cut), cut

    for end in range(min_rows, n + 1):
        starts = np.arange(end - min_rows + 1)
        costs = least[starts] + float(price) - (sums[end] - sums[starts]).astype(float) ** 2 / (end - starts)
        close = np.flatnonzero(costs <= costs.min() + rounding)
        options = [(*cuts[start], int(start)) for start in close]
        cuts[end] = options[0] if len(options) == 1 else min(options, key=lambda cut: exact(cut, end))
        least[end] = costs[cuts[end][-1]]
    return cuts[n]


def level_shifts(series: DataFrame, min_rows: int, share: float) -> DataFrame:
    """One row per segment of each shelter's series but its first; ``series`` has no null counts.

    A shelter has one row per day, so a task holds no more rows of one than there are days.
    """

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(DAY, ignore_index=True)
        counts = rows[TARGET].to_numpy("int64")
        starts = best_cut(counts, min_rows, share)
        segments = np.split(counts, starts[1:])
        means = [float(s.sum()) / len(s) for s in segments]
        return pd.DataFrame(
            {
                SHELTER: rows[SHELTER].iloc[0],
                "shift_day": rows[DAY].iloc[list(starts[1:])].to_numpy(),
                "mean_before": means[:-1],
                "mean_after": means[1:],
                "n_after": [len(s) for s in segments[1:]],
            }
        )

    return series.select(SHELTER, DAY, TARGET).groupBy(SHELTER).applyInPandas(shifts, SHIFTS)
