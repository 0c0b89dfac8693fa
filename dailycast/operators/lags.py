"""Lag features over ordered series: row lags (the model's) and calendar lags (an option)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dailycast.columns import SeriesSpec


def series_window(spec: SeriesSpec) -> WindowSpec:
    """Rows of one series in date order.

    With series keys the exchange is by key and each partition holds at most
    one row per calendar day of a series; with no keys the series is one
    partition, bounded by the number of days it spans.
    """
    if spec.keys:
        return Window.partitionBy(*spec.keys).orderBy(spec.date)
    return Window.orderBy(spec.date)


def _day_number(spec: SeriesSpec) -> Column:
    return F.unix_date(F.to_date(F.col(spec.date)))


def calendar_window(spec: SeriesSpec, days: int) -> WindowSpec:
    base = Window.partitionBy(*spec.keys) if spec.keys else Window
    return base.orderBy(_day_number(spec)).rangeBetween(-days, -days)


def row_lags(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add the target lags and the covariate lags, counted in rows, as doubles.

    After a missing day a lag of 7 rows is not last week; that is the
    intended meaning. All lags share one window, so one exchange and one
    sort serve them all.
    """
    w = series_window(spec)
    lags = {
        name: F.lag(spec.target, n).over(w).cast("double")
        for name, n in zip(spec.target_lag_names, spec.target_lags)
    }
    lags.update(
        {
            name: F.lag(c, spec.covariate_lag).over(w).cast("double")
            for name, c in zip(spec.covariate_lag_names, spec.covariates)
        }
    )
    return df.withColumns(lags)


def calendar_lag(column: str, days: int, spec: SeriesSpec) -> Column:
    """The value exactly ``days`` calendar days earlier in the same series, NULL if that day is absent."""
    return F.first(F.col(column)).over(calendar_window(spec, days)).cast("double")


def row_lag_is_calendar(days: int, rows: int, spec: SeriesSpec) -> Column:
    """True when the row ``rows`` back lies exactly ``days`` days back; NULL when too few rows precede."""
    earlier = F.lag(F.col(spec.date), rows).over(series_window(spec))
    return F.datediff(F.to_date(F.col(spec.date)), F.to_date(earlier)) == days
