"""Model-ready feature rows: same-day counts, yearly indicators, calendar fields and row lags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailycast.columns import SAME_DAY, SHELTER_SERIES, SeriesSpec
from dailycast.functions.calendar import day_of_week, is_weekend
from dailycast.operators.indicators import enrich_with_indicators, indicator_columns
from dailycast.operators.lags import row_lags


def with_calendar(df: DataFrame, day: str) -> DataFrame:
    return df.withColumns(
        {
            "year": F.year(day).cast("int"),
            "month": F.month(day).cast("int"),
            "day_of_week": day_of_week(day),
            "is_weekend": is_weekend(day),
        }
    )


def feature_columns(spec: SeriesSpec, indicators: list[str]) -> list[str]:
    """Output column order: keys, day, same-day counts, indicators, calendar fields, lags."""
    return [
        *spec.keys,
        spec.date,
        *SAME_DAY,
        *indicators,
        "year",
        "month",
        "day_of_week",
        "is_weekend",
        *spec.lag_names,
    ]


def model_features(indicators: list[str], spec: SeriesSpec = SHELTER_SERIES) -> list[str]:
    """The model's inputs in order; the date and same-day counts never enter."""
    return [*indicators, "year", "month", "day_of_week", "is_weekend", *spec.lag_names]


def all_feature_rows(
    daily: DataFrame,
    dimension: DataFrame,
    spec: SeriesSpec = SHELTER_SERIES,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Every clean daily row with its features, before incomplete rows are dropped.

    ``extra`` adds diagnostic columns (for example other window expressions
    over the same series), computed in the same window pass and kept last.
    """
    indicators = indicator_columns(dimension)
    enriched = with_calendar(enrich_with_indicators(daily, dimension, spec.date), spec.date)
    lagged = row_lags(enriched, spec)
    if extra:
        lagged = lagged.withColumns(extra)
    return lagged.select(*feature_columns(spec, indicators), *(extra or {}))


def feature_rows(
    daily: DataFrame,
    dimension: DataFrame,
    spec: SeriesSpec = SHELTER_SERIES,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Feature rows of clean daily series.

    Lags are taken over all clean rows first, then any row with a NULL in an
    output column is dropped: the first rows of each series, days whose year
    has no indicators, and rows next to a missing value.
    """
    rows = all_feature_rows(daily, dimension, spec, extra)
    checked = [c for c in rows.columns if c not in (extra or {})]
    return rows.dropna(how="any", subset=checked)
