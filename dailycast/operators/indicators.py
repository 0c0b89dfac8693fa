"""Annual economic indicators: long forecasts → wide yearly dimension → join to days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.columns import DAY
from dailycast.functions.labels import sanitize_label_text
from dailycast.functions.parsing import clean_decimal

# Indicator labels requested for the dimension, compared exactly.
REQUESTED_INDICATORS = (
    "U.S. Nonfarm Employment",
    "City Average Wage Rate",
    "City Personal Income",
    "City Real Gross Product",
    "U.S. Consumer Price Index - All Items",
)

JOIN_YEAR = "join_year"
JOIN_DAY = "join_day"


def column_names(labels: list[str] | tuple[str, ...]) -> dict[str, str]:
    """Label → column name, failing when two labels give the same name."""
    names: dict[str, str] = {}
    for label in labels:
        name = sanitize_label_text(label)
        clash = [other for other, n in names.items() if n == name]
        if clash:
            raise ValueError(f"indicator labels {clash[0]!r} and {label!r} both map to column {name!r}")
        names[label] = name
    return names


def forecast_values(forecasts: DataFrame, strict: bool = True) -> DataFrame:
    """Forecast rows with ``value``: the forecast text read as a number (NULL when missing)."""
    return forecasts.withColumn("value", clean_decimal("forecast_value", strict=strict))


def requested_values(forecasts: DataFrame, indicators=REQUESTED_INDICATORS) -> DataFrame:
    """The non-missing forecasts of the allow-listed labels, with their ``value``."""
    selected = forecasts.where(F.col("economic_indicator").isin(list(indicators)))
    return forecast_values(selected).where(F.col("value").isNotNull())


def indicator_means(forecasts: DataFrame, indicators=REQUESTED_INDICATORS) -> DataFrame:
    """Plain mean of all non-missing forecasts per (reference_year, indicator), allow-listed labels only.

    Every vintage counts, with no publication cut-off, so forecasts published
    after a year can inform that year's mean.
    """
    return (
        requested_values(forecasts, indicators)
        .groupBy("reference_year", "economic_indicator")
        .agg(F.avg("value").alias("mean_value"))
    )


def annual_dimension(forecasts: DataFrame, indicators=REQUESTED_INDICATORS) -> DataFrame:
    """One row per year with a value, one column per requested indicator that has any value.

    Columns are ordered by raw label and named by :func:`sanitize_label_text`.
    Finding which labels occur is the only action; its result is bounded by
    the allow-list.
    """
    column_names(indicators)
    means = indicator_means(forecasts, indicators)
    present = sorted(r[0] for r in means.select("economic_indicator").distinct().collect())
    names = column_names(present)
    wide = means.groupBy("reference_year").pivot("economic_indicator", present).agg(F.first("mean_value"))
    return wide.select(
        F.col("reference_year").cast("int").alias(JOIN_YEAR),
        *[F.col(f"`{label}`").cast("double").alias(names[label]) for label in present],
    )


def published_dimension(forecasts: DataFrame, indicators=REQUESTED_INDICATORS) -> DataFrame:
    """One row per day: the mean of its year's forecasts published by then, columns as in :func:`annual_dimension`.

    A forecast counts on the days of its year from its publication on, so it
    becomes at most 366 rows; one without a publication date never counts.
    """
    values = requested_values(forecasts, indicators)
    present = sorted(r[0] for r in values.select("economic_indicator").distinct().collect())
    names = column_names(present)
    first, last = (F.make_date("reference_year", F.lit(m), F.lit(d)) for m, d in ((1, 1), (12, 31)))
    known = values.where(F.col("forecast_date") <= last).select(
        F.explode(F.sequence(F.greatest(first, "forecast_date"), last)).alias(JOIN_DAY), "economic_indicator", "value"
    )
    wide = known.groupBy(JOIN_DAY).pivot("economic_indicator", present).agg(F.avg("value"))
    return wide.select(JOIN_DAY, *[F.col(f"`{label}`").alias(names[label]) for label in present])


def indicator_columns(dimension: DataFrame) -> list[str]:
    return [c for c in dimension.columns if c not in (JOIN_YEAR, JOIN_DAY)]


def enrich_with_indicators(daily: DataFrame, dimension: DataFrame, day: str = DAY) -> DataFrame:
    """Left join each day to the indicators of its year, or of the day itself; without a match they are NULL.

    The dimension holds one row per year or per day, a size bounded by the
    calendar, so it is broadcast and the daily side is never shuffled for this join.
    """
    key, value = (JOIN_DAY, F.to_date(day)) if JOIN_DAY in dimension.columns else (JOIN_YEAR, F.year(day))
    return daily.withColumn(key, value).join(F.broadcast(dimension), key, "left").drop(key)
