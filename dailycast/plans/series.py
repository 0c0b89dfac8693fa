"""Per-series views of the clean daily table: lags, gaps, coverage and the citywide series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.columns import CITYWIDE_SERIES, COUNTS, DAY, SHELTER, SHELTER_SERIES, TARGET
from dailycast.operators.features import all_feature_rows, feature_rows
from dailycast.operators.indicators import JOIN_YEAR, enrich_with_indicators, indicator_columns
from dailycast.operators.lags import calendar_lag, row_lag_is_calendar, row_lags, series_window
from dailycast.plans.common import clean_daily, dimension


def _one_day():
    return F.make_dt_interval(F.lit(1))


def series_row_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row lags of the target and covariates for every clean row, before any row is dropped."""
    lagged = row_lags(clean_daily(spark, data_dir), SHELTER_SERIES)
    return lagged.select(SHELTER, DAY, TARGET, *SHELTER_SERIES.lag_names)


def calendar_day_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values exactly one and seven calendar days earlier, and whether the 7-row lag is a week."""
    spec = SHELTER_SERIES
    return clean_daily(spark, data_dir).select(
        SHELTER,
        DAY,
        calendar_lag(TARGET, 1, spec).alias("children_lag_1d"),
        calendar_lag(TARGET, 7, spec).alias("children_lag_7d"),
        calendar_lag("total_adults_in_shelter", 1, spec).alias("adults_lag_1d"),
        row_lag_is_calendar(7, 7, spec).alias("row_lag_7_is_week"),
    )


def annual_enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row with its calendar year's indicators; years without indicators get NULLs."""
    dim = dimension(spark, data_dir)
    enriched = enrich_with_indicators(clean_daily(spark, data_dir), dim)
    return enriched.select(SHELTER, DAY, TARGET, *indicator_columns(dim))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per shelter: span, row count, missing days and the target's range."""
    n_days = F.count(F.lit(1))
    span = F.datediff(F.to_date(F.max(DAY)), F.to_date(F.min(DAY))) + 1
    return (
        clean_daily(spark, data_dir)
        .groupBy(SHELTER)
        .agg(
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            n_days.alias("n_days"),
            (span - n_days).cast("bigint").alias("n_missing_days"),
            F.count_if(F.col(TARGET).isNull()).alias("n_null_children"),
            F.avg(TARGET).alias("mean_children"),
            F.min(TARGET).alias("min_children"),
            F.max(TARGET).alias("max_children"),
        )
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing days strictly inside each shelter's span."""
    nxt = F.lead(DAY, 1).over(series_window(SHELTER_SERIES))
    steps = clean_daily(spark, data_dir).select(SHELTER, DAY, nxt.alias("next_day"))
    gap = F.datediff(F.to_date("next_day"), F.to_date(DAY)) - 1
    return steps.where(gap > 0).select(
        SHELTER,
        (F.col(DAY) + _one_day()).alias("gap_start"),
        (F.col("next_day") - _one_day()).alias("gap_end"),
        gap.cast("bigint").alias("gap_days"),
    )


def lag_calendar_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shelter, feature rows whose 1-row lag is not yesterday or whose 7-row lag is not last week."""
    w = series_window(SHELTER_SERIES)
    extra = {"_prev_1": F.lag(DAY, 1).over(w), "_prev_7": F.lag(DAY, 7).over(w)}
    rows = feature_rows(clean_daily(spark, data_dir), dimension(spark, data_dir), SHELTER_SERIES, extra)
    day = F.to_date(DAY)
    return rows.groupBy(SHELTER).agg(
        F.count(F.lit(1)).alias("n_feature_rows"),
        F.count_if(F.datediff(day, F.to_date("_prev_1")) != 1).alias("n_lag1_not_yesterday"),
        F.count_if(F.datediff(day, F.to_date("_prev_7")) != 7).alias("n_lag7_not_week"),
    )


def feature_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each clean row that misses the feature table was dropped, counted per shelter.

    The first reason that applies wins: too few earlier rows for the longest
    lag, then no indicators for the year, then any other NULL.
    """
    spec = SHELTER_SERIES
    dim = dimension(spark, data_dir)
    indicators = indicator_columns(dim)
    extra = {"_row": F.row_number().over(series_window(spec))}
    rows = all_feature_rows(clean_daily(spark, data_dir), dim, spec, extra)
    checked = [c for c in rows.columns if c != "_row"]
    any_null = F.lit(False)
    for c in checked:
        any_null = any_null | F.col(c).isNull()
    no_indicators = F.lit(False)
    for c in indicators:
        no_indicators = no_indicators | F.col(c).isNull()
    reason = (
        F.when(F.col("_row") <= spec.max_lag, F.lit("too_few_rows"))
        .when(no_indicators, F.lit("no_indicators"))
        .when(any_null, F.lit("null_value"))
    )
    tagged = rows.select(SHELTER, reason.alias("reason"))
    return tagged.groupBy(SHELTER).agg(
        F.count(F.lit(1)).alias("n_clean"),
        F.count_if(F.col("reason").isNull()).alias("n_kept"),
        F.count_if(F.col("reason") == "too_few_rows").alias("n_too_few_rows"),
        F.count_if(F.col("reason") == "no_indicators").alias("n_no_indicators"),
        F.count_if(F.col("reason") == "null_value").alias("n_null_value"),
    )


def indicator_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: clean rows in it, whether the dimension has it and how many indicators it has."""
    dim = dimension(spark, data_dir)
    n_indicators = sum((F.col(c).isNotNull()).cast("int") for c in indicator_columns(dim))
    years = dim.select(F.col(JOIN_YEAR).alias("year"), F.lit(True).alias("in_dimension"), n_indicators.alias("_n"))
    rows = clean_daily(spark, data_dir).groupBy(F.year(DAY).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_daily_rows")
    )
    return rows.join(years, "year", "full").select(
        "year",
        F.coalesce("n_daily_rows", F.lit(0)).cast("bigint").alias("n_daily_rows"),
        F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
        F.coalesce("_n", F.lit(0)).cast("int").alias("n_indicators"),
    )


def latest_observation_per_shelter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shelter's most recent clean day with its children and individuals as stored."""
    latest = F.max_by(F.struct(DAY, TARGET, "total_individuals_in_shelter"), DAY)
    return (
        clean_daily(spark, data_dir)
        .groupBy(SHELTER)
        .agg(latest.alias("_row"))
        .select(SHELTER, "_row.*")
    )


def citywide_daily(daily: DataFrame) -> DataFrame:
    """Sum all shelters' counts per day; a count is NULL only when every shelter's value is."""
    return daily.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("n_shelters"),
        *[F.sum(c).alias(c) for c in COUNTS],
    )


def citywide_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single citywide series: every count summed over the shelters reporting that day."""
    return citywide_daily(clean_daily(spark, data_dir))


def citywide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(citywide_daily(clean_daily(spark, data_dir)), dimension(spark, data_dir), CITYWIDE_SERIES)


def citywide_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the citywide series, by the same rules as one shelter's.

    The series has one row per day, so its single ordered partition is
    bounded by the calendar however many shelters report.
    """
    return citywide_features(spark, data_dir)
