"""Data-quality reports on the raw census and forecast tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailycast.columns import DAY, SHELTER, SHELTER_SERIES, TARGET
from dailycast.functions.calendar import month_start
from dailycast.functions.labels import sanitize_label
from dailycast.operators.indicators import forecast_values
from dailycast.operators.ingest import counts_struct, dated_census
from dailycast.operators.level_shifts import level_shifts
from dailycast.operators.lags import series_window
from dailycast.plans.common import census_ingest, clean_daily
from dailycast.session import use_utc
from dailycast.sources import tables

DAY_MICROS = 86_400_000_000
#: Rows before and after a count that it is compared with.
NEIGHBOURS = 7


def census_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shelter-days reported more than once, with how many record ids and distinct versions."""
    use_utc(spark)
    rows = dated_census(tables.census(spark, data_dir))
    per_key = rows.groupBy(SHELTER, F.col("census_day").alias("date_of_census")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("record_id").alias("n_record_ids"),
        F.count_distinct(counts_struct()).alias("n_versions"),
    )
    return per_key.where(F.col("n_rows") > 1).withColumn("conflict", F.col("n_versions") > 1)


def census_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw census rows by reason; both reasons always appear, zero or not."""
    rejected = census_ingest(spark, data_dir).rejected
    bad = F.col("reason") == "bad_date"
    conflict = F.col("reason") == "conflict"
    totals = rejected.agg(
        F.count_if(bad).alias("bad_rows"),
        F.count_distinct(F.when(bad, F.col(SHELTER))).alias("bad_shelters"),
        F.count_if(conflict).alias("conflict_rows"),
        F.count_distinct(F.when(conflict, F.col(SHELTER))).alias("conflict_shelters"),
        F.count_distinct(F.when(conflict, F.struct(SHELTER, "census_day"))).alias("conflict_keys"),
    )
    return totals.selectExpr(
        "stack(2, 'bad_date', bad_rows, bad_shelters, CAST(NULL AS BIGINT), "
        "'conflict', conflict_rows, conflict_shelters, conflict_keys) AS (reason, n_rows, n_shelters, n_keys)"
    )


def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the census day: rows, rows loaded two or more days late, and the worst delay."""
    use_utc(spark)
    rows = dated_census(tables.census(spark, data_dir))
    delay = F.unix_micros("loaded_at") - F.unix_micros("census_day")
    return (
        rows.select(month_start("census_day").alias("month"), delay.alias("delay"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("delay") >= 2 * DAY_MICROS).alias("n_late"),
            F.floor(F.max("delay") / F.lit(DAY_MICROS)).cast("int").alias("max_delay_days"),
        )
    )


def indicator_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and publication dates of the forecasts behind each (year, label as written)."""
    values = forecast_values(tables.forecasts(spark, data_dir), strict=False)
    return values.groupBy("reference_year", "economic_indicator").agg(
        F.count("value").alias("n_values"),
        (F.count(F.lit(1)) - F.count("value")).alias("n_missing"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("forecast_date").alias("first_published"),
        F.max("forecast_date").alias("last_published"),
    )


def indicator_label_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw label with the column name the pivot gives it and whether names collide."""
    labels = tables.forecasts(spark, data_dir).select("economic_indicator").distinct()
    named = labels.withColumn("column_name", sanitize_label("economic_indicator"))
    same_name = Window.partitionBy("column_name")
    return named.withColumn("collides", F.count(F.lit(1)).over(same_name) > 1)


def judged_counts(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Children counts with the median of their neighbours, and whether they are ``suspect``.

    Neighbours are the rows next to a day in its shelter's series, whatever
    the gap; missing counts among them are left out.
    """
    series = series_window(SHELTER_SERIES)
    before = F.collect_list(TARGET).over(series.rowsBetween(-NEIGHBOURS, -1))
    after = F.collect_list(TARGET).over(series.rowsBetween(1, NEIGHBOURS))
    rows = clean_daily(spark, data_dir).select(SHELTER, DAY, TARGET, F.sort_array(F.concat(before, after)).alias("near"))
    n = F.size("near")
    middle = F.get("near", F.floor((n - 1) / 2).cast("int")) + F.get("near", F.floor(n / 2).cast("int"))
    judged = rows.select(SHELTER, DAY, TARGET, (middle / 2).alias("neighbour_median"))
    too_large = (F.col("neighbour_median") > 0) & (F.col(TARGET) >= factor * F.col("neighbour_median"))
    return judged.withColumn("suspect", F.coalesce((F.col(TARGET) < 0) | too_large, F.lit(False)))


def census_outlier_report(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Children counts that are negative, or at least ``factor`` times the median of their neighbours.

    Nothing is corrected.
    """
    return judged_counts(spark, data_dir, factor).where("suspect").drop("suspect")


def level_shift_report(spark: SparkSession, data_dir: str, min_rows: int = 28, share: float = 0.5) -> DataFrame:
    """Days on which a shelter's number of children moved to a new level that lasted ``min_rows`` rows or more.

    Suspect and missing counts are left out first. The greater ``share``, the greater a shift must be.
    """
    plausible = judged_counts(spark, data_dir).where(F.col(TARGET).isNotNull() & ~F.col("suspect"))
    return level_shifts(plausible, min_rows, share)
