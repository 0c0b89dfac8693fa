"""The forecast of a day not yet observed, and a comparison of new feature rows with the training rows."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailycast.columns import COUNTS, DAY, SHELTER, SHELTER_SERIES, TARGET, SeriesSpec
from dailycast.functions.rounding import round_half_even
from dailycast.operators import model as gbt
from dailycast.operators.drift import feature_distances
from dailycast.operators.features import all_feature_rows, model_features, with_calendar
from dailycast.operators.holdout import holdout_split
from dailycast.operators.incremental import last_rows
from dailycast.operators.indicators import enrich_with_indicators, indicator_columns
from dailycast.operators.lags import series_window
from dailycast.operators.reconcile import reconcile
from dailycast.plans.common import clean_daily, dimension, roster
from dailycast.plans.daily import DEFAULT_AS_OF, feed_until, frontier, pending_features
from dailycast.plans.training import registry, split_features, trained_model
from dailycast.session import use_utc
from dailycast.sources import tables
from dailycast.sources.annual_cache import read_annual_cache
from dailycast.sources.store import Warehouse, read_if_exists, read_keyed


FIRST_DAY = "2026-10-01"
LAGS = SHELTER_SERIES.target_lag_names
PREDICTED = "predicted_children"


def observed_days(spark: SparkSession, data_dir: str, warehouse: Warehouse | None) -> DataFrame:
    """The daily rows of a warehouse, which hold what the feed added, or else those of the raw export."""
    stored = None if warehouse is None else read_keyed(spark, warehouse.daily)
    return clean_daily(spark, data_dir) if stored is None else stored


def unseen_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, forecast_day: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Complete feature rows of the open shelters on a day not yet observed, the annual dimension and the feature names.

    ``last_observed`` is the last day before it, ``recent`` the counts of the last rows, newest first.
    """
    on = F.lit(forecast_day).cast("date")
    day = on.cast("timestamp")
    is_open = (F.col("opened_on") <= on) & (F.col("closed_on").isNull() | (F.col("closed_on") > on))
    shelters = tables.shelters(spark, data_dir).where(is_open).select(SHELTER)
    earlier = observed_days(spark, data_dir, warehouse).where(F.col(DAY) < day).join(shelters, SHELTER, "left_semi")
    unseen = shelters.select(SHELTER, day.alias(DAY), *[F.lit(None).cast("bigint").alias(c) for c in COUNTS])
    series = last_rows(earlier, SHELTER_SERIES.max_lag).select(SHELTER, DAY, *COUNTS).unionByName(unseen)
    annual = dimension(spark, data_dir)
    window = series_window(SHELTER_SERIES)
    counts = F.array(*(F.lag(TARGET, n).over(window) for n in range(1, SHELTER_SERIES.max_lag + 1)))
    extra = {"last_observed": F.lag(DAY).over(window), "recent": counts}
    features = model_features(indicator_columns(annual))
    rows = all_feature_rows(series, annual, extra=extra).where(F.col(DAY) == day)
    return rows.dropna(subset=features), annual, features


def next_day_forecast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, forecast_day: str = FIRST_DAY
) -> DataFrame:
    """Predicted children per open shelter for ``forecast_day``, and their sum with a NULL shelter.

    Features come from the rows before that day alone; shelters with too few
    of them, or with a missing value among them, are left out. ``warehouse``
    holds the saved model and the daily rows, if it has any.
    """
    use_utc(spark)
    model = trained_model(spark, data_dir, warehouse or registry(spark, data_dir))
    rows, _, _ = unseen_rows(spark, data_dir, warehouse, forecast_day)
    forecasts = gbt.score(model, rows).select(
        SHELTER, DAY, "last_observed", *LAGS, round_half_even(gbt.PREDICTION_COL).alias(PREDICTED)
    ).checkpoint()
    city = forecasts.agg(
        F.max("last_observed").alias("last_observed"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*LAGS, PREDICTED)],
    )
    day = F.lit(forecast_day).cast("date").cast("timestamp")
    return forecasts.unionByName(city.withColumns({SHELTER: F.lit(None).cast("bigint"), DAY: day}))


def multi_day_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_day: str = FIRST_DAY,
    n_days: int = 14,
) -> DataFrame:
    """Predicted children per shelter for ``n_days`` days from ``first_day`` on, and their daily sums with a NULL shelter.

    Every predicted day is the newest row of its shelter for the days after it,
    so that from the eighth day on both lags are predictions. Covariate lags stay as
    on the first day. Where a lag falls on a missing count, the last count before it
    stands in. A shelter that closes has no rows from then on.
    """
    use_utc(spark)
    model = trained_model(spark, data_dir, warehouse or registry(spark, data_dir))
    rows, annual, features = unseen_rows(spark, data_dir, warehouse, first_day)
    reach = SHELTER_SERIES.max_lag
    filled = [F.coalesce(*(F.col("recent")[i] for i in range(n, reach))) for n in range(reach)]
    closings = tables.shelters(spark, data_dir).select(SHELTER, "closed_on")
    state = rows.join(closings, SHELTER).select(
        SHELTER, "closed_on", F.array(*filled).alias("recent"), *SHELTER_SERIES.covariate_lag_names
    )
    first, forecasts = date.fromisoformat(first_day), []
    for n in range(n_days):
        on = F.lit(first + timedelta(days=n))
        todays = state.where(F.col("closed_on").isNull() | (F.col("closed_on") > on)).withColumn(DAY, on.cast("timestamp"))
        lags = {f"children_lag_{k}": F.col("recent")[k - 1].cast("double") for k in SHELTER_SERIES.target_lags}
        todays = with_calendar(enrich_with_indicators(todays, annual, DAY), DAY).withColumns(lags)
        # One row per shelter and day; stored, as the next day reads it twice.
        scored = gbt.score(model, todays.dropna(subset=features))
        scored = scored.withColumn(PREDICTED, round_half_even(gbt.PREDICTION_COL)).checkpoint()
        forecasts.append(scored.select(SHELTER, DAY, *LAGS, PREDICTED))
        newest = F.concat(F.array(PREDICTED), F.slice("recent", 1, reach - 1)).alias("recent")
        state = scored.select(SHELTER, "closed_on", newest, *SHELTER_SERIES.covariate_lag_names)
    per_shelter = reduce(DataFrame.unionByName, forecasts)
    days = spark.range(n_days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).cast("timestamp").alias(DAY)
    )
    city = days.join(per_shelter, DAY, "left").groupBy(DAY).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*LAGS, PREDICTED)]
    )
    return per_shelter.unionByName(city.withColumn(SHELTER, F.lit(None).cast("bigint")))


def error_margins(calibration: DataFrame, percent: int) -> DataFrame:
    """Per shelter ``n_calibration`` rows and the ``margin`` that holds ``percent`` of 100 new errors.

    Of n absolute errors that the fit never saw, the margin is the one whose rank is
    percent * (n + 1) / 100, rounded up; a shelter with too few rows for that rank has none.
    """
    by_error = Window.partitionBy(SHELTER).orderBy("error")
    ranked = calibration.withColumns(
        {"rank": F.row_number().over(by_error), "n_calibration": F.count(F.lit(1)).over(Window.partitionBy(SHELTER))}
    )
    needed = F.expr(f"({percent} * (n_calibration + 1) + 99) div 100")
    return ranked.groupBy(SHELTER, "n_calibration").agg(F.max(F.when(F.col("rank") == needed, F.col("error"))).alias("margin"))


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: str = DEFAULT_AS_OF,
    percent: int = 90,
) -> DataFrame:
    """A range around the forecast of every new shelter-day that holds the actual count ``percent`` times in 100.

    How wide it is follows from the model's errors on the shelter's own test rows. The rows are those
    that a daily update would add; nothing is stored.
    """
    use_utc(spark)
    split, features = split_features(spark, data_dir)
    model = trained_model(spark, data_dir, warehouse or registry(spark, data_dir), rows=(split, features))
    error = F.abs(F.col(gbt.PREDICTION_COL) - F.col(TARGET)).alias("error")
    tested = gbt.score(model, split.where(F.col("split") == "test")).select(SHELTER, error)
    margins = error_margins(tested, percent)
    new = gbt.score(model, waiting_features(spark, data_dir, warehouse, as_of), "predicted")
    return new.join(margins, SHELTER, "left").select(
        SHELTER,
        DAY,
        TARGET,
        "predicted",
        (F.col("predicted") - F.col("margin")).alias("lower"),
        (F.col("predicted") + F.col("margin")).alias("upper"),
        F.coalesce("n_calibration", F.lit(0)).alias("n_calibration"),
    )


def totals_forecast(
    daily: DataFrame, shelters: DataFrame, annual: DataFrame, features: list[str], forecast_day: str
) -> DataFrame:
    """``base`` and ``variance`` of the daily totals of each borough of ``shelters`` and of the city on ``forecast_day``.

    One model learns all totals, from the days before. ``variance`` is null where a series has no test rows,
    ``base`` where a feature is missing or there is nothing to learn from.
    """
    spec = SeriesSpec(keys=("level", "borough"))
    level = F.when(F.grouping("borough") == 1, "city").otherwise("borough").alias("level")
    summed = daily.join(shelters.select(SHELTER, "borough"), SHELTER).groupingSets(
        [["borough", DAY], [DAY]], "borough", DAY
    ).agg(*[F.sum(c).alias(c) for c in COUNTS], level)
    city = daily.sparkSession.range(1).select(F.lit("city").alias("level"), F.lit(None).cast("string").alias("borough"))
    series = shelters.select(F.lit("borough").alias("level"), "borough").distinct().unionByName(city)
    day = F.lit(forecast_day).cast("date").cast("timestamp")
    unseen = series.select("*", day.alias(DAY), *[F.lit(None).cast("bigint").alias(c) for c in COUNTS])
    rows = all_feature_rows(summed.unionByName(unseen), annual, spec).checkpoint()
    known = rows.where(F.col(DAY) < day).dropna(subset=[c for c in rows.columns if c not in spec.keys])
    split = holdout_split(known, spec).checkpoint()
    train = split.where(F.col("split") == "train")
    missing = series.select("*", *[F.lit(None).cast("double").alias(c) for c in ("base", "variance")])
    if train.isEmpty():
        return missing
    model = gbt.fit(train, features)
    squared = (F.col(gbt.PREDICTION_COL) - F.col(TARGET)) ** 2
    tested = gbt.score(model, split.where(F.col("split") == "test")).withColumn("variance", squared)
    new = gbt.score(model, rows.where(F.col(DAY) == day).dropna(subset=features), "base")
    found = new.select(*spec.keys, "base", F.lit(None).cast("double").alias("variance")).unionByName(
        tested.select(*spec.keys, F.lit(None).cast("double").alias("base"), "variance")
    )
    return found.unionByName(missing).groupBy(*spec.keys).agg(F.max("base").alias("base"), F.avg("variance").alias("variance"))


def reconciled_forecasts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, forecast_day: str = FIRST_DAY
) -> DataFrame:
    """Forecasts of every open shelter, its borough and the city for ``forecast_day`` that add up at every level.

    ``base`` is each series' own forecast and ``variance`` its mean squared error on test rows, 1 at
    least; the less certain a forecast, the more of the difference it takes.
    """
    use_utc(spark)
    split, features = split_features(spark, data_dir)
    model = trained_model(spark, data_dir, warehouse or registry(spark, data_dir), rows=(split, features))
    rows, annual, _ = unseen_rows(spark, data_dir, warehouse, forecast_day)
    tested = gbt.score(model, split.where(F.col("split") == "test"))
    errors = tested.groupBy(SHELTER).agg(F.avg((F.col(gbt.PREDICTION_COL) - F.col(TARGET)) ** 2).alias("variance"))
    at_least_one = F.greatest(F.coalesce("variance", F.lit(1.0)), F.lit(1.0))
    shelters = gbt.score(model, rows, "base").select(SHELTER, "base").join(errors, SHELTER, "left")
    shelters = shelters.join(roster(spark, data_dir).select(SHELTER, "borough"), SHELTER)
    shelters = shelters.withColumn("variance", at_least_one).checkpoint()
    earlier = observed_days(spark, data_dir, warehouse).where(F.col(DAY) < F.lit(forecast_day).cast("date"))
    totals = totals_forecast(earlier, shelters, annual, features, forecast_day)
    totals = totals.withColumn("variance", at_least_one).checkpoint()
    return reconcile(shelters, totals.where("level = 'borough'"), totals.where("level = 'city'"))


def waiting_features(spark: SparkSession, data_dir: str, warehouse: Warehouse | None, as_of: str) -> DataFrame:
    """The feature rows that the next daily update would add to ``warehouse``, or to a new one if it has no tables yet.

    Without tables the raw export tells each shelter's last rows; no warehouse is built for them.
    """
    records = feed_until(spark, data_dir, as_of)
    if warehouse is not None and read_if_exists(spark, warehouse.features) is not None:
        annual = read_annual_cache(spark, warehouse.annual_cache)
        return pending_features(records, frontier(spark, warehouse, records), annual)
    mine = clean_daily(spark, data_dir).join(records.select(SHELTER).distinct(), SHELTER, "left_semi")
    tail = last_rows(mine, SHELTER_SERIES.max_lag).checkpoint()
    return pending_features(records, tail, dimension(spark, data_dir))


def feature_drift_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Per model feature: how far the rows that a daily update would add lie from those the model was trained on.

    The report only reads: the next daily update still finds the same rows new.
    """
    use_utc(spark)
    split, features = split_features(spark, data_dir)
    new = waiting_features(spark, data_dir, warehouse, as_of)
    return feature_distances(split.where(F.col("split") == "train"), new, features)
