"""Training jobs: holdout split, baselines, the boosted-tree model, its scores and its run record.

Models are addressed by name and version in a warehouse. Jobs called
without a warehouse share one registry per data folder under the shared
root, so a model trained by one job is the model the next job loads.
"""

from __future__ import annotations

import hashlib
from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailycast.columns import CITYWIDE_SERIES, DAY, SHELTER, TARGET
from dailycast.operators import model as gbt
from dailycast.operators.features import model_features
from dailycast.operators.holdout import holdout_split as split_holdout
from dailycast.operators.indicators import indicator_columns
from dailycast.operators.metrics import error_metrics
from dailycast.plans.backfill import features_in_memory
from dailycast.plans.common import dimension
from dailycast.plans.series import citywide_features
from dailycast.session import shared_root, use_utc
from dailycast.sources import tables
from dailycast.sources.store import Warehouse, upsert_small

MODEL_NAME = "children_in_shelter_regressor"
MODEL_VERSION = 1
DESCRIPTION = (
    "Boosted-tree regressor of children in shelter per shelter and day from yearly economic "
    "indicators, calendar fields and lagged counts."
)


#: Days at which the walk-forward test fits a new model.
ORIGINS = ("2025-10-01", "2026-01-01", "2026-04-01", "2026-07-01")


def registry(spark: SparkSession, data_dir: str) -> Warehouse:
    """The model registry shared by jobs over the same source files with the same model settings.

    Files are told apart by path, size and time of change, so a model fitted
    before a table changed is not taken for one of the new rows.
    """
    sources = [tables.table_path(data_dir, name) for name in ("shelter_census", "econ_forecasts")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(sources)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    state = files.agg(F.count("path"), F.sum(mark)).first()
    identity = f"{data_dir.rstrip('/')}|{tuple(state)}|{sorted(gbt.GBT_PARAMS.items())}|{gbt.MAX_BINS}"
    digest = hashlib.sha1(identity.encode()).hexdigest()[:12]
    return Warehouse(f"{shared_root(spark)}/dailycast/registry-{digest}")


def split_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Feature rows with their holdout side, materialised once, and the model's feature names."""
    use_utc(spark)
    features = model_features(indicator_columns(dimension(spark, data_dir)))
    return split_holdout(features_in_memory(spark, data_dir)).checkpoint(), features


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row labelled train or test by an unshuffled time-ordered 80/20 holdout per shelter."""
    use_utc(spark)
    return split_holdout(features_in_memory(spark, data_dir)).select(
        SHELTER, DAY, "row_in_series", "n_in_series", "split"
    )


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per shelter and holdout side, with an all-shelter total row."""
    rows = holdout_split(spark, data_dir)
    return rows.rollup(SHELTER).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row as the ordered vector of 14 doubles and the label the model consumes."""
    use_utc(spark)
    features = model_features(indicator_columns(dimension(spark, data_dir)))
    return gbt.feature_vectors(features_in_memory(spark, data_dir), features, [SHELTER, DAY])


def persistence_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of forecasting yesterday's value, per shelter and overall."""
    test = holdout_split_rows(spark, data_dir).where(F.col("split") == "test")
    err = F.col("children_lag_1") - F.col(TARGET)
    return error_metrics(test, err, group=SHELTER, with_total=True, n_name="n_test")


def holdout_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return split_holdout(features_in_memory(spark, data_dir))


def mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of forecasting the mean of all training rows for every test row."""
    rows = holdout_split_rows(spark, data_dir)
    train_mean = rows.where(F.col("split") == "train").agg(F.avg(TARGET)).scalar()
    test = rows.where(F.col("split") == "test")
    err = train_mean - F.col(TARGET)
    metrics = error_metrics(test, err, n_name="n_test")
    return metrics.select(train_mean.alias("train_mean"), "n_test", "mse", "rmse", "mae")


def _evaluate(model: PipelineModel, split: DataFrame) -> DataFrame:
    """n_train, n_test and the model's mse, rmse and mae on the test rows; training rows are only counted."""
    n_train = split.where(F.col("split") == "train").agg(F.count(F.lit(1))).scalar()
    scored = gbt.score(model, split.where(F.col("split") == "test"))
    metrics = error_metrics(scored, F.col(gbt.PREDICTION_COL) - F.col(TARGET), n_name="n_test")
    return metrics.select(n_train.alias("n_train"), "n_test", "mse", "rmse", "mae")


def run_record(train: DataFrame, features: list[str], name: str, version: int, description: str,
               rmse: float, mae: float) -> DataFrame:
    """The run's record; the input example is the first training row by shelter and day, as JSON."""
    first = train.orderBy(SHELTER, DAY).limit(1)
    return first.select(
        F.lit(name).alias("name"),
        F.lit(version).cast("int").alias("version"),
        F.lit(description).alias("description"),
        F.to_json(F.struct(*features)).alias("input_example"),
        F.lit(rmse).cast("double").alias("rmse"),
        F.lit(mae).cast("double").alias("mae"),
    )


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    name: str = MODEL_NAME,
    version: int = MODEL_VERSION,
    description: str = DESCRIPTION,
    rows: tuple[DataFrame, list[str]] | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the train rows of all shelters, save under (name, version), record the run.

    ``rows`` is the result of :func:`split_features`, if the caller has it already.
    Returns the fitted model and its one-row evaluation.
    """
    split, features = rows or split_features(spark, data_dir)
    train = split.where(F.col("split") == "train")
    model = gbt.fit(train, features)
    gbt.save(model, warehouse.model(name, version))
    metrics = _evaluate(model, split).checkpoint()
    m = metrics.first()
    record = run_record(train, features, name, version, description, m["rmse"], m["mae"])
    upsert_small(spark, record, warehouse.model_runs, ["name", "version"])
    result = metrics.select(
        F.lit(name).alias("name"), F.lit(version).cast("int").alias("version"),
        "n_train", "n_test", "mse", "rmse", "mae",
    )
    return model, result


def model_train_evaluate(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    name: str = MODEL_NAME,
    version: int = MODEL_VERSION,
) -> DataFrame:
    """Fit, evaluate on the time-ordered holdout, save and record the model; one row of metrics."""
    use_utc(spark)
    wh = warehouse or registry(spark, data_dir)
    return train_and_register(spark, data_dir, wh, name, version)[1]


def trained_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    name: str = MODEL_NAME,
    version: int = MODEL_VERSION,
    rows: tuple[DataFrame, list[str]] | None = None,
) -> PipelineModel:
    """The saved model (name, version), training and registering it first, on ``rows`` if given, when there is none."""
    try:
        return gbt.load(warehouse.model(name, version))
    except Exception as err:
        if "does not exist" not in str(err) and "PATH_NOT_FOUND" not in str(err) and "Input path" not in str(err):
            raise
    return train_and_register(spark, data_dir, warehouse, name, version, rows=rows)[0]


def feature_importance_top5(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The five features with the largest normalised importance; ties by feature name."""
    use_utc(spark)
    model = trained_model(spark, data_dir, warehouse or registry(spark, data_dir))
    scores = spark.createDataFrame(gbt.importances(model), "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), "feature")
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= 5).select("rank", "feature", "importance")


def model_reload_scoring(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Holdout predictions of the model in memory next to those of the same model saved and loaded."""
    use_utc(spark)
    wh = warehouse or registry(spark, data_dir)
    split, features = split_features(spark, data_dir)
    model, _ = train_and_register(spark, data_dir, wh, rows=(split, features))
    reloaded = gbt.load(wh.model(MODEL_NAME, MODEL_VERSION))
    test = split.where(F.col("split") == "test").select(*split.columns)
    fitted = gbt.score(model, test, "prediction_fitted")
    both = gbt.score(reloaded, fitted, "prediction_reloaded")
    return both.select(SHELTER, DAY, TARGET, "prediction_fitted", "prediction_reloaded")


def feature_table_scoring(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every feature row scored by the saved model, with its holdout side, for backtesting."""
    use_utc(spark)
    split, features = split_features(spark, data_dir)
    model = trained_model(spark, data_dir, warehouse or registry(spark, data_dir), rows=(split, features))
    return gbt.score(model, split).select(SHELTER, DAY, TARGET, "prediction", "split")


def per_shelter_holdout_metrics(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The model's holdout error per shelter, unrounded."""
    scored = feature_table_scoring(spark, data_dir, warehouse).where(F.col("split") == "test")
    return error_metrics(scored, F.col("prediction") - F.col(TARGET), group=SHELTER, n_name="n_test")


def model_run_log(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The keyed model runs table after fitting the model anew and recording that run."""
    use_utc(spark)
    wh = warehouse or registry(spark, data_dir)
    train_and_register(spark, data_dir, wh)
    return spark.read.parquet(wh.model_runs).select("name", "version", "description", "input_example", "rmse", "mae")


def citywide_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single-series case: the same regressor fit and evaluated on the citywide totals."""
    use_utc(spark)
    spec = CITYWIDE_SERIES
    features = model_features(indicator_columns(dimension(spark, data_dir)), spec)
    split = split_holdout(citywide_features(spark, data_dir), spec).checkpoint()
    model = gbt.fit(split.where(F.col("split") == "train"), features)
    return _evaluate(model, split)


def walk_forward_backtest(spark: SparkSession, data_dir: str, origins: tuple[str, ...] = ORIGINS) -> DataFrame:
    """Per origin: a model fitted on all earlier rows, tested on the three months from the origin on.

    ``mean_rmse`` and ``persistence_rmse`` are the errors of forecasting the
    training mean and the last count. Origins without rows on either side are left out.
    """
    use_utc(spark)
    features = model_features(indicator_columns(dimension(spark, data_dir)))
    rows = features_in_memory(spark, data_dir).checkpoint()

    def tested(origin: str) -> tuple | None:
        start = F.lit(origin).cast("date")
        train = rows.where(F.col(DAY) < start)
        test = rows.where((F.col(DAY) >= start) & (F.col(DAY) < F.add_months(start, 3)))
        n_train, mean = train.agg(F.count(F.lit(1)), F.avg(TARGET)).first()
        if not n_train or test.isEmpty():
            return None
        scored = gbt.score(gbt.fit(train, features), test)
        errors = [F.col(gbt.PREDICTION_COL), F.lit(mean), F.col("children_lag_1")]
        squared = [F.avg((e - F.col(TARGET)) ** 2) for e in errors]
        mae = F.avg(F.abs(errors[0] - F.col(TARGET)))
        measured = scored.agg(F.count(F.lit(1)), squared[0], F.sqrt(squared[0]), mae, *map(F.sqrt, squared[1:]))
        return (date.fromisoformat(origin), n_train, *measured.first())

    # Each fit is a long row of short jobs, so fits side by side fill each other's pauses.
    with ThreadPool(max(len(origins), 1)) as pool:
        results = [r for r in pool.map(inheritable_thread_target(spark)(tested), origins) if r]
    return spark.createDataFrame(
        results,
        "origin date, n_train bigint, n_test bigint, mse double, rmse double, mae double, "
        "mean_rmse double, persistence_rmse double",
    )
