"""The newest forecast per shelter, kept up to date while the prediction log grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.columns import DAY, SHELTER
from dailycast.session import use_utc
from dailycast.sources.store import Warehouse, read_if_exists, upsert_keyed_buckets
from dailycast.sources.tables import PREDICTION_LOG

PREDICTED = "predicted_children_in_shelter"


def latest_forecast_stream(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse, fmt: str = "parquet",
    files_per_batch: int | None = None, buckets: int = 64,
) -> DataFrame:
    """Per shelter the logged row with the greatest day, then logged_at, then prediction.

    A streaming aggregation keeps one struct per shelter in the state store
    (bounded by the number of shelters, not by the log), emits the shelters
    that changed in each batch, and those are upserted by shelter_id into
    the result table. Batch boundaries and restarts do not change the
    final table, because ``max`` is associative and the upsert is keyed.
    A batch rewrites only the ``buckets`` that hold its shelters: set about
    one per 10,000 shelters or more, and keep the number for a table's life.
    """
    use_utc(spark)
    path = warehouse.table("latest_forecast")
    reader = spark.readStream.schema(PREDICTION_LOG).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    latest = reader.load(landing_dir).groupBy(SHELTER).agg(
        F.max(F.struct(DAY, "logged_at", PREDICTED)).alias("_row")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(SHELTER, F.col(f"_row.{DAY}").alias(DAY), F.col(f"_row.{PREDICTED}").alias("predicted_children"))
        upsert_keyed_buckets(spark, rows, path, [SHELTER], buckets)

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.checkpoint("latest_forecast"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    stored = read_if_exists(spark, path)
    if stored is None:
        return spark.createDataFrame([], f"{SHELTER} bigint, {DAY} timestamp, predicted_children bigint")
    return stored.select(SHELTER, DAY, "predicted_children")
