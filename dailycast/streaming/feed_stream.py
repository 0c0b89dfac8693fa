"""The landed API feed as a stream: validation, and the daily update run per arrival day."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.columns import DAY, SHELTER, TARGET
from dailycast.operators import model as gbt
from dailycast.operators.ingest import validate_feed
from dailycast.plans.daily import PREDICTED, prediction_writer, run_ordered_update, run_update
from dailycast.plans.training import MODEL_NAME, MODEL_VERSION
from dailycast.session import use_utc
from dailycast.sources.store import Warehouse, read_if_exists, read_keyed, read_partitions, write_partitions
from dailycast.sources.tables import CENSUS_FEED

BATCH = "batch_id"
FETCHED = "fetched_day"


def feed_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet", files_per_batch: int | None = None):
    """Landed feed files as a stream with the all-text schema.

    The files are taken oldest first, ``files_per_batch`` at a time (all
    that are waiting when None). Copies are removed per micro-batch by
    :func:`unseen_records`.
    """
    reader = spark.readStream.schema(CENSUS_FEED).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir)


def unseen_records(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """One row per record_key of the micro-batch that no earlier micro-batch has taken, materialised.

    Copies of a record are equal in every column, so ``distinct`` removes
    them with a map-side aggregate: a key copied many times never lands in
    one task. Keys taken before are the ``seen`` table written by earlier
    micro-batches, kept by UTC day of ``fetched_at``. As copies share that
    day, only the days of this batch are read back, and nothing about past
    keys is held in memory between batches. A replayed micro-batch ignores its own
    earlier entry, so it takes the same records again. The batch's keys are
    recorded under its id before it is processed.
    """
    # Records without a fetch time are kept together under a day of their own.
    fetched = F.coalesce(F.to_date("fetched_at"), F.to_date(F.lit("1970-01-01")))
    records = batch.distinct().withColumn(FETCHED, fetched).checkpoint()
    days = sorted(r[0] for r in records.select(FETCHED).distinct().collect())
    seen = read_partitions(spark, seen_path, days, partition_by=FETCHED) if days else None
    if seen is not None:
        earlier = seen.where(F.col(BATCH) < batch_id).select("record_key")
        records = records.join(earlier, "record_key", "left_anti").checkpoint()
    write_partitions(records.select("record_key", FETCHED, F.lit(batch_id).alias(BATCH)), seen_path, FETCHED, BATCH)
    return records.drop(FETCHED)


def run_to_end(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def validate_stream(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse, fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate every landed record once; accepted rows and quarantined ones are kept per batch.

    Each micro-batch overwrites only its own ``batch_id`` partition, so a
    batch replayed after a failure replaces its earlier output instead of
    adding to it. Runs until the files present at start are processed.
    """
    use_utc(spark)
    accepted_path = warehouse.table("validated_feed")
    rejected_path = warehouse.quarantine("feed_stream")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = validate_feed(unseen_records(spark, batch, warehouse.table("seen_feed_keys"), batch_id))
        write_partitions(result.clean.withColumn(BATCH, F.lit(batch_id)), accepted_path, BATCH)
        write_partitions(result.rejected.withColumn(BATCH, F.lit(batch_id)), rejected_path, BATCH)

    query = (
        feed_stream(spark, landing_dir, fmt, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.checkpoint("feed_validate"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    stored = read_if_exists(spark, accepted_path)
    if stored is None:
        return validate_feed(spark.createDataFrame([], CENSUS_FEED)).clean
    return stored.drop(BATCH)


def scoring_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    fmt: str = "parquet",
    name: str = MODEL_NAME,
    version: int = MODEL_VERSION,
) -> DataFrame:
    """The whole daily job over the landed feed: new days get their features and a logged prediction.

    The warehouse must hold the backfilled tables and the saved model. Returns the prediction log.
    """
    features = update_stream(spark, landing_dir, warehouse, fmt, model=gbt.load(warehouse.model(name, version)))
    logged = read_keyed(spark, warehouse.predictions)
    if logged is None:
        return features.select(SHELTER, DAY, F.lit(0).cast("bigint").alias(PREDICTED), TARGET)
    return logged


def update_stream(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse, fmt: str = "parquet",
    files_per_batch: int | None = None, model: PipelineModel | None = None,
) -> DataFrame:
    """Run the daily update over the landed feed, one UTC arrival day after another.

    Each micro-batch is validated, then its records are applied per UTC day
    of ``fetched_at`` in ascending order against the daily table as the
    earlier days left it, so a day that arrives after a later day of the
    same shelter was stored is skipped, as the scheduled run would skip it.
    A micro-batch holding several arrival days is applied in one pass that
    gives the same rows as applying the days one by one. Feature rows are
    logged by shelter and day before the daily table advances.
    Replaying a batch finds its records at or before the marks and writes
    nothing, so the log keeps the first run's rows. With ``model`` every new
    feature row is scored and its prediction stored.
    """
    use_utc(spark)
    hooks = [] if model is None else [prediction_writer(spark, model, warehouse)]
    log = warehouse.runs("stream")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = validate_feed(unseen_records(spark, batch, warehouse.table("seen_update_keys"), batch_id))
        if not result.rejected.isEmpty():
            write_partitions(
                result.rejected.withColumn(BATCH, F.lit(batch_id)), warehouse.quarantine("feed_stream"), BATCH
            )
        accepted = result.clean.withColumn(FETCHED, F.to_date("fetched_at"))
        run_ordered_update(spark, accepted, warehouse, FETCHED, log_path=log, hooks=hooks)

    query = (
        feed_stream(spark, landing_dir, fmt, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.checkpoint("daily_update"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    logged = read_keyed(spark, log)
    if logged is None:
        # No day produced rows: an empty result with the feature rows' columns.
        return run_update(spark, validate_feed(spark.createDataFrame([], CENSUS_FEED)).clean, warehouse)
    return logged
