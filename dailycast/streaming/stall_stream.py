"""Alerts from the running feed about shelters that stop delivering new days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailycast.columns import DAY, SHELTER
from dailycast.operators.incremental import high_water_marks
from dailycast.operators.ingest import validate_feed
from dailycast.session import use_utc
from dailycast.sources.store import Warehouse, read_keyed, read_partitions, upsert, write_partitions
from dailycast.streaming.feed_stream import BATCH, feed_stream, run_to_end

ADVANCES = f"{SHELTER} bigint, last_day timestamp, since timestamp, clock timestamp"
ALERTS = f"{SHELTER} bigint, last_day timestamp, stalled_since timestamp, alert_at timestamp, resumed_at timestamp"


def first_arrivals(records: DataFrame) -> DataFrame:
    """Per shelter and instant the latest of the days that came for the first time (shelter, since, last_day).

    Copies and restatements of a day fall away in a map-side aggregate, so few rows per shelter are left.
    """
    days = records.where("fetched_at IS NOT NULL").groupBy(SHELTER, DAY).agg(F.min("fetched_at").alias("since"))
    return days.groupBy(SHELTER, "since").agg(F.max(DAY).alias("last_day"))


def advances(known: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The ``known`` last advance of each shelter and all later ones, with ``resumed_at``, the next advance."""
    steps = known.select(SHELTER, "last_day", "since", F.lit(0).alias("new")).unionByName(
        arrivals.select(SHELTER, "last_day", "since", F.lit(1).alias("new"))
    )
    in_order = Window.partitionBy(SHELTER).orderBy("new", "since")
    highest = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        steps.withColumn("highest", highest)
        .where("new = 0 OR highest IS NULL OR last_day > highest")
        .withColumn("resumed_at", F.lead("since").over(in_order))
    )


def stall_alert_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    silence_hours: int = 36,
) -> DataFrame:
    """Raise an alert when a shelter has delivered no new day for more than ``silence_hours``.

    A shelter advances when a record comes for a day later than its latest one in the warehouse's daily
    table and than all that the feed brought before. The latest ``fetched_at`` taken so far is the
    stream's clock: each micro-batch checks all shelters against it, so an alert doesn't wait for the
    shelter's next record. When the shelter advances again, its alert gets ``resumed_at``.
    Files must come in order of ``fetched_at``; records without one are ignored.

    Each micro-batch reads the shelters' last advances as the batch before left them and writes its
    own, and alerts are stored by shelter and instant. A batch that runs again repeats the same alerts.
    """
    use_utc(spark)
    state, alerts = warehouse.table("shelter_advances"), warehouse.table("stall_alerts")

    def known_before(batch_id: int) -> DataFrame:
        if batch_id:
            stored = read_partitions(spark, state, [batch_id - 1], BATCH)
            return spark.createDataFrame([], ADVANCES) if stored is None else stored.drop(BATCH)
        daily = read_keyed(spark, warehouse.daily)
        if daily is None:
            return spark.createDataFrame([], ADVANCES)
        never = F.lit(None).cast("timestamp")
        return high_water_marks(daily).select(SHELTER, F.col("mark").alias("last_day"), never.alias("since"), never.alias("clock"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = validate_feed(batch)
        write_partitions(result.rejected.withColumn(BATCH, F.lit(batch_id)), warehouse.quarantine("stall_stream"), BATCH)
        records = result.clean.select(SHELTER, DAY, "fetched_at").checkpoint()
        known = known_before(batch_id).checkpoint()
        before = known.agg(F.max("clock")).first()[0]
        clock = F.lit(max(filter(None, (before, records.agg(F.max("fetched_at")).first()[0])), default=None)).cast("timestamp")
        steps = advances(known, first_arrivals(records)).checkpoint()

        due = F.col("since") + F.expr(f"INTERVAL {silence_hours} HOURS")
        raised_before = F.coalesce(due < F.lit(before).cast("timestamp"), F.lit(False))
        stalls = steps.where((F.coalesce("resumed_at", clock) > due) & (F.col("resumed_at").isNotNull() | ~raised_before))
        named = stalls.select(SHELTER, "last_day", F.col("since").alias("stalled_since"), due.alias("alert_at"), "resumed_at")
        upsert(spark, named, alerts, [SHELTER, "stalled_since"], day="stalled_since")

        latest = steps.groupBy(SHELTER).agg(F.max(F.struct("last_day", "since")).alias("last")).select(SHELTER, "last.*")
        write_partitions(latest.select("*", clock.alias("clock"), F.lit(batch_id).alias(BATCH)), state, BATCH)

    query = (
        feed_stream(spark, landing_dir, fmt, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.checkpoint("stall_alerts"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    raised = read_keyed(spark, alerts)
    return spark.createDataFrame([], ALERTS) if raised is None else raised
