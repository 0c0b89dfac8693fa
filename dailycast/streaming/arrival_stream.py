"""Citywide totals of each census day from the running feed, published once the day is closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.columns import DAY, SHELTER, TARGET
from dailycast.functions.calendar import month_start
from dailycast.operators.ingest import validate_feed
from dailycast.session import use_utc
from dailycast.sources.store import MONTH, Warehouse, read_if_exists, read_keyed, upsert, with_month, write_partitions
from dailycast.sources.tables import CENSUS_FEED
from dailycast.streaming.feed_stream import BATCH, feed_stream, run_to_end, unseen_records

INDIVIDUALS = "total_individuals_in_shelter"


def day_totals(records: DataFrame, closing: Column) -> DataFrame:
    """Totals per census day over each shelter's last record fetched by ``closing``, and how many came later."""
    on_time = F.coalesce(F.col("fetched_at") <= closing, F.lit(False))
    order = F.when(on_time, F.struct("fetched_at", "record_key"))
    per_shelter = records.groupBy(DAY, SHELTER).agg(
        F.max_by(F.struct(TARGET, INDIVIDUALS), order).alias("last"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(~on_time).alias("late"),
    )
    return per_shelter.groupBy(DAY).agg(
        F.sum(f"last.{TARGET}").alias("children"),
        F.sum(f"last.{INDIVIDUALS}").alias("individuals"),
        F.count_if(F.col("on_time") > 0).alias("n_shelters"),
        F.sum("on_time").alias("n_records"),
        F.sum("late").alias("n_late"),
    )


def arrival_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    grace_days: int = 3,
) -> DataFrame:
    """Publish a census day's totals when the feed has moved past ``grace_days`` after its end.

    The latest ``fetched_at`` taken so far is the stream's clock. Whether a record is late follows from
    its own ``fetched_at``, so files may be taken in any order: one that brings records of a
    published day corrects that day. Each micro-batch reads only the months in which days closed or
    that its records name. The result also has the days still open, as they stand; those are not published.
    """
    use_utc(spark)
    arrivals, clocks, published = (warehouse.table(f"arrival_{name}") for name in ("records", "clocks", "totals"))
    closing = F.col(DAY) + F.expr(f"INTERVAL {grace_days + 1} DAYS")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        result = validate_feed(unseen_records(spark, batch, warehouse.table("seen_arrival_keys"), batch_id))
        mark = F.lit(batch_id).alias(BATCH)
        write_partitions(result.rejected.select("*", mark), warehouse.quarantine("arrival_stream"), BATCH)
        records = with_month(result.clean).select("*", mark).checkpoint()
        if records.isEmpty():
            return
        write_partitions(records, arrivals, MONTH, BATCH)
        write_partitions(records.agg(F.max("fetched_at").alias("fetched_at")).select("*", mark), clocks, BATCH)
        earlier = F.when(F.col(BATCH) < batch_id, F.col("fetched_at"))
        before, now = spark.read.parquet(clocks).agg(F.max(earlier), F.max("fetched_at")).first()
        months = [r[0] for r in records.select(MONTH).distinct().collect()]
        just_closed = F.lit(before).cast("timestamp") <= closing
        oldest = month_start(F.lit(before).cast("timestamp") - F.expr(f"INTERVAL {grace_days + 1} DAYS"))
        named = records.select(DAY).distinct().withColumn("named", F.lit(True))
        closed = spark.read.parquet(arrivals).where(F.col(MONTH).isin(months) | (F.col(MONTH) >= oldest))
        closed = closed.where(closing < F.lit(now)).join(named, DAY, "left").where(F.col("named") | just_closed)
        upsert(spark, day_totals(closed, closing), published, [DAY])

    query = (
        feed_stream(spark, landing_dir, fmt, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.checkpoint("arrival_totals"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    stored = read_if_exists(spark, arrivals)
    if stored is None:
        return day_totals(validate_feed(spark.createDataFrame([], CENSUS_FEED)).clean, closing)
    now = spark.read.parquet(clocks).agg(F.max("fetched_at")).first()[0]
    first_open = month_start(F.lit(now) - F.expr(f"INTERVAL {grace_days + 1} DAYS"))
    still_open = day_totals(stored.where((F.col(MONTH) >= first_open) & (closing >= F.lit(now))), closing)
    totals = read_keyed(spark, published)
    return still_open if totals is None else totals.unionByName(still_open)
