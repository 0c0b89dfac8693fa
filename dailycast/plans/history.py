"""The census as it was known at any past instant, from every version that was ever reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailycast.columns import COUNTS, DAY, SHELTER
from dailycast.operators.ingest import collapse_versions, dated_census
from dailycast.plans.common import accepted_feed
from dailycast.session import use_utc
from dailycast.sources import tables
from dailycast.sources.store import Warehouse, overwrite_table, read_keyed, with_month

KEY = [SHELTER, DAY]
SINCE, UNTIL = "known_since", "superseded_at"


def reported_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every shelter-day as the export and the feed gave them, with the instant they became known."""
    exported = dated_census(tables.census(spark, data_dir)).select(
        SHELTER, F.col("census_day").alias(DAY), F.col("loaded_at").alias(SINCE), *COUNTS
    )
    fed = accepted_feed(spark, data_dir).select(SHELTER, DAY, F.col("fetched_at").alias(SINCE), *COUNTS)
    return exported.unionByName(fed)


def with_validity(versions: DataFrame) -> DataFrame:
    """``versions``, one per shelter-day and instant, with the instant at which other counts replaced them.

    A version that repeats the counts before it begins nothing new.
    """
    in_time = Window.partitionBy(*KEY).orderBy(SINCE)
    counts = F.struct(*COUNTS)
    repeats = F.lag(counts).over(in_time).isNotNull() & F.lag(counts).over(in_time).eqNullSafe(counts)
    changes = versions.withColumn("repeats", repeats).where(~F.col("repeats")).drop("repeats")
    return changes.withColumn(UNTIL, F.lead(SINCE).over(in_time))


def store_census_versions(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> None:
    """Store every version with the interval in which it held; those that contradict each other are quarantined."""
    judged = collapse_versions(reported_versions(spark, data_dir), [*KEY, SINCE]).checkpoint()
    contradicting = judged.where(~F.col("agree")).select(*KEY, SINCE, "n_rows")
    overwrite_table(with_month(contradicting), warehouse.quarantine("census_versions"))
    agreed = judged.where("agree").select(*KEY, *COUNTS, SINCE)
    overwrite_table(with_month(with_validity(agreed)), warehouse.table("census_versions"))


def census_as_known_on(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    known_on: str = "2026-11-15 00:00:00",
) -> DataFrame:
    """One row per shelter-day reported by ``known_on`` (UTC): the counts that held then, since when, and until when.

    The versions are stored on the first call with a warehouse; later calls answer from them.
    """
    use_utc(spark)
    wh = warehouse or Warehouse.fresh(spark)
    stored = read_keyed(spark, wh.table("census_versions"))
    if stored is None:
        store_census_versions(spark, data_dir, wh)
        stored = read_keyed(spark, wh.table("census_versions"))
    instant = F.lit(known_on).cast("timestamp")
    held = (F.col(SINCE) <= instant) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > instant))
    return stored.where(held).select(*KEY, *COUNTS, SINCE, UNTIL)
