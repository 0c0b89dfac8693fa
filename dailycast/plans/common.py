"""Inputs shared by many jobs, computed from the raw tables without storing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.operators.indicators import annual_dimension
from dailycast.operators.ingest import Ingested, clean_census, ingest_census, validate_feed
from dailycast.session import use_utc
from dailycast.sources import tables


def clean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean daily rows: one typed row per shelter and day."""
    use_utc(spark)
    return clean_census(tables.census(spark, data_dir))


def census_ingest(spark: SparkSession, data_dir: str) -> Ingested:
    use_utc(spark)
    return ingest_census(tables.census(spark, data_dir))


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide annual indicator dimension."""
    use_utc(spark)
    return annual_dimension(tables.forecasts(spark, data_dir))


def accepted_feed(spark: SparkSession, data_dir: str, lenient: bool = False) -> DataFrame:
    """Feed records that validate, one per record_key."""
    use_utc(spark)
    return validate_feed(tables.feed(spark, data_dir), lenient=lenient).clean


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shelter roster with the borough trimmed and lower-cased (NULL stays NULL)."""
    trimmed = F.regexp_replace(F.col("borough"), r"^\s+|\s+$", "")
    return tables.shelters(spark, data_dir).withColumn("borough", F.lower(trimmed))
