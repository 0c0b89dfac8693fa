"""Explicit schemas of the raw input tables and a reader for them.

Inputs are read with a declared schema, never an inferred one, so a
changed export fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dailycast.columns import COUNTS

SHELTER_CENSUS = StructType(
    [
        StructField("record_id", LongType()),
        StructField("shelter_id", LongType()),
        StructField("provider_code", StringType()),
        StructField("date_of_census", StringType()),
        *[StructField(c, LongType()) for c in COUNTS],
        StructField("report_comment", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# API records as landed: every field is text except the fetch time.
CENSUS_FEED = StructType(
    [
        StructField("record_key", StringType()),
        StructField("shelter_id", StringType()),
        StructField("date_of_census", StringType()),
        *[StructField(c, StringType()) for c in COUNTS],
        StructField("fetched_at", TimestampType()),
    ]
)

ECON_FORECASTS = StructType(
    [
        StructField("forecast_id", LongType()),
        StructField("reference_year", IntegerType()),
        StructField("economic_indicator", StringType()),
        StructField("forecast_value", StringType()),
        StructField("forecast_date", DateType()),
        StructField("forecast_source", StringType()),
    ]
)

SHELTERS = StructType(
    [
        StructField("shelter_id", LongType()),
        StructField("shelter_code", StringType()),
        StructField("provider_code", StringType()),
        StructField("borough", StringType()),
        StructField("shelter_type", StringType()),
        StructField("capacity", IntegerType()),
        StructField("opened_on", DateType()),
        StructField("closed_on", DateType()),
        StructField("updated_at", TimestampType()),
    ]
)

PREDICTION_LOG = StructType(
    [
        StructField("shelter_id", LongType()),
        StructField("date_of_census", TimestampType()),
        StructField("predicted_children_in_shelter", LongType()),
        StructField("total_children_in_shelter", LongType()),
        StructField("model_version", IntegerType()),
        StructField("logged_at", TimestampType()),
    ]
)

SCHEMAS = {
    "shelter_census": SHELTER_CENSUS,
    "census_feed": CENSUS_FEED,
    "econ_forecasts": ECON_FORECASTS,
    "shelters": SHELTERS,
    "prediction_log": PREDICTION_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shelter_census")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_feed")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "econ_forecasts")


def shelters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shelters")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")
