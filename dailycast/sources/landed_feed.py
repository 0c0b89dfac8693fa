"""Feed records landed as files by the API fetcher (JSON or Parquet), read as one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dailycast.functions.parsing import feed_day
from dailycast.sources.tables import CENSUS_FEED


def read_landed_feed(
    spark: SparkSession, path: str, fmt: str = "json", day_from: str | None = None, day_to: str | None = None
) -> DataFrame:
    """Landed records with the all-text schema, optionally only those whose day falls in a range.

    The range applies to the day the record describes, read by the feed's
    day rule; records whose day cannot be read are kept so validation can
    quarantine them. JSON fields are all read as text, the fetch time too,
    and a line that is no JSON object is an error.
    """
    if fmt == "json":
        text = StructType([StructField(f.name, StringType()) for f in CENSUS_FEED])
        records = spark.read.schema(text).option("mode", "FAILFAST").json(path)
        records = records.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    else:
        records = spark.read.schema(CENSUS_FEED).format(fmt).load(path)
    if day_from is None and day_to is None:
        return records
    day = feed_day("date_of_census")
    keep = F.lit(True)
    if day_from is not None:
        keep = keep & (day >= F.to_timestamp(F.lit(day_from)))
    if day_to is not None:
        keep = keep & (day <= F.to_timestamp(F.lit(day_to)))
    return records.where(day.isNull() | keep)
