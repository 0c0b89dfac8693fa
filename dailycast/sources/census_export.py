"""The census export as CSV files with the export's own column headers.

The export names its columns in title case ('Date of Census', 'Total
Children in Shelter'); the reader declares the schema under those names,
checks them against the header line, and normalises them to the snake_case
names the rest of the library uses (lower case, spaces to underscores).
Every value keeps the type the raw table has, so the same ingest applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from dailycast.sources.tables import SHELTER_CENSUS

# Column headers of the census export, in file order.
EXPORT_HEADERS = (
    "Record ID",
    "Shelter ID",
    "Provider Code",
    "Date of Census",
    "Total Adults in Shelter",
    "Total Children in Shelter",
    "Total Individuals in Shelter",
    "Single Adult Men in Shelter",
    "Single Adult Women in Shelter",
    "Families with Children in Shelter",
    "Adult Families in Shelter",
    "Report Comment",
    "Loaded At",
)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def normalize_header(name: str) -> str:
    """'Date of Census' → 'date_of_census': lower case, each space an underscore."""
    return name.lower().replace(" ", "_")


def export_schema() -> StructType:
    """The raw census schema under the export's header names."""
    by_name = {f.name: f for f in SHELTER_CENSUS.fields}
    return StructType([StructField(h, by_name[normalize_header(h)].dataType, True) for h in EXPORT_HEADERS])


def read_census_export(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read export CSV files into the raw census columns.

    The header line must name the export's columns (checked, not assumed);
    values that do not fit their declared type fail the read. Set
    ``multiline`` only when quoted fields span lines, since such files
    cannot be split between tasks.
    """
    df = (
        spark.read.schema(export_schema())
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", multiline)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return df.toDF(*[normalize_header(c) for c in df.columns])


def write_census_export(df: DataFrame, path: str) -> None:
    """Write raw census rows as export CSV files with the export's headers."""
    named = df.select(*SHELTER_CENSUS.fieldNames()).toDF(*EXPORT_HEADERS)
    named.write.mode("errorifexists").option("header", True).option("timestampFormat", TIMESTAMP_FORMAT).csv(path)
