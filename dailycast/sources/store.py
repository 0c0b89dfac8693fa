"""Keyed Parquet tables: a warehouse layout, keyed upsert and per-run outputs.

Parquet has no MERGE, so an upsert rewrites only the date partitions the
new rows touch: it reads those partitions, drops the rows whose keys are
replaced, adds the new rows and writes the partitions back with dynamic
partition overwrite. Untouched partitions are never read or written. The
store is single-writer and a multi-partition write is not atomic: a batch
written again after a failure restores its own rows. Tables whose latest day
says what was applied already are written one month after the other, oldest
first (``in_order``), so a stop never leaves a later month ahead of a missing one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.columns import DAY
from dailycast.functions.calendar import month_start
from dailycast.session import fresh_folder

MONTH = "census_month"


@dataclass(frozen=True)
class Warehouse:
    """Where one deployment keeps its tables, models and checkpoints."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        return cls(fresh_folder(spark, label))

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @property
    def daily(self) -> str:
        return self.table("daily")

    @property
    def exported_keys(self) -> str:
        """Keys of the daily table that came from the last census export."""
        return self.table("exported_keys")

    @property
    def features(self) -> str:
        return self.table("features")

    def feature_version(self, version: int) -> str:
        """The feature table of a version; the first one is ``features``."""
        return self.features if version == 1 else self.table(f"features_v{version}")

    @property
    def borough_totals(self) -> str:
        return self.table("borough_totals")

    @property
    def predictions(self) -> str:
        return self.table("predictions")

    @property
    def model_runs(self) -> str:
        return self.table("model_runs")

    @property
    def annual_cache(self) -> str:
        return f"{self.root}/cache/annual_dimension"

    def quarantine(self, source: str) -> str:
        return f"{self.root}/quarantine/{source}"

    def model(self, name: str, version: int) -> str:
        return f"{self.root}/models/{name}/v{version}"

    def runs(self, job: str) -> str:
        return f"{self.root}/runs/{job}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """A keyed table without its storage partition column."""
    df = read_if_exists(spark, path)
    return None if df is None else df.drop(MONTH)


def read_since(spark: SparkSession, path: str, since, day: str = DAY) -> DataFrame | None:
    """Rows of a keyed table dated on or after ``since`` (a date or timestamp).

    The bound is applied to the month partition column as well as to the
    day, so months before it are pruned from the scan.
    """
    df = read_if_exists(spark, path)
    if df is None:
        return None
    bound = F.lit(since).cast("timestamp")
    return df.where((F.col(MONTH) >= F.trunc(F.to_date(bound), "month")) & (F.col(day) >= bound)).drop(MONTH)


def with_month(df: DataFrame, day: str = DAY) -> DataFrame:
    return df if MONTH in df.columns else df.withColumn(MONTH, month_start(day))


def write_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite), by default its months."""
    columns = partition_by or (MONTH,)
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def read_partitions(spark: SparkSession, path: str, values: list, partition_by: str = MONTH) -> DataFrame | None:
    """Only the listed partitions of the table at ``path``; None when none of them exists.

    Reading the partition directories directly lists just those folders,
    not the whole table, which keeps a daily upsert's cost independent of
    how much history is stored.
    """
    pattern = f"{path}/{partition_by}={{{','.join(str(v) for v in values)}}}"
    try:
        return spark.read.option("basePath", path).parquet(pattern)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def upsert(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    keys: list[str],
    day: str = DAY,
    materialized: bool = False,
    in_order: bool = False,
) -> None:
    """Insert or replace ``new`` rows by ``keys`` in the month-partitioned table at ``path``.

    ``new`` must hold one row per key. It is checkpointed first because it
    is read twice (callers pass ``materialized=True`` when it already is).
    The touched months, bounded by the calendar, are the only thing
    collected to the driver; only their partitions are read and rewritten.
    Rows are rebalanced by month before writing so each month gets a few
    evenly sized files, splitting months that are large. With ``in_order``
    each month is committed by itself, ascending.
    """
    new = with_month(new, day)
    if not materialized:
        new = new.checkpoint()
    months = sorted(r[0] for r in new.select(MONTH).distinct().collect())
    for batch in [[month] for month in months] if in_order else [months] if months else []:
        rows, old = new.where(F.col(MONTH).isin(batch)), read_partitions(spark, path, batch)
        if old is not None:
            rows = old.join(rows.select(*keys), keys, "left_anti").unionByName(rows.select(*old.columns))
        write_partitions(rows, path)


def replace_keys(
    spark: SparkSession, new: DataFrame, replaced: DataFrame, path: str, keys: list[str], day: str = DAY
) -> None:
    """Replace every row whose key is in ``replaced`` by the rows of ``new`` (a subset of those keys).

    Keys in ``replaced`` without a row in ``new`` are deleted. Only the
    months of the replaced keys are read and rewritten. Both inputs must be
    materialised, as each is read twice.
    """
    replaced = with_month(replaced.select(*keys), day)
    months = sorted(r[0] for r in replaced.select(MONTH).distinct().collect())
    if not months:
        return
    new = with_month(new, day)
    old = read_partitions(spark, path, months)
    if old is None:
        write_partitions(new, path)
        return
    merged = old.join(replaced.select(*keys), keys, "left_anti").unionByName(new.select(*old.columns)).checkpoint()
    replace_months(spark, merged, path, {r[0] for r in old.select(MONTH).distinct().collect()})


def replace_months(spark: SparkSession, rows: DataFrame, path: str, stored: set) -> None:
    """Replace the ``stored`` months of a table by ``rows``, which must be materialised.

    Old files go only when all new ones are written, so a write that fails leaves the table as it was.
    """
    after = {r[0] for r in rows.select(MONTH).distinct().collect()}
    write_partitions(rows, path)
    nothing = spark.createDataFrame([], rows.drop(MONTH).schema)
    for month in sorted(stored - after):
        # Dynamic overwrite only replaces months that receive rows; one left without any gets an empty file.
        nothing.write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")


BUCKET = "key_bucket"


def upsert_keyed_buckets(
    spark: SparkSession, new: DataFrame, path: str, keys: list[str], buckets: int = 64
) -> None:
    """Keyed upsert for tables without a date, partitioned by a hash bucket of the keys.

    Only the buckets holding new keys are read and rewritten, so each
    upsert touches about ``min(new keys, buckets)`` of ``buckets`` folders.
    """
    new = new.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets))).checkpoint()
    touched = sorted(r[0] for r in new.select(BUCKET).distinct().collect())
    if not touched:
        return
    old = read_partitions(spark, path, touched, partition_by=BUCKET)
    merged = new if old is None else old.join(new.select(*keys), keys, "left_anti").unionByName(new)
    write_partitions(merged, path, BUCKET)


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = MONTH) -> None:
    """Write a whole table, replacing what was there (used by full rebuilds)."""
    writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def upsert_small(spark: SparkSession, new: DataFrame, path: str, keys: list[str]) -> None:
    """Keyed upsert for small unpartitioned tables such as the model runs.

    The merged rows are checkpointed before the overwrite so the write does
    not read the files it replaces.
    """
    old = read_if_exists(spark, path)
    merged = new if old is None else old.join(new.select(*keys), keys, "left_anti").unionByName(new)
    merged.checkpoint().write.mode("overwrite").parquet(path)
