"""Backfill jobs: raw census → clean daily table; forecasts → annual dimension; both → features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailycast.columns import DAY, SHELTER
from dailycast.operators.features import feature_rows
from dailycast.operators.indicators import annual_dimension, published_dimension
from dailycast.operators.ingest import ingest_census
from dailycast.session import use_utc
from dailycast.sources import tables
from dailycast.sources.annual_cache import read_annual_cache, write_annual_cache
from dailycast.sources.census_export import read_census_export
from dailycast.sources.store import (
    MONTH,
    Warehouse,
    overwrite_table,
    read_if_exists,
    read_keyed,
    replace_months,
    with_month,
)

KEY = [SHELTER, DAY]


def _warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    use_utc(spark)
    return warehouse or Warehouse.fresh(spark)


def store_clean_census(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, raw: DataFrame | None = None
) -> None:
    """Write the clean daily table (month partitions) and the census quarantine.

    ``raw`` replaces the census table of ``data_dir`` (for example rows read
    from export CSV files). A rerun replaces every row that came from the
    last export, also where the new one has none for its key, and keeps the
    days that the feed added since. If the write fails, the daily table stays
    as it was, and running the job again completes it.
    """
    raw = tables.census(spark, data_dir) if raw is None else raw
    result = ingest_census(raw, materialize=lambda df: df.checkpoint())
    clean = result.clean.checkpoint()
    stored, exported = read_keyed(spark, warehouse.daily), read_if_exists(spark, warehouse.exported_keys)
    if stored is None:
        overwrite_table(with_month(clean), warehouse.daily)
    else:
        known = clean.select(*KEY) if exported is None else exported.unionByName(clean.select(*KEY))
        daily = clean.unionByName(stored.join(known, KEY, "left_anti").select(*clean.columns))
        months = {r[0] for r in with_month(stored).select(MONTH).distinct().collect()}
        replace_months(spark, with_month(daily).checkpoint(), warehouse.daily, months)
    overwrite_table(clean.select(*KEY), warehouse.exported_keys, partition_by=None)
    overwrite_table(result.rejected, warehouse.quarantine("census"), partition_by="reason")


def census_backfill_ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean daily table: one typed row per shelter and day, bad and conflicting rows quarantined.

    Rows are read with an explicit schema; rejected rows keep all input
    columns plus a reason. The table is partitioned by month of the day and
    a rerun replaces what the last export brought and keeps what the feed added.
    """
    wh = _warehouse(spark, warehouse)
    store_clean_census(spark, data_dir, wh)
    return read_keyed(spark, wh.daily)


def census_csv_ingest(spark: SparkSession, export_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The clean daily table built from census export CSV files with the export's own headers."""
    wh = _warehouse(spark, warehouse)
    store_clean_census(spark, export_dir, wh, raw=read_census_export(spark, export_dir))
    return read_keyed(spark, wh.daily)


def annual_indicator_build(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Wide annual dimension of averaged economic forecasts, also written to its CSV cache."""
    wh = _warehouse(spark, warehouse)
    dimension = annual_dimension(tables.forecasts(spark, data_dir))
    write_annual_cache(dimension, wh.annual_cache)
    return dimension


def annual_dimension_reload(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The annual dimension as a daily run sees it: read back from the CSV cache with declared types."""
    wh = _warehouse(spark, warehouse)
    if warehouse is None:
        annual_indicator_build(spark, data_dir, wh)
    return read_annual_cache(spark, wh.annual_cache)


def prepare_warehouse(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> None:
    """Backfill the daily table and the annual cache of an empty warehouse."""
    store_clean_census(spark, data_dir, warehouse)
    annual_indicator_build(spark, data_dir, warehouse)


def store_features(spark: SparkSession, warehouse: Warehouse) -> None:
    """Derive all feature rows from the stored daily table; rows of days that are gone go too."""
    daily = read_keyed(spark, warehouse.daily)
    dimension = read_annual_cache(spark, warehouse.annual_cache)
    overwrite_table(with_month(feature_rows(daily, dimension)), warehouse.features)


def feature_table_backfill(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Model-ready rows for every shelter, stored keyed by shelter and day.

    Lags count rows within each shelter in date order and are taken before
    incomplete rows are dropped. Rerunning on the same input leaves the
    stored table unchanged.
    """
    wh = _warehouse(spark, warehouse)
    prepare_warehouse(spark, data_dir, wh)
    store_features(spark, wh)
    return read_keyed(spark, wh.features)


def point_in_time_feature_version(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Version 2 of the feature table: on each day only forecasts published by then count.

    It is stored beside version 1, which is built first if there is none and
    stays as it is. Training on version 2 uses no knowledge of the future.
    """
    wh = _warehouse(spark, warehouse)
    if read_if_exists(spark, wh.features) is None:
        prepare_warehouse(spark, data_dir, wh)
        store_features(spark, wh)
    known = published_dimension(tables.forecasts(spark, data_dir))
    overwrite_table(with_month(feature_rows(read_keyed(spark, wh.daily), known)), wh.feature_version(2))
    return read_keyed(spark, wh.feature_version(2))


def features_in_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows computed straight from the raw tables, without storing anything."""
    use_utc(spark)
    daily = ingest_census(tables.census(spark, data_dir)).clean
    return feature_rows(daily, annual_dimension(tables.forecasts(spark, data_dir)))
