"""Cleaning raw census exports and API feed records into typed daily rows.

Duplicate handling is built on one aggregate per (shelter, day) that tells
whether all of a key's rows carry the same seven counts, without collecting
the versions. Because the aggregate combines partially on the map side, a
key copied millions of times still sends one row per map task to the
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailycast.columns import COUNTS, DAY, SHELTER
from dailycast.functions.parsing import census_day, count_status, feed_day, shelter_id_text, whole_number

REASON = "reason"


@dataclass
class Ingested:
    """Rows that passed, and rejected input rows with a reason."""

    clean: DataFrame
    rejected: DataFrame


def counts_struct() -> Column:
    return F.struct(*[F.col(c) for c in COUNTS])


def collapse_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the number of rows and whether all rows carry the same seven counts.

    Output columns: ``keys``, ``n_rows``, ``agree`` and the counts of the
    agreed version (meaningful only when ``agree``). Rows agree on the tuple
    exactly when the same columns are NULL in all of them and every column has
    equal least and greatest values. Those are plain ``count``/``min``/``max``
    aggregates over few columns, so the plan is a code-generated hash aggregate
    that combines on the map side before the shuffle and needs little memory per key.
    """
    missing = sum(F.when(F.col(c).isNull(), 1 << k).otherwise(0) for k, c in enumerate(COUNTS))
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.min(missing).alias("_lo_missing"), F.max(missing).alias("_hi_missing")]
    for c in COUNTS:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    per_key = rows.groupBy(*keys).agg(*aggs)
    agree = F.col("_lo_missing") == F.col("_hi_missing")
    for c in COUNTS:
        agree = agree & F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}"))
    return per_key.select(*keys, "n_rows", agree.alias("agree"), *[F.col(f"_lo_{c}").alias(c) for c in COUNTS])


def ingest_census(raw: DataFrame, materialize=None) -> Ingested:
    """Raw census export → one typed row per (shelter_id, date_of_census).

    A row whose day text cannot be read is rejected as ``bad_date``. Rejected
    rows keep every input column, the parsed ``census_day`` and a reason. Rows
    equal in shelter, day and all seven counts count once whatever their
    record_id; a key whose rows disagree is rejected whole as ``conflict``.
    Counts are kept exactly as given (nulls, zeros and negatives included).
    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to the
    per-key aggregate when both outputs will be written, so it runs once.
    """
    parsed = raw.withColumn("_day", census_day("date_of_census"))
    dated = parsed.where(F.col("_day").isNotNull())
    versions = collapse_versions(dated, [SHELTER, "_day"])
    if materialize is not None:
        versions = materialize(versions)
    clean = versions.where("agree").select(SHELTER, F.col("_day").alias(DAY), *COUNTS)
    conflict_keys = versions.where(~F.col("agree")).select(SHELTER, "_day")
    # A semi join lets a runtime filter drop the many good rows before they are shuffled.
    conflicts = dated.join(conflict_keys, [SHELTER, "_day"], "left_semi").withColumn(REASON, F.lit("conflict"))
    undated = parsed.where(F.col("_day").isNull()).withColumn(REASON, F.lit("bad_date"))
    rejected = undated.unionByName(conflicts)
    return Ingested(clean, rejected.select(*raw.columns, F.col("_day").alias("census_day"), REASON))


def clean_census(raw: DataFrame) -> DataFrame:
    """Only the clean daily rows of :func:`ingest_census`."""
    return ingest_census(raw).clean


def dated_census(raw: DataFrame) -> DataFrame:
    """Raw census rows whose day parses, with the day as ``census_day``."""
    return raw.withColumn("census_day", census_day("date_of_census")).where(F.col("census_day").isNotNull())


def validate_feed(raw: DataFrame, lenient: bool = False) -> Ingested:
    """All-text feed records → typed increment rows, one per distinct record_key.

    A record is rejected for an unreadable shelter id (``bad_shelter``), then
    an unreadable day (``bad_date``), then, unless ``lenient``, a count that
    is neither missing nor a whole number (``bad_count``). In lenient mode
    such a count becomes NULL and ``count_errors`` says how many there were.
    Copies of a record_key are equal in every column, so dropping rows that
    are equal in every column keeps one record per key; that de-duplication
    is a hash aggregate that combines on the map side before the shuffle.
    """
    records = raw.distinct()
    statuses = [count_status(c).alias(f"_st_{c}") for c in COUNTS]
    typed = records.select(
        "*",
        shelter_id_text("shelter_id").alias("_sid"),
        feed_day("date_of_census").alias("_day"),
        *[whole_number(c).alias(f"_n_{c}") for c in COUNTS],
        *statuses,
    )
    n_bad = sum((F.col(f"_st_{c}") == "bad").cast("int") for c in COUNTS)
    typed = typed.withColumn("_bad_counts", n_bad)
    reason = F.when(F.col("_sid").isNull(), F.lit("bad_shelter")).when(F.col("_day").isNull(), F.lit("bad_date"))
    if not lenient:
        reason = reason.when(F.col("_bad_counts") > 0, F.lit("bad_count"))
    typed = typed.withColumn(REASON, reason)
    extra = [F.col("_bad_counts").cast("int").alias("count_errors")] if lenient else []
    accepted = typed.where(F.col(REASON).isNull()).select(
        "record_key",
        F.col("_sid").alias(SHELTER),
        F.col("_day").alias(DAY),
        *[F.col(f"_n_{c}").alias(c) for c in COUNTS],
        *extra,
        "fetched_at",
    )
    rejected = typed.where(F.col(REASON).isNotNull()).select(*raw.columns, REASON)
    return Ingested(accepted, rejected)


def dedupe_new_keys(records: DataFrame) -> Ingested:
    """Collapse accepted feed records to one row per (shelter_id, date_of_census).

    Records equal in all seven counts count once; a key whose records differ
    is rejected, and every record of it is returned with reason ``conflict``.
    """
    versions = collapse_versions(records, [SHELTER, DAY])
    clean = versions.where("agree").select(SHELTER, DAY, *COUNTS)
    conflict_keys = versions.where(~F.col("agree")).select(SHELTER, DAY)
    rejected = records.join(conflict_keys, [SHELTER, DAY], "left_semi").withColumn(REASON, F.lit("conflict"))
    return Ingested(clean, rejected)
