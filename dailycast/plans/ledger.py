"""The scheduled daily job with a journal: what every day's run took in, stored, scored and logged.

A run writes down its plan before it changes any table, and closes its entry when
all tables are written. After a stop, days with an open entry run again under the
same plan. As all writes go by key and the daily table advances last, that neither
loses nor repeats a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.columns import DAY
from dailycast.operators.incremental import split_by_mark
from dailycast.operators.ingest import collapse_versions
from dailycast.plans.daily import (
    DEFAULT_AS_OF,
    KEY,
    deployed,
    feed_until,
    frontier,
    prediction_writer,
    run_ordered_update,
    tail_marks,
)
from dailycast.plans.training import registry, trained_model
from dailycast.session import use_utc
from dailycast.sources.store import Warehouse, read_keyed, upsert

RUN_DAY = "run_day"
COLUMNS = (RUN_DAY, "n_records", "n_skipped", "n_conflict_keys", "n_stored", "n_features", "n_predictions")


def planned_runs(records: DataFrame, marks: DataFrame) -> DataFrame:
    """One open journal entry per ``run_day``: its records, those it skips, and the keys it rejects and stores.

    All days before a run's day have run by then and only moved marks to earlier days,
    so the marks from before the first run decide for all of them.
    """
    judged = split_by_mark(records, marks)
    keys = collapse_versions(judged.where("is_new"), [*KEY, RUN_DAY]).groupBy(RUN_DAY).agg(
        F.count_if(~F.col("agree")).alias("n_conflict_keys"), F.count_if("agree").alias("n_stored")
    )
    counted = judged.groupBy(RUN_DAY).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(~F.col("is_new")).alias("n_skipped")
    )
    none = F.lit(0).cast("bigint")
    planned = counted.join(keys, RUN_DAY, "left").fillna(0, ["n_conflict_keys", "n_stored"])
    return planned.withColumns({"n_features": none, "n_predictions": none, "done": F.lit(False)})


def closed_entries(spark: SparkSession, warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """The journal ``entries`` closed, with the feature rows that their runs logged and the predictions of these rows."""
    logged, predictions = read_keyed(spark, warehouse.runs("scheduled")), read_keyed(spark, warehouse.predictions)
    if logged is None:
        return entries.withColumn("done", F.lit(True))
    keys = logged.select(*KEY)
    scored = keys.limit(0) if predictions is None else predictions.select(*KEY)
    counts = (
        keys.join(scored.withColumn("scored", F.lit(1)), KEY, "left")
        .groupBy(F.to_date(DAY).alias(RUN_DAY))
        .agg(F.count(F.lit(1)).alias("features"), F.count("scored").alias("predictions"))
    )
    totals = {f"n_{c}": F.coalesce(c, F.lit(0)) for c in ("features", "predictions")}
    return entries.join(counts, RUN_DAY, "left").withColumns(totals).select(*COLUMNS, F.lit(True).alias("done"))


def scheduled_run_ledger(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Run the daily job for every day of the feed up to ``as_of`` that has not run yet; returns the whole journal.

    Day D's run takes the accepted records dated D: it stores the feature rows of new shelter-days,
    scores them with the saved model, logs the predictions and then advances the daily table. Pending
    days are applied in order in one pass, with the result of one run after the other. A finished day
    is never run again.
    """
    use_utc(spark)
    model = trained_model(spark, data_dir, warehouse or registry(spark, data_dir))
    wh = deployed(spark, data_dir, warehouse)
    journal_path = wh.runs("journal")
    records = feed_until(spark, data_dir, as_of).withColumn(RUN_DAY, F.to_date(DAY))
    journal = read_keyed(spark, journal_path)
    if journal is not None:
        records = records.join(journal.where("done").select(RUN_DAY), RUN_DAY, "left_anti")
    planned = records if journal is None else records.join(journal.select(RUN_DAY), RUN_DAY, "left_anti")
    plan = planned_runs(planned, tail_marks(frontier(spark, wh, planned)))
    upsert(spark, plan, journal_path, [RUN_DAY], day=RUN_DAY)
    if not records.isEmpty():
        hooks = [prediction_writer(spark, model, wh)]
        run_ordered_update(spark, records, wh, RUN_DAY, log_path=wh.runs("scheduled"), hooks=hooks)
        open_entries = read_keyed(spark, journal_path).where("NOT done")
        upsert(spark, closed_entries(spark, wh, open_entries), journal_path, [RUN_DAY], day=RUN_DAY)
    journal = read_keyed(spark, journal_path)
    return (plan if journal is None else journal).select(*COLUMNS)
