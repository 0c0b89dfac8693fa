"""How far two groups of feature rows lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_distances(train: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: row counts and means of both groups and their Kolmogorov-Smirnov distance.

    Rows are counted per value before they are ordered, so a feature's window
    holds its distinct values (whole counts, calendar fields, yearly means),
    not its rows. Means and distance are NULL where a group is empty.
    """
    groups = [
        rows.select(*[F.col(c).cast("double").alias(c) for c in features])
        .unpivot([], features, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumns({"n_train": F.col("n") * is_train, "n_new": F.col("n") * (1 - is_train)})
        for rows, is_train in ((train, 1), (new, 0))
    ]
    counts = groups[0].unionByName(groups[1]).groupBy("feature", "value").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_new").alias("n_new")
    )
    whole = Window.partitionBy("feature")
    up_to = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {n: F.try_divide(F.sum(n).over(up_to), F.sum(n).over(whole)) for n in ("n_train", "n_new")}
    placed = counts.withColumn("apart", F.abs(share["n_train"] - share["n_new"]))
    measured = placed.groupBy("feature").agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_new").alias("n_new"),
        F.try_divide(F.sum(F.col("value") * F.col("n_train")), F.sum("n_train")).alias("mean_train"),
        F.try_divide(F.sum(F.col("value") * F.col("n_new")), F.sum("n_new")).alias("mean_new"),
        F.max("apart").alias("distance"),
    )
    named = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return named.join(measured, "feature", "left").fillna(0, ["n_train", "n_new"])
