"""Forecasts of shelters, boroughs and the city adjusted by least squares so that every level adds up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailycast.columns import SHELTER


def _pooled(parts: str, parts_variance: str) -> tuple[Column, Column]:
    """The best total and its variance, from the sum of its parts and its own forecast, if it has one."""
    known = F.col("base").isNotNull()
    both = F.col(parts_variance) + F.col("variance")
    total = (F.col(parts) * F.col("variance") + F.col("base") * F.col(parts_variance)) / both
    return (
        F.when(known, total).otherwise(F.col(parts)),
        F.when(known, F.col(parts_variance) * F.col("variance") / both).otherwise(F.col(parts_variance)),
    )


def reconcile(shelters: DataFrame, boroughs: DataFrame, city: DataFrame) -> DataFrame:
    """All series with ``reconciled``: the values nearest to ``base`` of which each borough and the city are sums.

    Distances are squared and divided by ``variance``. Sums over a tree need no matrix: evidence is
    pooled upwards from the shelters, then what remains to be shared goes down again, to each part by its variance.
    ``shelters`` have borough, shelter_id, base and variance; ``boroughs`` and the one row of ``city`` may
    lack a base. A null borough is a borough like any other.
    """
    sums = shelters.groupBy(F.col("borough").alias("of")).agg(
        F.sum("base").alias("parts"), F.sum("variance").alias("parts_variance")
    )
    total, variance = _pooled("parts", "parts_variance")
    pooled = boroughs.join(sums, F.col("borough").eqNullSafe(F.col("of"))).select(
        "borough", "base", "variance", "parts", "parts_variance",
        total.alias("pooled"), variance.alias("pooled_variance"),
    ).checkpoint()
    everything = pooled.agg(
        F.coalesce(F.sum("pooled"), F.lit(0.0)), F.coalesce(F.sum("pooled_variance"), F.lit(0.0))
    ).first()
    whole = city.withColumns({"parts": F.lit(everything[0]), "parts_variance": F.lit(everything[1])})
    whole = whole.select("base", "variance", _pooled("parts", "parts_variance")[0].alias("reconciled")).checkpoint()
    # What each unit of variance takes of the difference between the city and its boroughs.
    rate = (whole.first()["reconciled"] - everything[0]) / everything[1] if everything[1] else 0.0
    adjusted = pooled.withColumn("reconciled", F.col("pooled") + F.col("pooled_variance") * F.lit(rate))
    shares = adjusted.select(
        F.col("borough").alias("of"), ((F.col("reconciled") - F.col("parts")) / F.col("parts_variance")).alias("rate")
    )
    single = shelters.join(shares, F.col("borough").eqNullSafe(F.col("of"))).withColumn(
        "reconciled", F.col("base") + F.col("variance") * F.col("rate")
    )
    no_borough, no_shelter = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    values = ["base", "variance", "reconciled"]
    levels = [
        single.select(F.lit("shelter").alias("level"), "borough", F.col(SHELTER).cast("bigint").alias(SHELTER), *values),
        adjusted.select(F.lit("borough").alias("level"), "borough", no_shelter.alias(SHELTER), *values),
        whole.select(F.lit("city").alias("level"), no_borough.alias("borough"), no_shelter.alias(SHELTER), *values),
    ]
    return levels[0].unionByName(levels[1]).unionByName(levels[2])
