"""Regression error metrics as single aggregates, overall, per group or both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_aggregates(error: Column, n_name: str = "n", bias: bool = False) -> list[Column]:
    """n, mse, rmse = sqrt(mse), mae (and bias, the mean error) of an error column."""
    mse = F.avg(error * error)
    out = [
        F.count(error).alias(n_name),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    ]
    if bias:
        out.append(F.avg(error).alias("bias"))
    return out


def error_metrics(
    df: DataFrame,
    error: Column,
    group: str | None = None,
    with_total: bool = False,
    n_name: str = "n",
    bias: bool = False,
) -> DataFrame:
    """Error metrics of ``error`` over ``df``.

    With ``group`` there is one row per group; ``with_total`` adds one row
    with the group column NULL over all rows, computed in the same pass as
    a rollup (the group column itself must never be NULL).
    """
    aggs = error_aggregates(error.cast("double"), n_name, bias)
    if group is None:
        return df.agg(*aggs)
    grouped = df.rollup(group) if with_total else df.groupBy(group)
    return grouped.agg(*aggs)
