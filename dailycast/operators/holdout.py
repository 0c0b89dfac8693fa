"""Time-ordered holdout: the last share of each series' rows is the test set."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailycast.columns import SHELTER_SERIES, SeriesSpec
from dailycast.operators.lags import series_window


def test_rows(n, test_fraction: float = 0.2):
    """ceil(test_fraction * n) in exact decimal arithmetic (0.2 * 15 is 3, not 3.0000000000000004)."""
    fraction = F.lit(Decimal(str(test_fraction))).cast("decimal(10,6)")
    return F.ceil(n.cast("decimal(20,0)") * fraction).cast("bigint")


def holdout_split(features: DataFrame, spec: SeriesSpec = SHELTER_SERIES, test_fraction: float = 0.2) -> DataFrame:
    """Number rows per series in date order and label the last ceil(p·n) of n as 'test'.

    No randomness is involved and input order does not matter: 10 rows split
    8/2, 11 rows 8/3 and a single row 0/1.
    """
    whole = Window.partitionBy(*spec.keys) if spec.keys else Window.partitionBy()
    numbered = features.withColumns(
        {
            "row_in_series": F.row_number().over(series_window(spec)).cast("bigint"),
            "n_in_series": F.count(F.lit(1)).over(whole),
        }
    )
    is_test = F.col("row_in_series") > F.col("n_in_series") - test_rows(F.col("n_in_series"), test_fraction)
    return numbered.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
