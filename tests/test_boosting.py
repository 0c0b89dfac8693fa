"""Trees grown from histograms: the same model as Spark's regressor, from rows of a few bytes each."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from dailycast.columns import TARGET
from dailycast.operators import boosting
from dailycast.operators import model as gbt

FEATURES = ["season", "kind", "before", "other"]


def made_up_rows(spark, n: int = 3000):
    """Rows without equal gains, so that every fit finds the same splits."""
    draw = np.random.default_rng(5)
    season, kind = draw.integers(0, 12, n), draw.integers(0, 3, n)
    before, other = draw.integers(0, 700, n), draw.normal(0, 40, n)
    target = (before * 0.8 + 15 * np.sin(season) + 9 * kind * (other > 3) + draw.normal(0, 4, n)).round()
    rows = zip(*(c.tolist() for c in (season, kind, before, other, target.astype(int))))
    return spark.createDataFrame(list(rows), f"season int, kind int, before bigint, other double, {TARGET} bigint")


def test_trees_are_those_of_sparks_regressor(spark):
    rows = made_up_rows(spark).checkpoint()
    ours = gbt.fit(rows.repartition(7), FEATURES, maxIter=6)
    params = {**gbt.GBT_PARAMS, "maxIter": 6, "maxBins": gbt.MAX_BINS}
    theirs = GBTRegressor(featuresCol="features", labelCol=TARGET, **params).fit(gbt.assembler(FEATURES).transform(rows))
    both = theirs.transform(gbt.assembler(FEATURES).transform(gbt.score(ours, rows, "ours")))
    assert both.where(F.abs(F.col("ours") - F.col("prediction")) > 1e-6).count() == 0
    assert [s for _, s in gbt.importances(ours)] == pytest.approx(list(theirs.featureImportances.toArray()), abs=1e-9)
    assert ours.stages[-1].treeWeights == theirs.treeWeights


def test_a_training_row_takes_little_more_than_its_label(spark):
    rows = np.array(made_up_rows(spark).collect(), float).T
    cuts = [boosting.cut_points(c, gbt.MAX_BINS) for c in rows[:-1]]
    block = boosting.pack(np.tile(rows, 10), cuts)
    assert len(pickle.dumps(block, protocol=5)) < 13 * len(block.rest)


def test_histograms_do_not_depend_on_blocks_or_combined_features(spark, monkeypatch):
    rows = np.array(made_up_rows(spark).collect(), float).T
    cuts = [boosting.cut_points(c, gbt.MAX_BINS) for c in rows[:-1]]
    splits, nodes = {0: (2, 90), 1: (0, 4), 2: (3, 100), 5: (1, 0)}, [3, 4, 6, 11]
    together = boosting.counted([boosting.pack(rows, cuts)], splits, nodes, 4, gbt.MAX_BINS)
    monkeypatch.setattr(boosting, "FEW_BINS", 0)
    apart = [boosting.pack(rows[:, k::3], cuts) for k in range(3)]
    assert not any(block.joint for block in apart)
    assert np.allclose(together, boosting.counted(apart, splits, nodes, 4, gbt.MAX_BINS))
    assert together[0, 0].sum() == (boosting.pack(rows, cuts).places(splits, nodes) < 4).sum() > 0


def test_a_new_tree_starts_from_sums_alone(spark, monkeypatch):
    """The numbers of rows per bin stay as they are from tree to tree; only the sums of the rest change."""
    rows = np.array(made_up_rows(spark).collect(), float).T
    cuts = [boosting.cut_points(c, gbt.MAX_BINS) for c in rows[:-1]]
    for few in (boosting.FEW_BINS, 0):
        monkeypatch.setattr(boosting, "FEW_BINS", few)
        blocks = [boosting.pack(rows[:, k::3], cuts) for k in range(3)]
        whole = boosting.counted(blocks, {}, [0], 4, gbt.MAX_BINS)
        assert np.allclose(boosting.summed(blocks, 4, gbt.MAX_BINS), whole[1, :, 0])


def test_a_missing_value_is_an_error(spark):
    rows = made_up_rows(spark, 50).withColumn("other", F.when(F.col("before") < 0, 1.0))
    with pytest.raises(Exception, match="missing feature or label"):
        gbt.fit(rows, FEATURES, maxIter=1)


def test_blocks_are_not_compressed_between_levels(spark, monkeypatch):
    levels, persist = [], RDD.persist
    monkeypatch.setattr(RDD, "persist", lambda rdd, level: levels.append(level) or persist(rdd, level))
    gbt.fit(made_up_rows(spark, 200), FEATURES, maxIter=3)
    in_memory = [level for level in levels if level.useMemory]
    assert len(in_memory) == 2 and all(level.deserialized for level in in_memory)
