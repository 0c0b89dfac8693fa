"""The boosted-tree regressor: assemble, fit, score, explain, save, load and record runs.

Training is distributed (see :mod:`dailycast.operators.boosting`); only histograms, the
fitted trees and per-feature importances (one number per feature) ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.columns import TARGET
from dailycast.operators.boosting import as_model, fit_trees

# Squared error, 150 trees of depth 5, learning rate 0.1, seed 42.
GBT_PARAMS = {"lossType": "squared", "maxIter": 150, "maxDepth": 5, "stepSize": 0.1, "seed": 42}
# Histogram resolution of continuous features, as fine as common boosted-tree defaults.
MAX_BINS = 256

FEATURES_COL = "features"
PREDICTION_COL = "prediction"


def assembler(features: list[str]) -> VectorAssembler:
    """Ordered feature vector; a NULL feature is an error, not a silent zero."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="error")


def feature_vectors(df: DataFrame, features: list[str], keys: list[str], label: str = TARGET) -> DataFrame:
    """Each row's ordered features as ``array<double>`` with the label as a double."""
    assembled = assembler(features).transform(df)
    return assembled.select(
        *keys, vector_to_array(F.col(FEATURES_COL)).alias("features"), F.col(label).cast("double").alias("label")
    )


def fit(train: DataFrame, features: list[str], label: str = TARGET, **overrides) -> PipelineModel:
    """Fit on all training rows, which stay with the tasks; only histograms of them reach the driver."""
    params = {**GBT_PARAMS, "maxBins": MAX_BINS, **overrides}
    trees, cuts = fit_trees(
        train, features, label, params["maxBins"], params["maxIter"], params["maxDepth"], params["stepSize"], params["seed"]
    )
    columns = {"featuresCol": FEATURES_COL, "labelCol": label, "predictionCol": PREDICTION_COL}
    return PipelineModel([assembler(features), as_model(train.sparkSession, trees, cuts, params | columns)])


def score(model: PipelineModel, df: DataFrame, name: str = PREDICTION_COL) -> DataFrame:
    """``df`` with the model's prediction as ``name``; each row is scored from its own features."""
    out = model.transform(df).drop(FEATURES_COL)
    return out if name == PREDICTION_COL else out.withColumnRenamed(PREDICTION_COL, name)


def input_features(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Each input feature with its share of the trees' total impurity reduction (sums to 1)."""
    values = model.stages[-1].featureImportances.toArray()
    return list(zip(input_features(model), (float(v) for v in values)))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
