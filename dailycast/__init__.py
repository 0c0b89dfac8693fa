"""dailycast: forecasting many daily shelter-census series at once on Spark.

The package cleans raw census exports and API feed records, turns long
economic forecasts into an annual dimension, derives calendar and lag
features per series, keeps keyed feature and prediction tables up to date
from batches or a file stream, trains and evaluates a boosted-tree regressor
on a time-ordered holdout, and reports forecasts against actuals.

Everything is expressed with the DataFrame, MLlib and Structured Streaming
APIs; there are no Python UDFs in the data path.
"""

__version__ = "0.1.0"
