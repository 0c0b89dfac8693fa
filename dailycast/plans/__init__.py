"""Jobs: each reads the raw tables of a data folder and returns one result DataFrame.

Jobs that keep state (the daily table, features, predictions, models) take
a :class:`~dailycast.sources.store.Warehouse`; without one they use a fresh
folder under ``spark.checkpoint.dir``, so a call never disturbs another.
"""
