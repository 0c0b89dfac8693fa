"""Operators that prepare text corpora and conversations for training language models.

Each module holds one operator as functions over DataFrames, and one job
``(spark, data_dir) -> DataFrame`` that applies it to the stored tables.
"""
