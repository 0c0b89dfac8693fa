"""A cleaning pipeline for training texts: from raw documents to token ids, in five stages.

Each stage reads all that the one before kept. ``python corpus_pipeline.py DATA OUT``
runs it over the ``documents`` table of the folder DATA and writes the result to OUT.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.boilerplate import keep_own_lines
from dailycast.llm.bpe import encode_texts, vocabulary
from dailycast.llm.decontamination import mark_benchmark_passages
from dailycast.llm.quality import keep_good_texts
from dailycast.llm.similarity import keep_one_of_each_group
from dailycast.llm.texts import read_table, stored
from dailycast.session import build_session


def renamed(docs: DataFrame, made: tuple[str, ...], prefix: str) -> DataFrame:
    """``docs`` whose columns are called differently where a stage makes columns of the same name."""
    return docs.withColumnsRenamed({c: prefix + c for c in docs.columns if c.lower() in made})


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with all their columns. Null and empty texts fail them; repeats stay."""
    return keep_good_texts(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without boilerplate lines; those that held nothing else go.

    Null and empty texts and repeated rows stay. ``n_chars`` is counted anew, other columns are left alone.
    """
    return keep_own_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones, with all its columns.

    Of rows with the same id and text one stays. Texts that are null or have no words are like no other and stay.
    """
    return keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table, with all their columns. Null and empty texts have none."""
    made, prefix = ("n_words", "hit_spans", "hit_items"), "document's "
    marked = mark_benchmark_passages(renamed(docs, made, prefix), read_table(spark, data_dir, "benchmark"))
    clean = marked.where(F.size("hit_items") == 0).drop(*made)
    return clean.withColumnsRenamed({prefix + c: c for c in docs.columns}).select(*docs.columns)


def token_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ``ids``, and ``round_trip``, whether the ids decode to the very text.

    Null and empty texts have no ids. Columns of the documents called ids, decoded or round_trip get the prefix own_.
    """
    encoded = encode_texts(renamed(docs, ("ids", "decoded", "round_trip"), "own_"), vocabulary(), decoded=True)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("round_trip", same).drop("decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; what each returns is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
