"""Line dedup: drop lines that spread over many sites, keeping each in the first document that has it.

Each line's sites are counted by a HyperLogLog sketch, merged by aggregation. Lines whose
estimate lies near the threshold get an exact distinct count, so the decision is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.texts import read_table, stored

#: A line on at least so many sites is boilerplate.
LEAST_SITES = 10
#: Sketches have 2**SKETCH_BITS registers; estimates farther than NEAR from the threshold need no exact count.
SKETCH_BITS = 12
NEAR = 0.1


def lines_of(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its document's key, id and site, its position and its hash."""
    key = F.xxhash64("doc_id", "text").alias("row")
    lines = docs.select("doc_id", key, F.col("source").alias("site"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.col("line").rlike(r"[^ \t-\r]")).select(
        "doc_id", "row", "site", "at", F.xxhash64("line").alias("line")
    )


def widespread_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(line, first) of the lines on ``least_sites`` sites or more; ``first`` is their first place.

    The counts are written before lines are joined with them, so that Spark can split a line with
    very many places over several tasks.
    """
    counted = (
        lines.groupBy("line")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"),
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "at")).alias("first"),
        )
        .where(F.col("n") >= least_sites)
        .select("line", "first", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= least_sites * (1 - NEAR))
    )
    counted = stored(counted, "line-sites")
    clear = F.col("sites") > least_sites * (1 + NEAR)
    near = counted.where(~clear).select("line", "first")
    exact = (
        lines.select("line", "site")
        .join(near, "line")
        .groupBy("line", "first")
        .agg(F.countDistinct("site").alias("sites"))
        .where(F.col("sites") >= least_sites)
    )
    return counted.where(clear).select("line", "first").unionByName(exact.select("line", "first"))


def cut_lines(docs: DataFrame, least_sites: int) -> DataFrame:
    """Per row of ``docs`` the row itself as ``document``, its text without boilerplate, and the number of lines cut."""
    lines = lines_of(docs)
    spread = widespread_lines(lines, least_sites)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row", "at")
    cut = (
        lines.select("doc_id", "row", "at", "line")
        .join(spread, "line")
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy("row")
        .agg(F.collect_set("at").alias("gone"))
    )
    packed = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct(*docs.columns).alias("document"))
    left = F.filter(F.split("document.text", "\n"), lambda line, at: ~F.array_contains("gone", at))
    return packed.join(cut, "row", "left").select(
        "document",
        F.when(F.col("gone").isNull(), F.col("document.text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed"),
    )


def drop_widespread_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``, and ``n_removed`` lines, which replaces a column of that name.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, the site. A boilerplate line stays
    at its first place, in the document with the smallest id, so that no wording is lost
    when whole documents are copied. Lines without words are never cut, and a null source
    is no site. All rows are returned, if need be with an empty text; null stays null.
    """
    kept = ["text" if c == "text" else F.col("document")[c].alias(c) for c in docs.columns if c != "n_removed"]
    return cut_lines(docs, least_sites).select(*kept, "n_removed")


def keep_own_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` with the same columns, without boilerplate lines and without documents that held nothing else.

    ``n_chars``, if there, is counted anew. Null and empty texts stay, and so do all other columns.
    """
    cut = cut_lines(docs, least_sites).where(~((F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^ \t-\r]")) | F.col("text").isNull())
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text without cross-site boilerplate, and how many lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_widespread_lines(docs).select("doc_id", "source", "n_removed", "text")
