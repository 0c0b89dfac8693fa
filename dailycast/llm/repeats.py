"""Substring dedup: cut passages that stand in an earlier document already.

Seed and extend. Every window of ``WINDOW`` words has an anchor: the least hash among
its runs of ``SEED`` words, as winnowing picks it. Neighbouring windows with the same
anchor form a fragment, a few words longer than a window. Documents meet on shared
anchors only. Equal fragments are settled at once. Where the fragments around an anchor
differ, as at the ends of a repeat, they are extended both ways window by window. The
windows found lie side by side and together are the maximal repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.texts import (
    SequenceCodes,
    WordCodes,
    plain_words,
    read_table,
    signed,
    stored,
    to_rows,
    with_text_columns,
)

WINDOW = 50
SEED = 10
#: Windows in one fragment at most, as a fragment's repeated windows are the bits of one number.
FRAGMENT = 60


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def fragments_of(words: list[bytes], codes: WordCodes, sequences: SequenceCodes, window: int, seed: int):
    """(anchors, fragment codes, first windows, numbers of windows) of one text, or None if it is too short."""
    if len(words) < window:
        return None
    coded = codes.of(words)
    anchors = sliding_least(sequences.windows(coded, seed), window - seed + 1)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    lengths = np.diff(np.append(first, len(anchors)))
    if (lengths > FRAGMENT).any():
        first = np.concatenate([np.arange(a, a + n, FRAGMENT) for a, n in zip(first, lengths)])
        lengths = np.minimum(np.diff(np.append(first, len(anchors))), FRAGMENT)
    whole = sequences.runs(sequences.sums(coded), first, first + lengths + window - 1)
    return anchors[first], whole, first, lengths


def anchored_fragments(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """One row per fragment of every document: its anchor and code, the document, where it starts, its windows."""

    def start():
        codes, sequences = WordCodes(), SequenceCodes()

        def compute(batch):
            parts, ids, rows = [], batch.column("doc_id").to_numpy(False), batch.column("row").to_numpy(False)
            for i, text in enumerate(batch.column("text").cast("binary")):
                found = fragments_of(plain_words(text.as_py()), codes, sequences, window, seed)
                if found is not None:
                    n = len(found[0])
                    parts.append((signed(found[0]), signed(found[1]), np.full(n, ids[i]), np.full(n, rows[i]), *found[2:]))
            return [np.concatenate(c) for c in zip(*parts)] if parts else None

        return compute

    schema = "anchor bigint, fragment bigint, doc_id bigint, row bigint, at int, n int"
    return to_rows(docs.where("doc_id IS NOT NULL"), schema, start)


def fragment_windows(texts: DataFrame, unsettled: DataFrame, window: int) -> DataFrame:
    """The windows of the ``unsettled`` fragments (row, list), coded one by one."""

    def start():
        codes, sequences = WordCodes(), SequenceCodes()

        def compute(batch):
            parts = []
            for row in batch.to_pylist():
                coded = sequences.windows(codes.of(plain_words(row["text"].encode())), window)
                for x in row["fragments"]:
                    n = x["n"]
                    parts.append(
                        (
                            np.full(n, x["anchor"]),
                            np.full(n, x["fragment"]),
                            np.full(n, row["doc_id"]),
                            np.arange(n),
                            signed(coded[x["at"] : x["at"] + n]),
                        )
                    )
            return [np.concatenate(c) for c in zip(*parts)] if parts else None

        return compute

    schema = "anchor bigint, fragment bigint, doc_id bigint, place int, code bigint"
    return to_rows(texts.join(unsettled, "row").select("doc_id", "text", "fragments"), schema, start)


def repeated_windows(texts: DataFrame, window: int, seed: int) -> DataFrame:
    """(row, repeats): per document the fragments with windows that start in an earlier one too.

    ``repeats`` holds (at, n, places): the bits of ``places`` mark the repeated windows among the ``n``.
    What is known about an anchor, a fragment or a window is written before rows are joined with it.
    Neither side then comes sorted out of an aggregate, so Spark can split the rows of a passage that
    many documents share over several tasks.
    """
    fragments = stored(anchored_fragments(texts, window, seed), "fragments")
    meeting = (
        fragments.groupBy("anchor")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        .where("least < most")
        .select("anchor")
    )
    meeting = stored(meeting, "shared-anchors")
    shared = stored(fragments.join(meeting, "anchor"), "shared-fragments")
    firsts = shared.groupBy("anchor", "fragment").agg(
        F.min(F.struct("doc_id", "row", "at", "n")).alias("first"), F.max("doc_id").alias("last")
    )
    varied = firsts.groupBy("anchor").agg(F.count("*").alias("fragments")).where("fragments > 1").select("anchor")
    unsettled = (
        firsts.join(stored(varied, "varied-anchors"), "anchor")
        .groupBy(F.col("first.row").alias("row"))
        .agg(F.collect_list(F.struct("anchor", "fragment", "first.at", "first.n")).alias("fragments"))
    )
    windows = fragment_windows(texts, unsettled, window)
    earliest = windows.groupBy("anchor", "code").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    earliest = stored(earliest.where("earliest < latest").drop("latest"), "shared-windows")
    partly = (
        windows.join(earliest, ["anchor", "code"])
        .where("earliest < doc_id")
        .groupBy("anchor", "fragment")
        .agg(F.expr("bit_or(shiftleft(1L, place))").alias("places"))
    )
    owners = firsts.select("anchor", "fragment", F.col("first.doc_id").alias("owner"), "last")
    known = owners.join(partly, ["anchor", "fragment"], "left").where("owner < last OR places IS NOT NULL").drop("last")
    known = stored(known, "repeated-fragments")
    everything = F.lit(-1).cast("bigint")
    return (
        shared.join(known, ["anchor", "fragment"])
        .withColumn("places", F.when(F.col("owner") < F.col("doc_id"), everything).otherwise(F.col("places")))
        .where("places IS NOT NULL")
        .groupBy("row")
        .agg(F.collect_set(F.struct("at", "n", "places")).alias("repeats"))
    )


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_words``, ``n_removed`` and ``kept_text``.

    A word is cut if it lies in ``window`` consecutive words that also stand, in that
    order, in a document with a smaller id; what the texts hold is judged before any
    cut. Kept words are joined by single spaces. Null texts have no words. Rows without
    an id keep all their words and take none from others; rows that share an id take
    none from each other. Passages are compared by 64-bit codes of their words within
    an anchor, itself such a code.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    repeats = repeated_windows(texts, window, seed)

    def start():
        def compute(text, repeats):
            words = plain_words(text)
            if not repeats:
                return len(words), 0, b" ".join(words).decode()
            starts = np.zeros(len(words) + 1, np.int32)
            for x in repeats:
                marks = np.arange(x["n"])
                at = x["at"] + marks[(x["places"] >> marks) & 1 == 1]
                starts[at] = 1
            opened = np.flatnonzero(starts)
            covered = np.zeros(len(words) + 1, np.int32)
            covered[opened] += 1
            np.subtract.at(covered, opened + window, 1)
            kept = [w for w, c in zip(words, np.cumsum(covered).tolist()) if not c]
            return len(words), len(words) - len(kept), b" ".join(kept).decode()

        return compute

    joined = texts.join(repeats, "row", "left").select("doc_id", "text", "repeats")
    outputs = "n_words bigint, n_removed bigint, kept_text string"
    return with_text_columns(joined, outputs, start, ("text", "repeats"), ("text", "repeats"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words repeat passages of earlier documents, and a digest of the others."""
    cut = cut_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
