"""Benchmark decontamination: find passages of test items in documents by Wu-Manber search.

The alphabet is words. Every run of ``WINDOW`` consecutive words of an item is a
pattern; an item with fewer words is one pattern. A shift table over blocks of two
words tells how far the search may jump, blocks that end a pattern lead to a bucket
of patterns split by their first word, and a direct comparison confirms each hit.
Both tables are indexed by hashes; blocks that fall on one place share the lesser jump.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.texts import (
    FACTOR,
    SequenceCodes,
    WordCodes,
    read_table,
    scrambled,
    search_words,
    with_text_columns,
)
from dailycast.session import shared_root

WINDOW = 10
#: Characters of benchmark text searched for in one pass; larger benchmarks take several passes.
PASS_CHARS = 20_000_000
#: Places of the shift table for each word of the benchmark, at least.
SPARSENESS = 8


class ShiftSearch:
    """Wu-Manber tables for runs of words in test items, held as arrays.

    Patterns are all runs of ``width`` words of the (id, words) ``items``, or with None the items as
    they are. The items' text is kept once, and each pattern is a place in it. Patterns of several
    items are known as equal by 64-bit codes; what a document holds is compared word by word.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], width: int | None) -> None:
        coder, sequences = WordCodes(), SequenceCodes()
        codes = np.concatenate([coder.of(words) for _, words in items])
        sizes = np.array([len(words) for _, words in items])
        self.items = [item for item, _ in items]
        self.text = b" ".join(b" ".join(words) for _, words in items)
        spaces = np.flatnonzero(np.frombuffer(self.text, np.uint8) == 32) + 1
        self.places = np.concatenate(([0], spaces, [len(self.text) + 1])).astype(np.uint32)

        counts = np.ones_like(sizes) if width is None else sizes - width + 1
        item = np.repeat(np.arange(len(items)), counts)
        start = np.arange(len(item)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
        length = sizes[item] if width is None else np.full(len(item), width)
        runs = sequences.runs(sequences.sums(codes), start, start + length)
        _, chosen, pattern = np.unique(runs, return_index=True, return_inverse=True)
        start, length = start[chosen], length[chosen]

        self.reach = int(length.min())
        self.block = min(2, self.reach)
        blocks = self.blocks_of(codes)
        keys = self.bucket_keys(blocks[start + self.reach - self.block], codes[start])
        order = np.argsort(keys, kind="stable")
        self.keys, self.start, self.length = keys[order], start[order].astype(np.uint32), length[order].astype(np.uint32)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        owned = np.unique(rank[pattern] * len(items) + item)
        self.owners = (owned % len(items)).astype(np.uint32)
        self.owners_at = np.searchsorted(owned // len(items), np.arange(len(order) + 1)).astype(np.uint32)

        bits = int(SPARSENESS * len(codes)).bit_length()
        self.unused_bits = np.uint64(64 - bits)
        most = min(self.reach - self.block + 1, 255)
        self.shifts = np.full(1 << bits, most, np.uint8)
        for at in range(self.reach - self.block + 1):
            # From the longest shift to none, so that blocks at several places keep the least.
            self.shifts[blocks[start + at] >> self.unused_bits] = min(self.reach - self.block - at, most)

    def blocks_of(self, codes: np.ndarray) -> np.ndarray:
        """Codes of the blocks that start at each word."""
        return codes if self.block == 1 else scrambled(codes[:-1] * np.uint64(FACTOR) + codes[1:])

    def bucket_keys(self, suffixes: np.ndarray, first_words: np.ndarray) -> np.ndarray:
        """Buckets of patterns by the block that ends their shared length, and by their first word."""
        return scrambled(suffixes * np.uint64(FACTOR) + first_words)

    def find(self, words: list[bytes], codes: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, end, items) of every occurrence of every pattern."""
        if len(words) < self.reach:
            return
        blocks = self.blocks_of(codes)
        steps = self.shifts[blocks >> self.unused_bits].tobytes()
        ahead = self.reach - self.block
        at, ends = ahead, []
        while at < len(steps):
            if steps[at]:
                at += steps[at]
            else:
                ends.append(at)
                at += 1
        last = np.array(ends, np.int64)
        keys = self.bucket_keys(blocks[last], codes[last - ahead])
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        for k in np.flatnonzero(low < high).tolist():
            first = ends[k] - ahead
            for pattern in range(low[k], high[k]):
                start, length = int(self.start[pattern]), int(self.length[pattern])
                held = self.text[self.places[start] : int(self.places[start + length]) - 1]
                if b" ".join(words[first : first + length]) == held:
                    owners = self.owners[self.owners_at[pattern] : self.owners_at[pattern + 1]]
                    yield first, first + length, [self.items[i] for i in owners]


def item_searches(items: list[tuple[str, str]]) -> list[ShiftSearch]:
    """Searches for the (id, text) items: one for those of full length, one for shorter items."""
    split = [(item, search_words(text.encode())) for item, text in items]
    full = [(item, words) for item, words in split if len(words) >= WINDOW]
    short = [(item, words) for item, words in split if 0 < len(words) < WINDOW]
    return [ShiftSearch(part, width) for part, width in ((full, WINDOW), (short, None)) if part]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching (first, end) spans joined, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((first, end))
    return out


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (word positions, end exclusive) and ``hit_items``.

    ``docs`` needs a ``text``, ``benchmark`` an ``item_id`` and a ``text``. A null or
    empty text has no words and no hits; items without an id or without words are
    skipped; items that repeat count once by id. An empty benchmark hits nothing. The
    benchmark is a query set: each pass holds at most about ``PASS_CHARS`` characters of
    it in memory and reads all documents, and later passes add to the hits of earlier ones.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // PASS_CHARS
    outputs = "n_words bigint, hit_spans array<struct<first:int,end:int>>, hit_items array<string>"
    out = docs
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i) if passes > 1 else items
        tables = spark.sparkContext.broadcast(item_searches([tuple(r) for r in part.collect()]))

        def start(tables=tables):
            searches, coder = tables.value, WordCodes()

            def compute(text, spans=None, found=None):
                words = search_words(text)
                codes = coder.of(words)
                hits = [(s["first"], s["end"]) for s in spans or ()]
                ids = {x.decode() if isinstance(x, bytes) else x for x in found or ()}
                for search in searches:
                    for first, end, item_ids in search.find(words, codes):
                        hits.append((first, end))
                        ids.update(item_ids)
                spans = [{"first": a, "end": b} for a, b in merged(hits)]
                return len(words), spans, sorted(ids)

            return compute

        earlier = ("hit_spans", "hit_items") if i else ()
        drop = () if keep_text or i < passes - 1 else ("text",)
        out = with_text_columns(out, outputs, start, ("text", *earlier), drop)
        if i < passes - 1:
            shared_root(spark)
            out = out.checkpoint()
    return out


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and whose passages they are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), keep_text=False)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
        (F.size("hit_items") > 0).alias("contaminated"),
    )
