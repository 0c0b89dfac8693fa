"""N-gram Jaccard join: link documents whose sets of word shingles are alike, and group them.

Two sets that are alike share a token in their prefixes, the first few tokens in any
order that holds for all documents. Documents with equal sets form one class. Classes
become candidates if their prefixes meet in a first order and then in further ones too;
the sets of the candidates left are compared in full. All orders put frequent tokens
last, so that wording shared by many documents brings few candidates.

A large group of near copies would still bring all its pairs. So each class is compared
with the leaders of its tokens first, which ties most of a group together, and then only
with classes that it isn't tied to yet.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm.texts import (
    LOWER_BYTES,
    SequenceCodes,
    WordCodes,
    least_count,
    plain_words,
    read_table,
    scrambled,
    signed,
    stored,
    to_rows,
)

WIDTH = 5
LEAST_PERCENT = 80
#: Orders besides the first one in which prefixes must meet.
FURTHER_ORDERS = 2
#: Repeated tokens whose counts go into the orders at most; the most frequent ones are taken. They only order
#: prefixes, so the bound drops no pair.
FREQUENT_TOKENS = 2_000_000
#: Counts are kept as logarithms in an array of so many bytes; each token has a place in it by its first bits.
PLACE_BITS = 24
#: Keys of 8 bytes that are sent to every task at most; beyond that, texts are shuffled to them.
BROADCAST_ROWS = 4_000_000


class Shingles:
    """Sorted distinct codes of the word shingles of texts; A-Z count as a-z."""

    def __init__(self, width: int) -> None:
        self.width, self.codes, self.sequences = width, WordCodes(), SequenceCodes()

    def of(self, text: bytes | None) -> np.ndarray:
        """All runs of ``width`` words; of fewer words the whole sequence; of none nothing."""
        words = plain_words(text.translate(LOWER_BYTES)) if text else []
        if not words:
            return np.empty(0, np.uint64)
        return np.unique(self.sequences.windows(self.codes.of(words), min(self.width, len(words))))


def prefix_length(n: int, least_percent: int) -> int:
    """Tokens of a set of ``n`` of which any set that is alike must have one."""
    return n + 1 - -(-least_percent * n // 100)


def frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """In how many documents tokens stand, as logarithms from 0 to 255 by the first bits of the token.

    A task reports the tokens that it sees twice or more, so a token counts once it is in
    more documents than about the square root of the number of tasks.
    """

    def start():
        shingles = Shingles(width)

        def compute(batch):
            sets = [shingles.of(t.as_py()) for t in batch.column("text").cast("binary")]
            tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > 1
            return [signed(tokens[often]), counts[often]]

        return compute

    counted = to_rows(texts.select("text"), "token bigint, n bigint", start).groupBy("token").agg(F.sum("n").alias("n"))
    counted = stored(counted, "token-counts")
    frequent = counted.where(F.col("n") >= least_count(counted, FREQUENT_TOKENS)).toArrow()
    places = frequent["token"].to_numpy().view(np.uint64) >> np.uint64(64 - PLACE_BITS)
    levels = np.zeros(1 << PLACE_BITS, np.uint8)
    np.maximum.at(levels, places, np.minimum(np.log2(frequent["n"].to_numpy()) * 8, 255).astype(np.uint8))
    return levels


def token_sets(texts: DataFrame, width: int, least_percent: int) -> DataFrame:
    """Per document the code of its token set, the set's size, and its prefixes in all orders."""
    known = texts.sparkSession.sparkContext.broadcast(frequency_levels(texts, width))

    def start():
        shingles = Shingles(width)
        levels = known.value

        def compute(batch):
            out = []
            for text in batch.column("text").cast("binary"):
                tokens = shingles.of(text.as_py())
                n = len(tokens)
                if not n:
                    out.append((None, 0, [], *([[]] * FURTHER_ORDERS)))
                    continue
                code = scrambled(np.array([np.bitwise_xor.reduce(scrambled(tokens)) + np.uint64(n)]))
                high = levels[tokens >> np.uint64(64 - PLACE_BITS)].astype(np.uint64) << np.uint64(56)
                length, prefixes = prefix_length(n, least_percent), []
                for k in range(1 + FURTHER_ORDERS):
                    keys = high | (scrambled(tokens + np.uint64(k * 0x5851F42D)) >> np.uint64(8))
                    prefix = tokens[np.argsort(keys, kind="stable")[:length]]
                    prefixes.append(signed(prefix) if not k else prefix.astype(np.uint32).view(np.int32))
                out.append((signed(code)[0], n, *prefixes))
            return [batch.column("doc_id"), batch.column("row"), *zip(*out)]

        return compute

    further = "".join(f", further_{k} array<int>" for k in range(FURTHER_ORDERS))
    return to_rows(texts, f"doc_id bigint, row bigint, node bigint, n int, prefix array<bigint>{further}", start)


def may_be_alike(a: str, b: str, least_percent: int) -> Column:
    """Whether two sets can still be alike, given the places of the first token that they share.

    The tokens before it are not in the other set, so what follows bounds what they have in common.
    """
    common = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    return 100 * common >= least_percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - common)


def meeting_in_all_orders(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The distinct ``pairs`` (node_a, node_b) whose prefixes meet in the further orders too, with their rows."""
    further = [f"further_{k}" for k in range(FURTHER_ORDERS)]
    out, meets = pairs.distinct(), F.lit(True)
    for side in "ab":
        renamed = [F.col(c).alias(f"{c}_{side}") for c in ("node", "row", *further)]
        out = out.join(classes.select(*renamed), f"node_{side}")
    for c in further:
        meets &= F.arrays_overlap(f"{c}_a", f"{c}_b")
    return out.where(meets).select("node_a", "node_b", "row_a", "row_b")


def leader_pairs(tokens: DataFrame, least_percent: int) -> DataFrame:
    """Each class with the leaders of its prefix tokens: the class in whose order a token comes first."""
    leaders = tokens.groupBy("token").agg(F.min(F.struct("at", "n", "node")).alias("leader")).select("token", "leader.*")
    met = tokens.alias("x").join(leaders.alias("y"), "token").where("x.node <> y.node")
    return met.where(may_be_alike("x", "y", least_percent)).select(
        F.least("x.node", "y.node").alias("node_a"), F.greatest("x.node", "y.node").alias("node_b")
    )


def open_pairs(tokens: DataFrame, linked: DataFrame, least_percent: int) -> DataFrame:
    """All classes that share a prefix token and aren't linked yet, directly or by way of others."""
    rooted = tokens.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = stored(rooted.join(mixed.select("token"), "token"), "open-tokens")
    met = left.alias("x").join(left.alias("y"), "token").where("x.node < y.node AND x.root <> y.root")
    return met.where(may_be_alike("x", "y", least_percent)).select(
        F.col("x.node").alias("node_a"), F.col("y.node").alias("node_b")
    )


def texts_of(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts of ``rows``. Up to BROADCAST_ROWS keys are sent to all tasks, so that no other text is shuffled."""
    few = rows.count() <= BROADCAST_ROWS
    return texts.select("row", "text").join(F.broadcast(rows) if few else rows, "row", "left_semi").distinct()


def alike_pairs(texts: DataFrame, pairs: DataFrame, width: int, least_percent: int) -> DataFrame:
    """The pairs whose token sets are alike, found by comparing the whole sets."""
    pairs = stored(pairs, "candidates")
    by_row = texts_of(texts, pairs.select(F.explode(F.array("row_a", "row_b")).alias("row")).distinct())
    both = pairs
    for side in "ab":
        both = both.join(by_row.select(F.col("row").alias(f"row_{side}"), F.col("text").alias(f"text_{side}")), f"row_{side}")
    both = both.select("node_a", "node_b", "text_a", "text_b")

    def start():
        shingles = Shingles(width)

        def compute(batch):
            alike = []
            for a, b in zip(batch.column("text_a").cast("binary"), batch.column("text_b").cast("binary")):
                x, y = shingles.of(a.as_py()), shingles.of(b.as_py())
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= least_percent * (len(x) + len(y) - common))
            kept = np.array(alike)
            return [batch.column(c).to_numpy(False)[kept] for c in ("node_a", "node_b")]

        return compute

    return to_rows(both, "a bigint, b bigint", start).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that it reaches.

    Alternates two steps until nothing changes: every node ties its larger neighbours,
    then its smaller ones, to the least node it knows. Links never outnumber the first ones.
    """
    edges, before = stored(links.where("a <> b"), "links"), None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        lowest = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(lowest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")), "m")
        edges = stored(small.toDF("a", "b").where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = state


def similar_groups(docs: DataFrame, width: int = WIDTH, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``row``, ``n_shingles``, ``component_id`` and ``first``.

    Two documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``least_percent``. ``component_id`` is the smallest doc_id that
    links lead to, itself included; ``first`` marks that document. Null texts and texts
    without words link with nothing. A null doc_id counts as the largest; rows that share
    an id are told apart by their texts. Rows equal in both are all ``first`` or none.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    sets = stored(token_sets(texts, width, least_percent), "token-sets")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    firsts = sets.where("node IS NOT NULL").groupBy("node").agg(F.min(place).alias("first"))
    owners = firsts.select(F.col("first.row").alias("row"), "node")
    classes = stored(sets.join(owners, ["node", "row"]).dropDuplicates(["node"]), "classes")
    tokens = classes.select("node", "n", F.posexplode("prefix").alias("at", "token"))
    led = meeting_in_all_orders(leader_pairs(tokens, least_percent), classes)
    links = stored(alike_pairs(texts, led, width, least_percent), "links")
    rest = meeting_in_all_orders(open_pairs(tokens, components(links), least_percent), classes)
    linked = components(links.union(alike_pairs(texts, rest, width, least_percent)))
    roots = linked.join(firsts, "node").groupBy("root").agg(F.min("first").alias("top"))
    tops = linked.join(roots, "root").select("node", "top")
    lead = F.coalesce("top", "first", place)
    return (
        sets.select("doc_id", "row", "node", "n")
        .join(firsts, "node", "left")
        .join(tops, "node", "left")
        .select(
            "doc_id",
            "row",
            F.col("n").cast("bigint").alias("n_shingles"),
            lead["doc_id"].alias("component_id"),
            (lead["row"] == F.col("row")).alias("first"),
        )
    )


def keep_one_of_each_group(docs: DataFrame, width: int = WIDTH, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with only the first document of each group of similar ones, and repeated rows once.

    Null texts and texts without words are like no other and stay, as do all columns.
    """
    firsts = similar_groups(docs, width, least_percent).where("first").select("row").distinct()
    packed = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct(*docs.columns).alias("document"))
    return packed.join(firsts, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of three-word shingles and its group at 90 % similarity."""
    groups = similar_groups(read_table(spark, data_dir, "documents"), width=3, least_percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")
