"""Conversation prefix trie: which openings conversations share, with totals for every subtree.

Each distinct run of first turns is a node. Subtree totals come from parallel tree
contraction. Compressing ties every chain of nodes with a single child to the end of the
chain, by doubling the steps of its nodes; raking then adds all leaves to their parents.
Both repeat until the tree is gone, which takes few rounds even if conversations are very
long. Going back over the rounds gives the nodes of the chains their totals too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailycast.llm.texts import read_table, stored

#: Conversations whose ids fall into the same span of numbers share the opening of the first one.
FAMILY = 20
#: An opening has fewer turns than this.
OPENINGS = 4
#: Turns of one conversation, or ids in one list, that are put in order together.
BLOCK = 4096
HASHES = ("first_hash", "second_hash")
TOTALS = ("leaves", "saved")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as (conv_id, at, words, hashes); ``at`` is 1 for a conversation's first turn.

    A conversation of any length is sorted by ranges, in many tasks; copies of a row are sorted as one.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(role, text, F.lit(i)).alias(h) for i, h in enumerate(HASHES)]
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words")
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), *hashes, words)
    order = "turn", "role", *HASHES
    counted = rows.groupBy("conv_id", *order, "words").agg(F.count("*").alias("copies"))
    ranged = stored(counted.orderBy("conv_id", *order).withColumn("range", F.spark_partition_id()), "turn-order")
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("conv_id", "range").agg(F.sum("copies").alias("in_range"))
    starts = starts.select("conv_id", "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("start"))
    up_to = Window.partitionBy("conv_id", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("start") + F.sum("copies").over(up_to)
    placed = ranged.join(starts, ["conv_id", "range"]).withColumn("last", last)
    return placed.select("conv_id", F.explode(F.expr("sequence(last - copies + 1, last)")).alias("at"), "words", *HASHES)


def with_shared_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conversations, turns) after each took over the opening of the first conversation in its family.

    A conversation's id fixes how many turns its opening has. That many of its own first
    turns give way to those of the family's first conversation, or to fewer if it is shorter.
    """
    opening = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % OPENINGS).alias("opening")
    family = (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("family")
    firsts = turns.where(F.col("conv_id") % FAMILY == 0).where(F.col("at") < OPENINGS)
    firsts = firsts.select(F.col("conv_id").alias("family"), "at", "words", *HASHES)
    lengths = firsts.groupBy("family").agg(F.max("at").alias("length"))
    conversations = (
        turns.select("conv_id").distinct().select("conv_id", opening, family).join(lengths, "family", "left")
        .withColumn("taken", F.least("opening", F.coalesce("length", F.lit(0))))
    )
    taken = conversations.join(firsts, "family").where("at <= opening").select("conv_id", "at", "words", *HASHES)
    own = turns.join(conversations, "conv_id").where("at > opening")
    own = own.select("conv_id", (F.col("at") - F.col("opening") + F.col("taken")).alias("at"), "words", *HASHES)
    return conversations.select("conv_id"), taken.unionByName(own)


def node_key(sums: list[Column]) -> Column:
    """The key of a run of turns, 128 bits, from the four sums over their hashes."""
    return F.struct(F.xxhash64(*sums[:2]).alias("a"), F.xxhash64(*sums[2:]).alias("b"))


def prefixes(turns: DataFrame) -> DataFrame:
    """Per turn the ``node`` of all turns up to it and its ``parent``, that of the turns before it.

    A turn counts with its place, so that sums over turns stand for their sequence. Sums
    run within blocks of a conversation first and then over its blocks.
    """
    hashes = [F.xxhash64("at", h) for h in HASHES]
    halves = [half for h in hashes for half in (h.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(h, 32))]
    names = [f"sum_{i}" for i in range(len(halves))]
    block = F.floor(F.col("at") / BLOCK).alias("block")
    parts = turns.select("conv_id", "at", "words", block, *(h.alias(n) for h, n in zip(halves, names)))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = parts.groupBy("conv_id", "block").agg(*(F.sum(n).alias(n) for n in names))
    starts = blocks.select(
        "conv_id", "block", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"start_{n}") for n in names)
    )
    up_to = Window.partitionBy("conv_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    run = parts.join(starts, ["conv_id", "block"]).select(
        "*", *((F.sum(n).over(up_to) + F.col(f"start_{n}")).alias(f"run_{n}") for n in names)
    )
    here = [F.col(f"run_{n}") for n in names]
    return run.select(
        "conv_id",
        F.col("at").alias("depth"),
        "words",
        node_key(here).alias("node"),
        node_key([h - F.col(n) for h, n in zip(here, names)]).alias("parent"),
    )


def list_digests(members: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 digest of its conv_ids in ascending order, joined by commas.

    Ids are joined in blocks by all tasks. A node's blocks then pass in order through one
    digest, which holds one of them at a time.
    """
    block = F.col("conv_id") - F.pmod("conv_id", F.lit(BLOCK))
    lists = members.groupBy("node", block.alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield digests(done)
        yield digests([(*node, digest.hexdigest())] if node else [])

    def digests(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        types = pa.int64(), pa.int64(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["a", "b", "ends_sha256"])

    in_order = lists.repartition("node").sortWithinPartitions("node", "block").select("node.a", "node.b", "ids")
    return in_order.mapInArrow(run, "a bigint, b bigint, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256"
    )


def compressed(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(chains, other nodes) of a tree whose chains of nodes with one child are cut out.

    ``chains`` has the ``end`` of each node's chain, the first node below that is in none,
    and what the subtree of the node adds to that of the end. The end hangs from the
    parent of the chain's top, and ``above_*`` keeps what the chain added on the way.
    """
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.min(F.struct("node", *(f"above_{t}" for t in TOTALS))).alias("child")
    )
    tree = stored(nodes.drop("children").join(children, "node", "left").fillna(0, ["children"]), "tree")
    chains = tree.where("children = 1").select(
        "node",
        "parent",
        "depth",
        F.col("child.node").alias("end"),
        *((F.col(t) + F.col(f"child.above_{t}")).alias(t) for t in TOTALS),
        *(f"above_{t}" for t in TOTALS),
    )
    moved = not tree.where("children = 1").isEmpty()
    chains = stored(chains, "chains")
    while moved:
        steps = chains.select(F.col("node").alias("end"), F.col("end").alias("next"), *(F.col(t).alias(f"next_{t}") for t in TOTALS))
        doubled = chains.join(steps, "end", "left").select(
            "node",
            "parent",
            "depth",
            F.coalesce("next", "end").alias("end"),
            *((F.col(t) + F.coalesce(f"next_{t}", F.lit(0))).alias(t) for t in TOTALS),
            *(f"above_{t}" for t in TOTALS),
            F.col("next").isNotNull().alias("moved"),
        )
        chains = stored(doubled, "chains")
        moved = not chains.where("moved").isEmpty()
        chains = chains.drop("moved")
    tops = chains.groupBy(F.col("end").alias("node")).agg(
        F.min(F.struct("depth", "parent", *((F.col(t) + F.col(f"above_{t}")).alias(t) for t in TOTALS))).alias("top")
    )
    cut = F.col("top").isNotNull()
    others = tree.where("children <> 1").join(tops, "node", "left").select(
        "node",
        F.when(cut, F.col("top.parent")).otherwise(F.col("parent")).alias("parent"),
        "depth",
        "children",
        *TOTALS,
        *(F.when(cut, F.col(f"top.{t}")).otherwise(F.col(f"above_{t}")).alias(f"above_{t}") for t in TOTALS),
    )
    return chains.select("node", "end", *TOTALS), stored(others, "tree")


def raked(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(leaves with their totals, other nodes with those of their leaves added)."""
    leaves = nodes.where("children = 0")
    added = leaves.groupBy(F.col("parent").alias("node")).agg(
        *(F.sum(F.col(t) + F.col(f"above_{t}")).alias(f"added_{t}") for t in TOTALS)
    )
    rest = nodes.where("children > 0").join(added, "node", "left").select(
        "node",
        "parent",
        "depth",
        *((F.col(t) + F.coalesce(f"added_{t}", F.lit(0))).alias(t) for t in TOTALS),
        *(f"above_{t}" for t in TOTALS),
    )
    return leaves.select("node", *TOTALS), stored(rest, "tree")


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Per node of a forest (node, parent, depth, leaves, saved) the sums of both values over its subtree.

    ``parent`` is null at a root and ``depth`` grows downwards.
    """
    tree = nodes.select("*", *(F.lit(0).cast("bigint").alias(f"above_{t}") for t in TOTALS))
    rounds, known = [], []
    while not tree.isEmpty():
        chains, tree = compressed(tree)
        leaves, tree = raked(tree)
        rounds.append(chains)
        known.append(leaves)
    if not known:
        return nodes.select("node", *TOTALS)
    for chains in reversed(rounds):
        ends = reduce(DataFrame.unionByName, known).select(F.col("node").alias("end"), *(F.col(t).alias(f"end_{t}") for t in TOTALS))
        totals = ((F.col(t) + F.col(f"end_{t}")).alias(t) for t in TOTALS)
        known.append(stored(chains.join(ends, "end").select("node", *totals), "subtrees"))
    return reduce(DataFrame.unionByName, known)


def prefix_tree(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """The tree of all runs of first turns, from (conv_id) and turns as ``numbered_turns`` returns them.

    Per node: conv_id (the smallest among the conversations that start with it), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (the words that need no
    second reading if each node is read once) and ends_sha256 (a digest of the ids of the
    conversations that end there). The root stands for no turns.
    """
    runs = stored(prefixes(turns), "prefixes")
    root = node_key([F.lit(0).cast("bigint")] * 4)
    lasts = runs.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last"))
    ends = conversations.join(lasts, "conv_id", "left").select("conv_id", F.coalesce("last.node", root).alias("node"))
    members = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    top = conversations.agg(*members).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
        F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("words"), "conv_id", "n_convs",
    )
    found = stored(top.unionByName(runs.groupBy("node", "parent", "depth", "words").agg(*members)), "nodes")
    children = found.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")
    weights = nodes.select(
        "node",
        "parent",
        "depth",
        (F.col("n_children") == 0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(subtree_totals(weights), "node")
        .join(list_digests(ends), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def conversation_prefix_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of the stored conversations, each with the opening that its family shares.

    Turns are ordered by their number, those without one first; ties are ordered by role and
    a hash of the text, and repeated rows are turns of their own. Null roles and texts are
    empty. Rows without a conv_id belong to no conversation.
    """
    turns = stored(numbered_turns(read_table(spark, data_dir, "conversations")), "turns")
    return prefix_tree(*with_shared_openings(turns))
