"""Boosted regression trees for very many rows, grown from histograms that all tasks add up.

Features are cut into bins once, so a training row takes a byte or less per feature and one number: what the
trees so far leave of its label. Each level of a tree is one pass over these compact rows. A pass counts
only the smaller child of every split node; its sibling's histogram is the difference to the parent's. The
numbers of all rows per bin are the same for every tree, so a new tree starts from sums alone. Only
histograms reach the driver. Their size follows from the bins and the depth, not from the number of rows.

The trees are those that Spark's ``GBTRegressor`` defines for squared error: the first counts in full, later
ones are fitted to twice the rest of the label and count by the learning rate. They are handed over as a
``GBTRegressionModel``, which scores, saves and explains itself as usual.
"""

from __future__ import annotations

import json
import pickle
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.session import fresh_folder

#: Rows handled together, few enough to stay in a processor's cache.
BLOCK_ROWS = 131_072
#: Most rows of one partition; partitions are read block by block.
PARTITION_ROWS = 4_000_000
#: After so many trees the rest is derived from the labels again, which keeps plans and recovery short.
TREES_PER_PLAN = 50
#: Features of fewer bins are kept together where a block has few combinations of them.
FEW_BINS = 16

#: A node's number (the root is 0, children of n are 2n + 1 and 2n + 2) with its feature and the last bin that goes left.
Splits = dict[int, tuple[int, int]]


def level_of(node: int) -> int:
    return (node + 1).bit_length() - 1


@dataclass
class Block:
    """Some training rows: the bins of the features ``single``, and the ``rest`` of the label.

    Rows are in the order of their combination of the features ``joint``. ``combined`` holds the bins
    of these features for each combination in the block, ``runs`` its number of rows.
    """

    single: list[int]
    bins: np.ndarray
    joint: list[int]
    combined: np.ndarray
    runs: np.ndarray
    rest: np.ndarray

    def beyond(self, feature: int, cut: int) -> np.ndarray:
        if feature in self.single:
            return self.bins[self.single.index(feature)] > cut
        return np.repeat(self.combined[self.joint.index(feature)] > cut, self.runs)

    def places(self, splits: Splits, nodes: list[int]) -> np.ndarray:
        """For every row the position in ``nodes`` of the node it reaches, or their number if it reaches another."""
        reached = {0: np.ones(len(self.rest), bool)}
        for node in sorted(splits):
            here = reached.pop(node)
            right = here & self.beyond(*splits[node])
            reached[2 * node + 1], reached[2 * node + 2] = here ^ right, right
        # Nodes share no rows, so each row is lowered at most once. Bytes are the quickest to add up.
        place = np.full(len(self.rest), len(nodes), np.min_scalar_type(len(nodes)))
        for k, node in enumerate(nodes):
            place -= reached[node].view(np.uint8) * place.dtype.type(len(nodes) - k)
        return place


@dataclass
class Tree:
    """``nodes`` has for each node its number of rows, the sum of what they were fitted to, and its gain, if split."""

    splits: Splits
    nodes: dict[int, tuple[int, float, float]]

    def prediction(self, node: int) -> float:
        return self.nodes[node][1] / self.nodes[node][0]


def cut_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Midpoints between all neighbouring values, or between those that part the values into ``max_bins`` like shares."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) < max_bins:
        return middles
    share = len(values) / max_bins
    cuts, wanted, before = [], share, counts[0]
    for middle, count in zip(middles, counts[1:]):
        if abs(before - wanted) < abs(before + count - wanted):
            cuts.append(middle)
            wanted += share
        before += count
    return np.array(cuts)


def pack(rows: np.ndarray, cuts: list[np.ndarray]) -> Block:
    """Rows, one array per feature and the label last, as a block."""
    width = np.min_scalar_type(max(map(len, cuts)))
    bins = np.stack([np.searchsorted(c, column).astype(width) for c, column in zip(cuts, rows)])
    joint = [f for f, c in enumerate(cuts) if len(c) < FEW_BINS]
    code = np.zeros(rows.shape[1], np.int64)
    for f in joint:
        # Numbered anew after each feature, so that codes stay small.
        code = np.unique(code * FEW_BINS + bins[f], return_inverse=True)[1]
    _, first, runs = np.unique(code, return_index=True, return_counts=True)
    if 8 * len(first) > len(code):
        joint = []
    order = np.argsort(code, kind="stable") if joint else slice(None)
    single = [f for f in range(len(cuts)) if f not in joint]
    return Block(single, bins[single][:, order], joint, bins[joint][:, first], runs, rows[-1][order])


def packed(batches: Iterable[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[Block]:
    """Blocks of Arrow batches whose last column is the label."""
    waiting: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if np.isnan(rows).any():
            raise ValueError("a training row has a missing feature or label")
        waiting.append(rows)
        if sum(w.shape[1] for w in waiting) >= BLOCK_ROWS:
            yield pack(np.concatenate(waiting, axis=1), cuts)
            waiting = []
    if sum(w.shape[1] for w in waiting):
        yield pack(np.concatenate(waiting, axis=1), cuts)


def counted(blocks: Iterable[Block], splits: Splits, nodes: list[int], n_features: int, n_bins: int) -> np.ndarray:
    """Per node, feature and bin the number of rows and the sum of their rest."""
    total = np.zeros((2, n_features, len(nodes) * n_bins))
    for block in blocks:
        place = block.places(splits, nodes)
        rows = np.flatnonzero(place < len(nodes))
        node, rest = place[rows].astype(np.intp), block.rest[rows]
        start = node * n_bins
        for f, bins in zip(block.single, block.bins):
            at = start + bins[rows]
            total[0, f] += np.bincount(at, minlength=total.shape[2])
            total[1, f] += np.bincount(at, rest, minlength=total.shape[2])
        if block.joint:
            n = len(block.runs)
            at = node * n + np.repeat(np.arange(n), block.runs)[rows]
            sums = [np.bincount(at, w, minlength=len(nodes) * n) for w in (None, rest)]
            start = np.repeat(np.arange(len(nodes)) * n_bins, n)
            for f, bins in zip(block.joint, block.combined):
                at = start + np.tile(bins, len(nodes))
                for k in range(2):
                    total[k, f] += np.bincount(at, sums[k], minlength=total.shape[2])
    return total.reshape(2, n_features, len(nodes), n_bins)


def summed(blocks: Iterable[Block], n_features: int, n_bins: int) -> np.ndarray:
    """Per feature and bin the sum of the rest of all rows."""
    total = np.zeros((n_features, n_bins))
    for block in blocks:
        for f, bins in zip(block.single, block.bins):
            total[f] += np.bincount(bins, block.rest, minlength=n_bins)
        if block.joint:
            sums = np.add.reduceat(block.rest, np.cumsum(block.runs) - block.runs)
            for f, bins in zip(block.joint, block.combined):
                total[f] += np.bincount(bins, sums, minlength=n_bins)
    return total


def best_split(histogram: np.ndarray) -> tuple[float, int, int] | None:
    """Gain, feature and last left bin of the split that lowers the variance most; None if none does."""
    left = np.cumsum(histogram, axis=2)[:, :, :-1]
    n, total = histogram[:, 0].sum(axis=1)
    rows, sums = left
    valid = (rows > 0) & (rows < n)
    if not valid.any():
        return None
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (sums**2 / rows + (total - sums) ** 2 / (n - rows) - total**2 / n) / n
    gain = np.where(valid, gain, -np.inf)
    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
    return (float(gain[feature, cut]), int(feature), int(cut)) if gain[feature, cut] > 0 else None


def grow(blocks: RDD, n_rows: np.ndarray, depth: int, factor: float) -> Tree:
    """One tree fitted to ``factor`` times the rest of the labels; ``n_rows`` has the number of rows per feature and bin."""
    n_features, n_bins = n_rows.shape

    def added(count: Callable[[Iterable[Block]], np.ndarray]) -> np.ndarray:
        return reduce(np.add, blocks.mapPartitions(lambda part: [count(part)]).collect())

    def histograms(splits: Splits, nodes: list[int]) -> dict[int, np.ndarray]:
        total = added(lambda part: counted(part, splits, nodes, n_features, n_bins))
        total[1] *= factor
        return {node: total[:, :, k] for k, node in enumerate(nodes)}

    sums = added(lambda part: summed(part, n_features, n_bins))
    level, tree = {0: np.stack([n_rows, factor * sums])}, Tree({}, {})
    n, total = level[0][:, 0].sum(axis=1)
    tree.nodes[0] = (int(n), float(total), -1.0)
    for floor in range(depth):
        smaller = {}
        for node, histogram in level.items():
            if not (found := best_split(histogram)):
                continue
            gain, feature, cut = found
            tree.splits[node] = (feature, cut)
            tree.nodes[node] = (*tree.nodes[node][:2], gain)
            left = histogram[:, feature, : cut + 1].sum(axis=1)
            right = histogram[:, feature, cut + 1 :].sum(axis=1)
            for child, (n, total) in ((2 * node + 1, left), (2 * node + 2, right)):
                tree.nodes[child] = (int(n), float(total), -1.0)
            smaller[node] = 2 * node + (1 if left[0] <= right[0] else 2)
        if not smaller or floor + 1 == depth:
            break
        found = histograms(tree.splits, list(smaller.values()))
        for node, child in smaller.items():
            sibling = level[node] - found[child]
            # Where no rows are left, what remains of the sum is rounding.
            sibling[1][sibling[0] == 0] = 0
            found[4 * node + 3 - child] = sibling
        level = found
    return tree


def without(block: Block, trees: list[tuple[Tree, float]]) -> Block:
    """The block after these trees, each with its weight, took their part of the rest."""
    rest = block.rest
    for tree, weight in trees:
        leaves = [node for node in tree.nodes if node not in tree.splits]
        parts = weight * np.array([tree.prediction(node) for node in leaves])
        rest = rest - parts.take(block.places(tree.splits, leaves))
    return replace(block, rest=rest)


def fit_trees(
    rows: DataFrame, features: list[str], label: str, max_bins: int, n_trees: int, depth: int, rate: float, seed: int
) -> tuple[list[tuple[Tree, float]], list[np.ndarray]]:
    """The trees with their weights, and the cut points of each feature.

    Cut points come from a sample of ``max_bins`` squared rows, 10,000 at least; the trees from all rows.
    """
    columns = [F.col(f"`{c}`").cast("double").alias(str(k)) for k, c in enumerate([*features, label])]
    rows = rows.select(*columns)
    n_rows, wanted = rows.count(), max(max_bins**2, 10_000)
    if not n_rows:
        raise ValueError("there are no rows to fit trees to")
    sample = rows if n_rows <= wanted else rows.sample(wanted / n_rows, seed)
    values = sample.drop(str(len(features))).toArrow()
    cuts = [cut_points(c.to_numpy(), min(max_bins, n_rows)) for c in values.columns]
    n_bins = max(map(len, cuts)) + 1

    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_parts = min(cores * -(-n_rows // (cores * PARTITION_ROWS)), -(-n_rows // BLOCK_ROWS))

    def arrow_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in packed(batches, cuts):
            yield pa.record_batch({"block": pa.array([pickle.dumps(block, protocol=5)], pa.binary())})

    def unpacked(row) -> Block:
        return pickle.loads(row[0])

    stored = rows.mapInArrow(arrow_blocks, "block binary").repartition(n_parts).rdd.map(unpacked)
    labelled = stored.persist(StorageLevel.DISK_ONLY)
    current, trees = labelled, []
    try:
        parts = labelled.mapPartitions(lambda part: [counted(part, {}, [0], len(features), n_bins)[0, :, 0]])
        counts = reduce(np.add, parts.collect())
        for k in range(n_trees):
            before = current
            if k:
                base, since = (labelled, 0) if k % TREES_PER_PLAN == 0 else (before, k - 1)
                current = base.map(lambda block, new=trees[since:]: without(block, new))
                # Every level reads all blocks, so they stay in memory uncompressed.
                current.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            trees.append((grow(current, counts, depth, 2.0 if k else 1.0), rate if k else 1.0))
            if before is not labelled and before is not current:
                before.unpersist()
    finally:
        current.unpersist()
        labelled.unpersist()
    return trees, cuts


NODE = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def node_rows(number: int, tree: Tree, cuts: list[np.ndarray]) -> list[tuple]:
    """A tree as rows of a saved model. Variances are not known, and nothing is derived from them."""
    place = {node: k for k, node in enumerate(sorted(tree.nodes))}
    out = []
    for node, k in place.items():
        n, total, gain = tree.nodes[node]
        children, split = (-1, -1), (-1, [], -1)
        if node in tree.splits:
            feature, cut = tree.splits[node]
            children, split = (place[2 * node + 1], place[2 * node + 2]), (feature, [float(cuts[feature][cut])], -1)
        stats = [float(n), total, float("nan")]
        out.append((number, (k, total / n, float("nan"), stats, n, gain, *children, split)))
    return out


def as_model(
    spark: SparkSession, trees: list[tuple[Tree, float]], cuts: list[np.ndarray], params: dict
) -> GBTRegressionModel:
    """The trees as Spark's own model, by way of a saved one, a format that later Spark versions keep reading."""

    def metadata(kind: str, **more) -> str:
        of_kind = {
            "class": f"org.apache.spark.ml.regression.{kind}RegressionModel",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{kind}Regressor_{uuid.uuid4().hex[:12]}",
            "defaultParamMap": {},
        }
        return json.dumps(of_kind | more)

    path, params = fresh_folder(spark, "trees"), {**params, "impurity": "variance"}
    whole = metadata("GBT", paramMap=params, numFeatures=len(cuts), numTrees=len(trees))
    shared = {k: v for k, v in params.items() if k not in ("lossType", "maxIter", "stepSize")}
    single = [(k, metadata("DecisionTree", paramMap=shared), weight) for k, (_, weight) in enumerate(trees)]
    nodes = [row for k, (tree, _) in enumerate(trees) for row in node_rows(k, tree, cuts)]
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(single, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(nodes, NODE).coalesce(1).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)
