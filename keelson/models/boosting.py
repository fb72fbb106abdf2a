"""Gradient-boosted trees of several fits, grown together on merged rows.

Boosting is a long chain of short steps, so what it costs is mostly the number of Spark
jobs.  Here one job serves a level of the current tree of every fit: each task sums
the residuals of its rows by node, feature and step, and the best splits follow from
these sums, whose size depends on the trees alone.

Rows that agree in every step are one row with a count per fold and label, and a fit
learns from some of the folds.  The method is that of MLlib's boosted classifier: log-loss, each
tree fitted to the residuals by least variance, steps ordered by their mean residual.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import q

ROWS_PER_TASK = 40_000
# Rounds after which margins are computed from all trees again, so that lineages stay short.
ROUNDS_IN_LINEAGE = 40
# Gains that rounding alone can bring.
LEAST_GAIN = 1e-12


@dataclass
class Trees:
    """One tree per row of each array; node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # (trees, nodes): where a node splits, 0 at a leaf
    child: np.ndarray  # (trees, nodes, steps): the next node for each step of that feature, itself at a leaf
    value: np.ndarray  # (trees, nodes): what a leaf adds to the margin
    gain: np.ndarray  # (trees, nodes): weighted fall in variance

    @staticmethod
    def leaves(trees: int, depth: int, steps: int) -> Trees:
        nodes = 2 ** (depth + 1) - 1
        itself = np.broadcast_to(np.arange(nodes, dtype=np.int32)[None, :, None], (trees, nodes, steps)).copy()
        return Trees(np.zeros((trees, nodes), dtype=np.int32), itself, np.zeros((trees, nodes)), np.zeros((trees, nodes)))

    @staticmethod
    def joined(parts: list[Trees]) -> Trees:
        return Trees(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("feature", "child", "value", "gain")))

    def of(self, which) -> Trees:
        return Trees(self.feature[which], self.child[which], self.value[which], self.gain[which])

    def node(self, tree: int, steps: np.ndarray, levels: int) -> np.ndarray:
        """The node that each column of ``steps`` (features, rows) has reached after so many levels."""
        n, flat = steps.shape[1], steps.ravel()
        feature, child, width = self.feature[tree].astype(np.int64) * n, self.child[tree].ravel(), self.child.shape[2]
        at, node = np.arange(n), np.zeros(n, dtype=np.int64)
        for _ in range(levels):
            node = child.take(node * width + flat.take(feature.take(node) + at)).astype(np.int64)
        return node

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length() - 1

    def added(self, tree: int, steps: np.ndarray) -> np.ndarray:
        return self.value[tree].take(self.node(tree, steps, self.depth))


@dataclass
class Block:
    """The merged rows of one task."""

    steps: np.ndarray  # (features, rows)
    copies: np.ndarray  # (labels, folds, rows)
    margin: np.ndarray  # (fits, rows)


def _block(n_features: int, n_folds: int, n_fits: int, rows):
    table = np.array([tuple(r) for r in rows], dtype=float)
    if len(table):
        yield Block(table[:, :n_features].T.astype(np.uint8), table[:, n_features:].T.reshape(2, n_folds, -1).copy(),
                    np.zeros((n_fits, len(table))))


def _with_trees(rounds: list[Trees], block: Block) -> Block:
    """The block after further rounds; each has one tree per fit."""
    margin = block.margin.copy()
    for trees in rounds:
        for fit in range(len(margin)):
            margin[fit] += trees.added(fit, block.steps)
    return Block(block.steps, block.copies, margin)


def _residual_sums(trees: Trees, level: int, learns: np.ndarray, block: Block) -> np.ndarray:
    """(copies or residuals, fits, nodes of the level, features, steps): sums over the block's rows."""
    n_features, width = len(block.steps), trees.child.shape[2]
    first, nodes = 2 ** level - 1, 2 ** level
    sums = np.zeros((2, len(learns), nodes * n_features * width))
    for fit in range(len(learns)):
        without, having = learns[fit] @ block.copies
        copies = without + having
        residual = 4 * (having - copies / (1 + np.exp(-2 * block.margin[fit])))
        node, steps = trees.node(fit, block.steps, level) - first, block.steps
        if (node < 0).any():  # Some rows have reached a leaf already.
            here = node >= 0
            node, steps, copies, residual = node[here], steps[:, here], copies[here], residual[here]
        start = node * (n_features * width)
        for f in range(n_features):
            key = start + steps[f]
            start += width
            sums[0, fit] += np.bincount(key, copies, sums.shape[2])
            sums[1, fit] += np.bincount(key, residual, sums.shape[2])
    return sums.reshape(2, len(learns), nodes, n_features, width)


def _split(trees: Trees, level: int, copies: np.ndarray, residuals: np.ndarray) -> None:
    """Give each node of a level its best split, if one lowers the variance, and its children their mean residuals."""
    with np.errstate(divide="ignore", invalid="ignore"):
        order = np.argsort(np.where(copies > 0, residuals / copies, np.inf), axis=-1, kind="stable")
        left, left_sum = (np.take_along_axis(a, order, -1).cumsum(axis=-1) for a in (copies, residuals))
        n, total = left[..., -1:], left_sum[..., -1:]
        right, right_sum = n - left, total - left_sum
        gain = left_sum ** 2 / left + right_sum ** 2 / right - total ** 2 / n
        gain = np.where((left > 0) & (right > 0), gain, 0)
    width = copies.shape[-1]
    best = gain.reshape(*gain.shape[:2], -1).argmax(axis=-1)
    for fit, i in np.ndindex(best.shape):
        f, cut = divmod(int(best[fit, i]), width)
        at = (fit, i, f, cut)
        if gain[at] <= LEAST_GAIN * n[fit, i, f, 0]:
            continue
        node = 2 ** level - 1 + i
        trees.feature[fit, node], trees.gain[fit, node] = f, gain[at]
        trees.child[fit, node] = 2 * node + 2
        trees.child[fit, node, order[fit, i, f, :cut + 1]] = 2 * node + 1
        trees.value[fit, 2 * node + 1], trees.value[fit, 2 * node + 2] = left_sum[at] / left[at], right_sum[at] / right[at]


def _right(block: Block) -> np.ndarray:
    """(fits, folds): copies whose label the margin tells."""
    yes = (block.margin > 0).astype(float)
    return yes @ block.copies[1].T + (1 - yes) @ block.copies[0].T


def merged_blocks(merged: DataFrame, label: str, steps: list[str], copies: str, folds: list[int], n_fits: int) -> tuple[RDD, np.ndarray]:
    """The merged rows as one :class:`Block` per task (persisted), and the copies in each fold."""
    counts = [F.sum(F.when((F.col(q(label)) == y) & (F.col("fold") == f), F.col(q(copies))).otherwise(0))
              for y in (0, 1) for f in folds]
    keys = [F.col(q(s)) for s in steps]
    cells = merged.groupBy(*keys).agg(*[c.alias(f"_{i}") for i, c in enumerate(counts)]).persist()
    # Sums of doubles depend on their order, so rows are placed and ordered by their own values.
    placed = cells.repartition(max(1, -(-cells.count() // ROWS_PER_TASK)), *keys).sortWithinPartitions(*keys)
    start = placed.rdd.mapPartitions(partial(_block, len(steps), len(folds), n_fits)).persist(StorageLevel.MEMORY_AND_DISK)
    in_fold = sum(start.map(lambda b: b.copies.sum(axis=(0, 2))).collect())
    cells.unpersist()
    return start, in_fold


def boost(merged: DataFrame, label: str, steps: list[str], copies: str, folds: list[int], learns: list[list[int]],
          width: int, depth: int, rounds: int, step_size: float) -> tuple[list[Trees], np.ndarray]:
    """The trees of every fit, and the share of each fold's rows (fits, folds) that they classify rightly.

    ``merged`` has a label of 0 or 1, ``fold``, the number of copies and every feature's step, below ``width``.
    A fit learns from the folds in its entry of ``learns``.
    """
    start, in_fold = merged_blocks(merged, label, steps, copies, folds, len(learns))
    uses = np.array([[float(f in own) for f in folds] for own in learns])
    grown: list[Trees] = []
    state, before = start, None
    for r in range(rounds):
        trees = Trees.leaves(len(learns), depth, width)
        for level in range(depth):
            sums = sum(state.map(partial(_residual_sums, trees, level, uses)).collect())
            if level == 0:
                trees.value[:, 0] = sums[1, :, 0, 0].sum(axis=-1) / sums[0, :, 0, 0].sum(axis=-1)
                if before is not None:
                    before.unpersist()
            _split(trees, level, *sums)
        # The first tree is fitted to labels of -1 and 1, which are half the residuals, and counts whole.
        trees.value *= step_size if r else 0.5
        trees.gain *= 1 if r else 0.25
        grown.append(trees)
        before = state if r else None
        again = len(grown) % ROUNDS_IN_LINEAGE == 0
        state = (start if again else state).map(partial(_with_trees, list(grown) if again else [trees])) \
            .persist(StorageLevel.MEMORY_AND_DISK)
    right = sum(state.map(_right).collect())
    for rdd in (before, state, start):
        if rdd is not None:
            rdd.unpersist()
    return [Trees.joined([t.of([fit]) for t in grown]) for fit in range(len(learns))], right / in_fold


class BoostedTreesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Appends the probability of both labels, and the likelier one, to rows whose features are steps."""

    trees = Param(Params._dummy(), "trees", "splits, leaf values and gains of every tree, as JSON", TypeConverters.toString)

    @classmethod
    def of(cls, trees: Trees, n_features: int, features_col: str) -> BoostedTreesModel:
        # A child below its parent's right one is the left one; leaves lead to themselves.
        nodes = np.arange(trees.child.shape[1])[:, None]
        left = [["".join("1" if s else "0" for s in node) for node in tree] for tree in trees.child == 2 * nodes + 1]
        splits = (trees.child[:, :, 0] != nodes[:, 0]).astype(int)
        text = json.dumps({"n_features": n_features, "feature": trees.feature.tolist(), "splits": splits.tolist(), "left": left,
                           "value": trees.value.tolist(), "gain": trees.gain.tolist()})
        model = cls()
        model._set(trees=text, featuresCol=features_col)
        return model

    def _read(self) -> tuple[int, Trees]:
        d = json.loads(self.getOrDefault(self.trees))
        left = np.array([[[c == "1" for c in node] for node in tree] for tree in d["left"]])
        node = np.arange(left.shape[1])[None, :, None]
        child = np.where(np.array(d["splits"], dtype=bool)[:, :, None], 2 * node + 2 - left, node).astype(np.int32)
        return d["n_features"], Trees(np.array(d["feature"], dtype=np.int32), child, np.array(d["value"]), np.array(d["gain"]))

    @property
    def featureImportances(self):
        """Each feature's share of the fall in variance, as MLlib's tree models give it."""
        n_features, trees = self._read()
        gains = np.bincount(trees.feature.ravel(), trees.gain.ravel(), n_features)
        return Vectors.dense(gains / (gains.sum() or 1.0))

    def _probability(self, total, n_trees: int):
        """Of label 1, from the sum of what the trees add."""
        return 1 / (1 + F.exp(-2 * total))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        _, trees = self._read()

        @F.pandas_udf("double")
        def margin(features: pd.Series) -> pd.Series:
            if not len(features):
                return pd.Series([], dtype=float)
            steps = np.stack(features.to_numpy()).T.astype(np.int64)
            return pd.Series(sum(trees.added(tree, steps) for tree in range(len(trees.value))))

        p = self._probability(margin(vector_to_array(F.col(q(self.getFeaturesCol())))), len(trees.value))
        return dataset.withColumn("_p", p).withColumns({
            "probability": array_to_vector(F.array(1 - F.col("_p"), F.col("_p"))),
            "prediction": (F.col("_p") > 0.5).cast("double"),
        }).drop("_p")
