"""Random forests of several fits, grown together on merged rows.

One job serves a level of every tree of every fit: each task counts both labels in its rows by
node, feature and step, the counts of a tree are added up by a shuffle, and only the best splits
reach the driver.  The counts' size depends on the trees, not on the rows.

The method is the usual one: a tree learns from as many rows as there are, drawn with repeats, a
node is split where the Gini impurity falls most, by one of a few features drawn for it (the
square root of their number, rounded up), and the probability is the mean share over the trees.
Each copy of a row is drawn for itself, so merged rows are drawn as the rows they stand for.
"""

from __future__ import annotations

import math
from functools import partial
from operator import add

import numpy as np
from pyspark.sql import DataFrame

from keelson.models.boosting import LEAST_GAIN, Block, BoostedTreesModel, Trees, merged_blocks


def _picked(seed: int, tree: int, level: int, n_features: int) -> np.ndarray:
    """(nodes of the level, features to try): drawn for each node."""
    drawn = np.random.default_rng([seed, tree, level]).random((2 ** level, n_features))
    return drawn.argsort(axis=1)[:, :math.ceil(math.sqrt(n_features))]


def _label_counts(grown, level: int, learns: np.ndarray, n_trees: int, seed: int, part: int, blocks):
    """(tree, counts by label, node, feature to try and step) of the rows drawn for each tree."""
    trees = grown.value
    width, first, nodes = trees.child.shape[2], 2 ** level - 1, 2 ** level
    for block in blocks:
        n_features, n = block.steps.shape
        flat, copies = block.steps.ravel(), block.copies.ravel()
        held = np.flatnonzero(copies)
        for t in range(n_trees):
            drawn = np.zeros(len(copies))
            # Another seed than that of the nodes' features, the same at every level.
            drawn[held] = np.random.default_rng([seed, t, part, 1]).poisson(copies[held])
            counts = learns @ drawn.reshape(block.copies.shape)
            tried = _picked(seed, t, level, n_features)
            for fit in range(len(learns)):
                tree = fit * n_trees + t
                node = trees.node(tree, block.steps, level) - first
                here = np.flatnonzero((node >= 0) & (counts[0, fit] + counts[1, fit] > 0))
                node, without, having = node[here], counts[0, fit, here], counts[1, fit, here]
                sums = np.zeros((2, nodes * tried.shape[1] * width))
                for j in range(tried.shape[1]):
                    key = (node * tried.shape[1] + j) * width + flat.take((tried[:, j] * n).take(node) + here)
                    sums[0] += np.bincount(key, without, sums.shape[1])
                    sums[1] += np.bincount(key, having, sums.shape[1])
                yield tree, sums.astype(np.int64).reshape(2, nodes, -1, width)


def _best_splits(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node: the place of its best feature, the last step that goes left, the fall in impurity
    (0 without a split), and the share of label 1 on the left, on the right and in all."""
    left = counts.cumsum(axis=-1).astype(float)
    total = left[..., -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        n_left, n_right, n = left.sum(axis=0), right.sum(axis=0), total.sum(axis=0)
        gain = (left ** 2).sum(axis=0) / n_left + (right ** 2).sum(axis=0) / n_right - (total ** 2).sum(axis=0) / n
        gain = np.where((n_left > 0) & (n_right > 0) & (gain > LEAST_GAIN * n), gain, 0)
        node, best = np.arange(len(gain)), gain.reshape(len(gain), -1).argmax(axis=1)
        place, cut = np.divmod(best, gain.shape[-1])
        at = (node, place, cut)
        return place, cut, gain[at], (left[1] / n_left)[at], (right[1] / n_right)[at], (total[1] / n)[:, 0, 0]


def _right(grown, learns: np.ndarray, n_trees: int, block: Block) -> np.ndarray:
    """Per fit: copies in the folds it doesn't learn from, and those it classifies rightly."""
    found = []
    for fit, own in enumerate(learns):
        copies = (1 - own) @ block.copies
        held = np.flatnonzero(copies.sum(axis=0))
        steps, copies = block.steps[:, held], copies[:, held]
        share = sum((grown.value.added(fit * n_trees + t, steps) for t in range(n_trees)), np.zeros(len(held))) / n_trees
        found.append([copies.sum(), np.where(share > 0.5, copies[1], copies[0]).sum()])
    return np.array(found)


def grow_forests(merged: DataFrame, label: str, steps: list[str], copies: str, folds: list[int], learns: list[list[int]],
                 width: int, depth: int, n_trees: int, seed: int) -> tuple[list[Trees], list[float]]:
    """The trees of every fit, and the share it classifies rightly of the folds it doesn't learn from (NaN without any).

    Takes what :func:`keelson.models.boosting.boost` takes.
    """
    sc = merged.sparkSession.sparkContext
    blocks, _ = merged_blocks(merged, label, steps, copies, folds, 0)
    uses = np.array([[float(f in own) for f in folds] for own in learns])
    trees = Trees.leaves(len(learns) * n_trees, depth, width)
    for level in range(depth):
        grown = sc.broadcast(trees)
        counts = blocks.mapPartitionsWithIndex(partial(_label_counts, grown, level, uses, n_trees, seed))
        for tree, found in counts.reduceByKey(add, sc.defaultParallelism).mapValues(_best_splits).collect():
            place, cut, gain, left, right, whole = found
            if level == 0:
                trees.value[tree, 0] = whole[0]
            i = np.flatnonzero(gain)
            node = 2 ** level - 1 + i
            trees.feature[tree, node] = _picked(seed, tree % n_trees, level, len(steps))[i, place[i]]
            trees.gain[tree, node] = gain[i]
            trees.child[tree, node] = 2 * node[:, None] + 1 + (np.arange(width) > cut[i, None])
            trees.value[tree, 2 * node + 1], trees.value[tree, 2 * node + 2] = left[i], right[i]
        grown.unpersist()
    grown = sc.broadcast(trees)
    right = sum(blocks.map(partial(_right, grown, uses, n_trees)).collect())
    grown.unpersist()
    blocks.unpersist()
    # Every tree counts the same for the features' importance.
    trees.gain /= np.maximum(trees.gain.sum(axis=1, keepdims=True), LEAST_GAIN)
    return [trees.of(slice(i * n_trees, (i + 1) * n_trees)) for i in range(len(learns))], \
        [float(r / n) if n else math.nan for n, r in right]


class ForestModel(BoostedTreesModel):
    """The same for a random forest, whose leaves hold the share of label 1."""

    def _probability(self, total, n_trees: int):
        return total / n_trees
