"""Accuracy of logistic regression on each fold, with the fits of all folds solved together.

A general solver takes many passes over the rows, and as many again for every fit.  Newton's
method needs few, and one pass serves all fits: each task sums the slope and the curvature of
every fit's loss over its rows, and the next coefficients follow from these small sums.
"""

from __future__ import annotations

import pickle
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import q

# A fit is done when a step lowers its mean loss by less.
LEAST_FALL = 1e-13


def _blocks(batches):
    """The rows of one partition as arrays: fold, copies, label, and the features with a 1 for the intercept."""
    parts = [b for b in batches if len(b)]
    if parts:
        rows = pd.concat(parts)
        x = np.ones((len(rows.x.iloc[0]) + 1, len(rows)))
        x[:-1] = np.stack(rows.x.to_numpy()).T
        yield pd.DataFrame({"block": [pickle.dumps((rows.fold.to_numpy(), rows.n.to_numpy(dtype=float), rows.y.to_numpy(dtype=float), x))]})


def _sums(weights: np.ndarray, learns: list[list[int]], block) -> np.ndarray:
    """Per fit: copies, loss, slope and curvature over the block's rows that it learns from."""
    fold, copies, y, x = block
    found = []
    for w, own in zip(weights, learns):
        n, margin = copies * np.isin(fold, own), w @ x
        p = np.exp(-np.logaddexp(0, -margin))
        loss = n @ (np.logaddexp(0, margin) - y * margin)
        found.append(np.concatenate([[n.sum(), loss], x @ (n * (p - y)), ((x * (n * p * (1 - p))) @ x.T).ravel()]))
    return np.array(found)


def _right(weights: np.ndarray, folds: list[int], block) -> np.ndarray:
    """Per fold: copies, and those that the fit of the same place classifies rightly."""
    fold, copies, y, x = block
    held = [(w, copies * (fold == f)) for w, f in zip(weights, folds)]
    return np.array([[n.sum(), n @ ((w @ x > 0) == (y == 1))] for w, n in held])


def fold_accuracies(rows: DataFrame, label: str, features: str, copies: str, folds: list[int], c: float = 1.0,
                    most_steps: int = 1000) -> list[float]:
    """For every fold, the share of its rows classified rightly by the fit on all other folds.

    A fit minimises the sum of its rows' losses + |w|^2 / (2 c), without a penalty on the intercept.
    """
    table = rows.select(F.col(q(label)).alias("y"), "fold", F.col(q(copies)).alias("n"), vector_to_array(features).alias("x"))
    blocks = table.mapInPandas(_blocks, "block binary").rdd.map(lambda r: pickle.loads(r[0])).persist(StorageLevel.MEMORY_AND_DISK)
    learns = [[g for g in folds if g != f] for f in folds]
    size = len(rows.select(vector_to_array(features)).first()[0]) + 1
    penalty = np.append(np.full(size - 1, 1 / c), 0.0)
    best, step = np.zeros((len(folds), size)), np.zeros((len(folds), size))
    least, going = np.full(len(folds), np.inf), np.ones(len(folds), dtype=bool)
    for _ in range(most_steps):
        tried = best + step
        sums = sum(blocks.map(partial(_sums, tried, learns)).collect())
        for i in np.flatnonzero(going):
            n, loss, slope, curve = sums[i, 0], sums[i, 1], sums[i, 2:2 + size], sums[i, 2 + size:].reshape(size, size)
            loss += penalty @ tried[i] ** 2 / 2
            fall = least[i] - loss
            if fall >= 0:
                best[i], least[i] = tried[i], loss
                step[i] = -np.linalg.lstsq(curve + np.diag(penalty), slope + penalty * tried[i], rcond=None)[0]
            else:  # Too far: the loss is convex, so a shorter step lowers it.
                step[i] /= 2
            going[i] = abs(fall) > LEAST_FALL * n
        step[~going] = 0
        if not going.any():
            break
    right = sum(blocks.map(partial(_right, best, folds)).collect())
    blocks.unpersist()
    return [float(r / n) for n, r in right]
