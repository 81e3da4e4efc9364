"""Histogram gradient-boosted trees for two classes, in numpy.

Features are cut into at most 64 bins.  Each tree is grown level by level: per
level, one histogram of gradients per feature gives the best split of every
node.  Trees are complete binary trees of equal depth, so a model is three
arrays and all rows go down all trees with a few indexing operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """Split features and thresholds by tree and node, values by tree and leaf."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        score = np.full(len(rows), self.base)
        depth = (self.features.shape[1] + 1).bit_length() - 1 if len(self.features) else 0
        every = np.arange(len(rows))
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            score += values[node - len(features)]
        return 1 / (1 + np.exp(-score))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1,
    smoothing: float = 1.0, least: float = 3.0,
) -> BoostedTrees:
    """Fits labels 0 and 1; without rows, or with one class only, the model is a constant."""
    inner, leaves = 2**depth - 1, 2**depth
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(positive / (1 - positive)))
    if len(np.unique(labels)) < 2:
        trees = 0
    model = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not trees:
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])  # bin b: at most cuts[b]
    score = np.full(len(rows), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            place = node - first
            for f, column in enumerate(binned):
                cell = place * BINS + column
                g, h = (np.bincount(cell, w, width * BINS).reshape(width, BINS).cumsum(1) for w in (gradient, weight))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smoothing) + (g_all - g) ** 2 / (h_all - h + smoothing) - g_all**2 / (h_all + smoothing)
                gain[(h < least) | (h_all - h < least)] = 0
                at = gain[:, : len(cuts[f])].argmax(1) if len(cuts[f]) else np.zeros(width, np.int64)
                top = gain[np.arange(width), at]
                for n in np.flatnonzero(top > best):
                    best[n] = top[n]
                    model.features[tree, first + n], model.thresholds[tree, first + n] = f, cuts[f][at[n]]
            chosen = model.features[tree, node]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), chosen] > model.thresholds[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, leaves) for w in (gradient, weight))
        model.values[tree] = rate * g / (h + smoothing)
        score += model.values[tree, leaf]
    return model
