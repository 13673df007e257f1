"""Gradient-boosted decision trees for two classes, small enough to fit on the driver and to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of equal depth: per tree the features and limits of its nodes and the values of its leaves."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        depth = int(np.log2(self.leaves.shape[1]))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (rows[every, feature[at]] > limit[at])
            total += leaf[at - len(feature)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.3, bins: int = 16,
              ridge: float = 5.0) -> BoostedTrees:
    """Boost on the logistic loss; splits are sought among quantiles of each feature."""
    count, width = rows.shape
    cuts = np.quantile(rows, np.arange(1, bins) / bins, axis=0)
    binned = np.stack([np.searchsorted(np.unique(cuts[:, j]), rows[:, j]) for j in range(width)], axis=1)
    limit_of = [np.append(np.unique(cuts[:, j]), np.inf) for j in range(width)]
    cell = binned + np.arange(width) * bins
    start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    inner = 2 ** depth - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), start)
    score = np.full(count, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve, at = labels - p, p * (1 - p), np.zeros(count, np.int64)
        for node in range(inner):
            own = np.flatnonzero(at == node)
            if len(own):
                g, h = (np.bincount(cell[own].ravel(), np.repeat(x[own], width), width * bins).reshape(width, bins).cumsum(axis=1)
                        for x in (slope, curve))
                gain = g ** 2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)
                feature, cut = np.unravel_index(gain.argmax(), gain.shape)
                model.features[t, node] = feature
                model.limits[t, node] = limit_of[feature][min(cut, len(limit_of[feature]) - 1)]
                at[own] = 2 * node + 1 + (rows[own, feature] > model.limits[t, node])
        leaf = at - inner
        model.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        score += model.leaves[t][leaf]
    return model
