"""Gradient-boosted decision trees for two classes, small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: per inner node a feature and a
    threshold, per leaf a value; ``start`` is the log-odds before any tree."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        rows, score = np.arange(len(x)), np.full(len(x), self.start)
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), dtype=int)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            score += leaves[node - len(features)]
        return 1 / (1 + np.exp(-score))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fit to rows ``x`` of numbers and classes ``y`` of 0 and 1.

    Each tree follows the slope of the logistic loss that the trees before it
    left, with second-order leaf values.  Splits are tried at up to 32
    quantiles per feature, for all features in one matrix product.
    """
    splits = [(j, t) for j in range(x.shape[1]) for t in np.unique(np.quantile(x[:, j], np.linspace(0, 1, 33)))[:-1]]
    split_features = np.array([j for j, _ in splits] or [0])
    split_values = np.array([t for _, t in splits] or [0.0])
    above = (x[:, split_features] > split_values).astype(np.float32)
    inner = 2**depth - 1
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score, grown = np.full(len(y), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = (y - p).astype(np.float32), (p * (1 - p)).astype(np.float32)
        node, chosen = np.zeros(len(y), dtype=int), np.zeros(inner, dtype=int)
        for at in range(inner):
            here = node == at
            g, h = slope[here], weight[here]
            g_above, h_above = g @ above[here], h @ above[here]
            gain = g_above**2 / (h_above + 1) + (g.sum() - g_above) ** 2 / (h.sum() - h_above + 1)
            chosen[at] = gain.argmax()
            node[here] = 2 * at + 1 + above[here, chosen[at]].astype(int)
        leaf = node - inner
        values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        score += values[leaf]
        grown.append((split_features[chosen], split_values[chosen], values))
    return BoostedTrees(*(np.array(part) for part in zip(*grown)), start)
