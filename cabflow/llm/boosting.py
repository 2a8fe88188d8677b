"""Gradient-boosted trees with monotonic constraints, kept as numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature``, ``threshold`` and ``value`` have a row for each tree and a column for each
    node of a complete binary tree; node i has children 2i+1 and 2i+2."""

    depth: int
    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        raw, rows = np.full(len(x), self.bias), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            raw += value[node]
        return 1 / (1 + np.exp(-raw))


def fit_trees(x: np.ndarray, labels: np.ndarray, directions: np.ndarray, trees: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 64, least_weight: float = 2.0) -> Trees:
    """Fit to labels 0 and 1 with logistic loss.

    ``directions`` has one number for each feature: 1 if a larger value may only raise the
    score, -1 if it may only lower it, 0 for no constraint.
    """
    n, width = x.shape
    share = (labels.sum() + 0.5) / (n + 1)
    nodes = 2 ** (depth + 1) - 1
    model = Trees(depth, float(np.log(share / (1 - share))), np.zeros((trees, nodes), int),
                  np.full((trees, nodes), np.inf), np.zeros((trees, nodes)))
    if not n:
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    slots = binned + bins * np.arange(width)
    raw = np.full(n, model.bias)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(n, int)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        for level in range(depth + 1):
            for i in range(2 ** level - 1, 2 ** (level + 1) - 1):
                rows = np.flatnonzero(node == i)
                if not len(rows):
                    continue
                best = _best_value(slope[rows].sum(), weight[rows].sum())
                model.value[tree, i] = rate * np.clip(best, low[i], high[i])
                if level == depth:
                    continue
                found = _split(slots[rows], slope[rows], weight[rows], width, bins, directions,
                               low[i], high[i], least_weight)
                node[rows] = 2 * i + 1
                low[2 * i + 1:2 * i + 3], high[2 * i + 1:2 * i + 3] = low[i], high[i]
                if found is None:
                    continue
                feature, at, left, right = found
                model.feature[tree, i], model.threshold[tree, i] = feature, edges[feature][at]
                node[rows] += binned[rows, feature] > at
                # Neither side's later splits may cross the middle.
                middle = (left + right) / 2
                if directions[feature] > 0:
                    high[2 * i + 1] = low[2 * i + 2] = middle
                elif directions[feature] < 0:
                    low[2 * i + 1] = high[2 * i + 2] = middle
        raw += model.value[tree, node]
    return model


def _best_value(slope, weight):
    return slope / (weight + 1.0)


def _split(slots, slope, weight, width, bins, directions, low, high, least_weight):
    """The feature and bin to split after, with both sides' values; None if nothing is gained."""
    flat, size = slots.ravel(), width * bins
    g = np.bincount(flat, np.repeat(slope, width), size).reshape(width, bins).cumsum(axis=1)
    h = np.bincount(flat, np.repeat(weight, width), size).reshape(width, bins).cumsum(axis=1)
    g_right, h_right = g[:, -1:] - g, h[:, -1:] - h
    left = np.clip(_best_value(g, h), low, high)
    right = np.clip(_best_value(g_right, h_right), low, high)

    def gain(value, slopes, weights):
        return value * slopes - 0.5 * value ** 2 * (weights + 1.0)

    whole = np.clip(_best_value(g[0, -1], h[0, -1]), low, high)
    gained = gain(left, g, h) + gain(right, g_right, h_right) - gain(whole, g[0, -1], h[0, -1])
    fair = (h >= least_weight) & (h_right >= least_weight) \
        & ((right - left) * directions[:, None] >= 0)
    gained = np.where(fair, gained, 0)
    feature, at = np.unravel_index(gained.argmax(), gained.shape)
    if gained[feature, at] <= 1e-6:
        return None
    return feature, at, left[feature, at], right[feature, at]
