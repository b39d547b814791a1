"""Gradient-boosted trees on binned features, stored as arrays for vectorised scoring.

Fitting takes a bounded feature matrix.  Every tree is complete: inner node ``k``
has the children ``2k + 1`` and ``2k + 2``, so a batch of rows walks a tree with
one array expression per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    base: float  # log odds before any tree
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a value above it goes right
    leaf: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        odds, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            odds += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-odds))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 48, penalty: float = 5.0) -> Trees:
    """Fit boosted trees of log loss on rows ``x`` with labels ``y`` (0 or 1).

    Splits are searched on histograms of at most ``bins`` quantile bins a feature.
    Without rows, or with one class only, the result scores every row alike.
    """
    rows, features = x.shape
    mean = float(np.clip(y.mean() if rows else 0.5, 0.01, 0.99))
    base, inner = float(np.log(mean / (1 - mean))), 2 ** depth - 1
    shape = (trees, inner)
    model = Trees(base, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((trees, inner + 1)))
    if rows == 0 or len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    odds = np.full(rows, base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, curvature, node = y - p, p * (1 - p), np.zeros(rows, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            gains = np.zeros((features, nodes, bins))
            for f in range(features):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, w, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                        for w in (gradient, curvature))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gains[f] = (g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty)
                            - all_g ** 2 / (all_h + penalty))
                gains[f, :, len(edges[f]):] = 0  # the last bin has no edge to split at
            for k in range(nodes):
                f, cut = np.unravel_index(gains[:, k].argmax(), (features, bins))
                if gains[f, k, cut] > 1e-6:
                    model.feature[tree, first + k], model.threshold[tree, first + k] = f, edges[f][cut]
            chosen = model.feature[tree, node]
            node = 2 * node + 1 + (x[np.arange(rows), chosen] > model.threshold[tree, node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (gradient, curvature))
        model.leaf[tree] = rate * g / (h + penalty)
        odds += model.leaf[tree, node - inner]
    return model
