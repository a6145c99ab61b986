"""Decision trees of equal depth, grown over histograms and kept in flat arrays.

The children of node ``i`` are ``2 i + 1`` and ``2 i + 2``; a row goes to the second
if its value is above the node's threshold, which is infinite where a node isn't split.
"""

from __future__ import annotations

import numpy as np


def leaves_of(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Leaf of each row; all rows walk down together."""
    node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(x) and node[0] < len(feature):
        node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
    return node - len(feature)


class Columns:
    """Training rows with each column sorted into at most ``bins`` bins."""

    def __init__(self, x: np.ndarray, bins: int):
        self.x, self.bins = x, bins
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T)], 1)
        self.slot = binned + np.arange(x.shape[1]) * bins

    def grow(self, slope: np.ndarray, weight: np.ndarray, depth: int, penalty: float, least: float,
             rng: np.random.Generator | None = None, tried: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One tree that parts large from small ``slope`` per ``weight``: features, thresholds, leaf of each row.

        With ``rng``, each node looks at ``tried`` random columns only.
        """
        n, inner = self.x.shape[1], 2 ** depth - 1
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf, np.float32)
        node, rows = np.zeros(len(self.x), np.int64), np.arange(len(self.x))
        for width in (2 ** d for d in range(depth)):
            at = ((node - (width - 1))[:, None] * (n * self.bins) + self.slot).ravel()
            g, h = (np.bincount(at, np.repeat(v, n), minlength=width * n * self.bins).reshape(
                width, n, self.bins).cumsum(2) for v in (slope, weight))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g ** 2 / (all_h + penalty)
            gain[(h < least) | (all_h - h < least)] = 0
            if rng is not None:
                gain[rng.random((width, n)).argsort(1) >= tried] = 0
            for i, b in enumerate(gain.reshape(width, -1).argmax(1)):
                column, cut = divmod(int(b), self.bins)
                if gain[i, column, cut] > 1e-6 and cut < len(self.edges[column]):
                    feature[width - 1 + i], threshold[width - 1 + i] = column, self.edges[column][cut]
            node = 2 * node + 1 + (self.x[rows, feature[node]] > threshold[node])
        return feature, threshold, node - inner
