"""Gradient-boosted regression trees for a two-class problem, small enough to train on the driver."""

from __future__ import annotations

import numpy as np

LEAST_ROWS = 8


def _grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, rows: np.ndarray, depth: int):
    """A leaf value, or (feature, limit, below, above) by the split that gains most."""
    g, h = slope[rows].sum(), bend[rows].sum()
    best = (1e-6, None, None)
    for feature in range(x.shape[1]) if depth and len(rows) >= 2 * LEAST_ROWS else ():
        order = rows[np.argsort(x[rows, feature], kind="stable")]
        v, left_g, left_h = x[order, feature], np.cumsum(slope[order])[:-1], np.cumsum(bend[order])[:-1]
        gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
        gain[(v[1:] == v[:-1])] = 0
        gain[: LEAST_ROWS - 1] = gain[len(gain) - LEAST_ROWS + 1:] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], feature, (v[at] + v[at + 1]) / 2)
    _, feature, limit = best
    if feature is None:
        return -g / (h + 1)
    below = x[rows, feature] <= limit
    return feature, limit, _grow(x, slope, bend, rows[below], depth - 1), _grow(x, slope, bend, rows[~below], depth - 1)


def _value(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, limit, below, above = tree
    return np.where(x[:, feature] <= limit, _value(below, x), _value(above, x))


class BoostedTrees:
    """Trees that add up to the log-odds of class 1."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2) -> None:
        self.count, self.depth, self.rate, self.trees = trees, depth, rate, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        total = np.zeros(len(y))
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-total))
            self.trees.append(_grow(x, p - y, p * (1 - p), np.arange(len(y)), self.depth))
            total += self.rate * _value(self.trees[-1], x)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        return 1 / (1 + np.exp(-self.rate * sum(_value(t, x) for t in self.trees)))
