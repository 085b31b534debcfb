"""Gradient-boosted depth-two trees for small tables, with numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Sum of trees; each has a split at the root, one per side, and four leaves."""

    start: float
    trees: list[tuple[tuple[int, float], tuple[int, float], tuple[int, float], np.ndarray]] = field(default_factory=list)
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def raw(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        for root, low, high, leaves in self.trees:
            right = x[:, root[0]] > root[1]
            inner = np.where(right, x[:, high[0]] > high[1], x[:, low[0]] > low[1])
            out += leaves[2 * right + inner]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(x) + self.shift, -30, 30)))


def _best_split(x: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    """Feature and bound with the largest second-order gain; without one, everything is on the left."""
    best, split = 1e-9, (0, np.inf)
    if not len(x):
        return split
    whole = g.sum() ** 2 / (h.sum() + 1)
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        v = x[order, f]
        gs, hs = np.cumsum(g[order])[:-1], np.cumsum(h[order])[:-1]
        gain = np.where(v[1:] > v[:-1], gs**2 / (hs + 1) + (g.sum() - gs) ** 2 / (h.sum() - hs + 1) - whole, 0)
        if len(gain) and gain.max() > best:
            i = int(gain.argmax())
            best, split = gain[i], (f, (v[i] + v[i + 1]) / 2)
    return split


def _boost(x: np.ndarray, y: np.ndarray, rounds: int, rate: float) -> BoostedTrees:
    share = np.clip(y.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    z = model.raw(x)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-z))
        g, h = y - p, p * (1 - p)
        root = _best_split(x, g, h)
        right = x[:, root[0]] > root[1]
        low, high = _best_split(x[~right], g[~right], h[~right]), _best_split(x[right], g[right], h[right])
        inner = np.where(right, x[:, high[0]] > high[1], x[:, low[0]] > low[1])
        leaf = 2 * right + inner
        leaves = rate * np.bincount(leaf, g, 4) / (np.bincount(leaf, h, 4) + 1)
        model.trees.append((root, low, high, leaves))
        z = z + leaves[leaf]
    return model


def fit_trees(x: np.ndarray, y: np.ndarray, precision: float, rounds: int = 60, rate: float = 0.3) -> BoostedTrees:
    """Trees whose probabilities and threshold are calibrated on every fourth row, which they don't learn from."""
    out = np.arange(len(x)) % 4 == 3
    model = _boost(x[~out], y[~out], rounds, rate)
    z, t = model.raw(x[out]), y[out]
    for _ in range(50):  # Newton steps of a logistic fit of scale and shift
        p = 1 / (1 + np.exp(-np.clip(model.scale * z + model.shift, -30, 30)))
        w = p * (1 - p) + 1e-6
        a = np.array([[np.sum(w * z * z) + 1, np.sum(w * z)], [np.sum(w * z), np.sum(w) + 1e-3]])
        step = np.linalg.solve(a, [np.sum((t - p) * z) - (model.scale - 1), np.sum(t - p)])
        model.scale, model.shift = max(0.1, model.scale + step[0]), model.shift + step[1]
    p = model.probability(x[out])
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(t[order]) / np.arange(1, len(t) + 1)
    enough = np.flatnonzero(right >= precision)
    model.threshold = max(0.9, float(p[order][enough[-1]])) if len(enough) else 1.1
    return model
