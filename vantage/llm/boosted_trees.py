"""Gradient-boosted trees for 0/1 labels, with monotonic features, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Trees:
    """Nodes of all trees in a row: a leaf has itself as both children, so all rows descend in step."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 1 / (1 + np.exp(-total))


@dataclass
class _Builder:
    bins: np.ndarray
    cuts: list[np.ndarray]
    direction: np.ndarray
    smallest: float = 5.0
    shrink: float = 0.2
    ridge: float = 1.0
    nodes: list[list[float]] = field(default_factory=list)

    def _best_split(self, rows: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[float, int, int]:
        best = (1e-6, -1, -1)
        g, h = slope[rows].sum(), curve[rows].sum()
        for f, cuts in enumerate(self.cuts):
            if not len(cuts):
                continue
            gl = np.cumsum(np.bincount(self.bins[rows, f], slope[rows], len(cuts) + 1))[:-1]
            hl = np.cumsum(np.bincount(self.bins[rows, f], curve[rows], len(cuts) + 1))[:-1]
            gr, hr = g - gl, h - hl
            gain = gl**2 / (hl + self.ridge) + gr**2 / (hr + self.ridge) - g**2 / (h + self.ridge)
            wrong = self.direction[f] * (gr / (hr + self.ridge) - gl / (hl + self.ridge)) > 0
            gain[wrong | (hl < self.smallest) | (hr < self.smallest)] = 0
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (float(gain[at]), f, at)
        return best

    def grow(self, rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, low: float, high: float) -> int:
        """Add the subtree for ``rows``, whose values stay within ``low`` and ``high``; return its node."""
        me = len(self.nodes)
        value = lambda r: float(np.clip(-slope[r].sum() / (curve[r].sum() + self.ridge), low, high))
        self.nodes.append([0, 0.0, me, me, self.shrink * value(rows)])
        if depth:
            _, f, at = self._best_split(rows, slope, curve)
            if f >= 0:
                goes_left = self.bins[rows, f] <= at
                a, b = rows[goes_left], rows[~goes_left]
                middle, d = (value(a) + value(b)) / 2, self.direction[f]
                left = self.grow(a, slope, curve, depth - 1, middle if d < 0 else low, middle if d > 0 else high)
                right = self.grow(b, slope, curve, depth - 1, middle if d > 0 else low, middle if d < 0 else high)
                self.nodes[me][:4] = [f, float(self.cuts[f][at]), left, right]
        return me


def fit_trees(
    x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3, bins: int = 48
) -> Trees:
    """Fit to 0/1 labels.

    ``direction[f]`` is 1 if the score may only rise with feature ``f``, -1 if
    it may only fall, 0 if it is free.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
    cuts = [c[c < column.max()] for c, column in zip(cuts, x.T)]
    binned = np.column_stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
    builder = _Builder(binned, cuts, direction)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    total, rows, roots = np.full(len(y), base), np.arange(len(y)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        roots.append(builder.grow(rows, p - y, p * (1 - p), depth, -np.inf, np.inf))
        nodes = np.array(builder.nodes)
        newest = Trees(*_flat(nodes), np.array(roots[-1:]), depth, 0.0)
        grown = newest.score(x)
        total += np.log(grown / (1 - grown))
    return Trees(*_flat(np.array(builder.nodes)), np.array(roots), depth, base)


def _flat(nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    feature, threshold, left, right, value = nodes.T
    return feature.astype(int), threshold, left.astype(int), right.astype(int), value
