"""FM-index over a sequence of small integers, with vectorised search for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order.

    The length that is compared doubles each round, and only suffixes that are
    still tied take part.
    """
    n, bits = len(text), max(1, int(text.max()).bit_length())
    compared = 62 // bits
    key = np.zeros(n, np.int64)
    for k in range(compared):
        key = key << bits | np.concatenate([text[k:], np.zeros(min(k, n), text.dtype)])
    order = np.argsort(key, kind="stable")
    rank, slots, key = np.zeros(n, np.int64), np.arange(n), key[order]
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots):
            return order
        tied = order[slots]
        after = tied + compared
        key = rank[tied] << 31 | np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        order[slots], key = tied[by_key], key[by_key]
        compared *= 2


class WaveletRanks:
    """How often a symbol occurs before a position, from one bit vector with running counts per level."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            counts = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol[i]`` before position ``at[i]``."""
        start = np.zeros_like(at)
        for bit, counts in self.levels:
            one, zeros = (symbol >> bit & 1).astype(bool), len(counts) - 1 - counts[-1]
            start = np.where(one, zeros + counts[start], start - counts[start])
            at = np.where(one, zeros + counts[at], at - counts[at])
        return at - start


class FMIndex:
    """Counts and locates phrases in ``text``, which ends with a 0 and has no other."""

    SAMPLED = 4

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        self.last = text[order - 1]  # the symbol before each suffix, the last one before the whole text
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.ranks = WaveletRanks(self.last)
        marked = order % self.SAMPLED == 0
        self.marks = np.concatenate([[0], np.cumsum(marked)])
        self.samples = order[marked]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.ranks.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each row of ``phrases``; -1 pads short ones on the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        live = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            live = live[(low[live] < high[live])]
            at = live[(column[live] >= 0) & (column[live] < len(self.before) - 1)]
            absent = live[column[live] >= len(self.before) - 1]
            high[absent] = low[absent]
            low[at], high[at] = self._step(column[at], low[at]), self._step(column[at], high[at])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest sampled one."""
        out, walked = np.zeros(len(rows), np.int64), 0
        index, rows = np.arange(len(rows)), rows.copy()
        while len(rows):
            found = self.marks[rows + 1] > self.marks[rows]
            out[index[found]] = self.samples[self.marks[rows[found]]] + walked
            index, rows = index[~found], rows[~found]
            rows = self._step(self.last[rows], rows)
            walked += 1
        return out
