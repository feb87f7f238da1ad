"""Suffix order of many strings at once, built one column at a time.

Every round puts one more symbol in front of each string's suffix and updates
the order of all suffixes (the collection's Burrows-Wheeler transform in
motion) and the prefix that each shares with its neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

ABSENT = 256


def _least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """``values[low[i] : high[i]].min()`` for each ``i``; every range has an entry."""
    out, length = np.zeros(len(low), values.dtype), high - low
    level, width, table = 0, 1, values
    left = np.arange(len(low))
    while len(left):
        now = length[left] < 2 * width
        at = left[now]
        out[at] = np.minimum(table[low[at]], table[high[at] - width])
        left = left[~now]
        if len(left):
            table = np.minimum(table[:-width], table[width:])
            width *= 2
            level += 1
    return out


def columns(table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column from the last: ``(column, order, common)``.

    ``order`` lists the rows by what they hold from the column on;
    ``common[i]`` is the number of symbols that rows ``order[i - 1]`` and
    ``order[i]`` share there.  ``ABSENT`` equals nothing, itself included.
    """
    rows = len(table)
    order, common = np.arange(rows), np.zeros(rows, np.int32)
    for column in reversed(range(table.shape[1])):
        symbols = table[order, column]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != ABSENT)) + 1
        updated = np.zeros(rows, np.int32)
        updated[same] = 1 + _least_between(common, moved[same - 1] + 1, moved[same] + 1)
        order, common = order[moved], updated
        yield column, order, common
