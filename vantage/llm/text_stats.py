"""Counts over whole texts and any ranges of their words, vectorised over blocks of rows."""

from __future__ import annotations

import numpy as np

from vantage.llm.textblocks import NOT_SPACE, Block, SpanHasher, byte_class, mix, ragged, runs

#: Marks that prose hardly uses.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = byte_class((65, 90))
SMALL_LETTERS = byte_class((97, 122))
DIGITS = byte_class((48, 57))
EXCLAMATIONS = byte_class((33, 33))
BEYOND_ASCII = byte_class((128, 255))
LINE_ENDS = byte_class((10, 10))
#: Bytes that begin a character.
CHARACTERS = ~byte_class((0x80, 0xBF))
WINDOW = 5

FEATURES = (
    "log_words",
    "word_length",
    "symbols",
    "capitals",
    "digits",
    "exclamations",
    "beyond_ascii",
    "line_ends",
    "repeated_windows",
    "repeated_words",
    "same_as_before",
)


def later_copies(owner: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries repeat an earlier ``(owner, key)``, and which have a copy at all."""
    both = mix(key ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(both, kind="stable")
    same = both[order[1:]] == both[order[:-1]] if len(order) else np.zeros(0, bool)
    later, copied = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    copied[order[1:]] = same
    copied[order[:-1]] |= same
    return later, copied


class TextStats:
    """The words of a block of texts.  Row ``i`` has the words ``first[i]`` to ``first[i + 1] - 1``.

    Words are runs of anything but ASCII white space.
    """

    def __init__(self, block: Block):
        self.raw, self.at = block.raw, block.at
        self.starts, self.ends, self.first = runs(NOT_SPACE[block.raw], block.at)
        self.hashes = SpanHasher(block.raw)
        self.words = self.hashes(self.starts, self.ends)
        rows = np.arange(len(block.at) - 1)
        self.row = np.repeat(rows, np.diff(self.first))

    def _sums(self, table: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.raw) + 1, np.int64)
        np.cumsum(table[self.raw], out=out[1:])
        return out

    def repeated_windows(self) -> np.ndarray:
        """For each word, whether it lies in a window of five words that its text has twice or more."""
        n = len(self.words)
        at = np.flatnonzero(self.row[WINDOW - 1 :] == self.row[: n - WINDOW + 1]) if n >= WINDOW else np.zeros(0, int)
        _, copied = later_copies(self.row[at], SpanHasher(self.words)(at, at + WINDOW))
        edge = np.zeros(n + 1, np.int64)
        np.add.at(edge, at[copied], 1)
        np.add.at(edge, at[copied] + WINDOW, -1)
        return np.cumsum(edge[:n]) > 0

    def duplicate_lines(self) -> np.ndarray:
        """Per row, the lines with a word that equal an earlier line of the row."""
        breaks = np.flatnonzero(self.raw == 10)
        starts = np.union1d(self.at[:-1], breaks + 1)
        starts = starts[starts < len(self.raw)]
        next_row = self.at[np.searchsorted(self.at, starts, side="right")] if len(starts) else starts
        at = np.searchsorted(breaks, starts)
        ends = np.minimum(next_row, np.append(breaks, len(self.raw))[at])
        words = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[words], ends[words]
        row = np.searchsorted(self.at, starts, side="right") - 1
        later, _ = later_copies(row, self.hashes(starts, ends))
        return np.bincount(row[later], minlength=len(self.at) - 1)

    def per_row(self, table: np.ndarray, words_only: bool = False) -> np.ndarray:
        """Per row, how many bytes ``table`` marks, in the whole text or in its words."""
        if words_only:
            table = table & NOT_SPACE
        sums = self._sums(table)
        return sums[self.at[1:]] - sums[self.at[:-1]]

    def features(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One row of ``FEATURES`` for each range of words ``a[i]`` to ``b[i] - 1`` within a text; zeros if empty."""
        out = np.zeros((len(a), len(FEATURES)))
        full = np.flatnonzero(b > a)
        a, b = a[full], b[full]
        if not len(a):
            return out
        n = (b - a).astype(float)
        low, high = self.starts[a], self.ends[b - 1]
        count = {}
        for name, table in (
            ("characters", CHARACTERS & NOT_SPACE),
            ("symbols", SYMBOLS),
            ("capitals", CAPITALS),
            ("small", SMALL_LETTERS),
            ("digits", DIGITS),
            ("exclamations", EXCLAMATIONS),
            ("beyond", BEYOND_ASCII),
            ("lines", LINE_ENDS),
        ):
            sums = self._sums(table)
            count[name] = (sums[high] - sums[low]).astype(float)
        before = np.zeros(len(self.words), bool)
        before[1:] = (self.words[1:] == self.words[:-1]) & (self.row[1:] == self.row[:-1])
        owner = np.full(len(self.words), -1)
        owner[ragged(a, b - a)] = np.repeat(np.arange(len(a)), b - a)
        again, _ = later_copies(owner, self.words)
        share = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.stack([a, b])], axis=0)[0] / n
        out[full] = np.stack(
            [
                np.log1p(n) / 10,
                np.minimum(count["characters"] / n, 40) / 10,
                count["symbols"] / n,
                count["capitals"] / np.maximum(count["capitals"] + count["small"], 1),
                count["digits"] / count["characters"].clip(1),
                count["exclamations"] / n,
                count["beyond"] / (high - low),
                count["lines"] / n,
                share(self.repeated_windows()),
                share(again),
                share(before),
            ],
            axis=1,
        ).clip(0, 4)
        return out
