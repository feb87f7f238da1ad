"""Numpy views of Arrow text columns: bytes, words, and 64-bit hashes of any span.

The helpers run inside Spark tasks.  They work on blocks of whole rows, so the
working memory depends on the block size and the longest text, not on the
partition.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Block:
    """Rows ``first`` to ``last`` of a column: row ``i`` is ``raw[at[i]:at[i + 1]]``."""

    first: int
    last: int
    at: np.ndarray
    raw: np.ndarray


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The UTF-8 bytes of a string column in blocks of about ``size`` bytes."""
    if not len(texts):
        return
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        last = min(last, len(texts))
        yield Block(first, last, at[first : last + 1] - at[first], raw[at[first] : at[last]])
        first = last


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the byte values in the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but the six ASCII white-space characters.
NOT_SPACE = ~byte_class((9, 13), (32, 32))
#: ASCII digits and letters, and every byte of a character beyond ASCII.
WORD_CHARACTER = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def runs(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal true run that stays within one row, and each row's first run."""
    n = len(inside)
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    cuts = at[(at > 0) & (at < n)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before[:n])
    after[cuts] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, at)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BLOCK_BYTES)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(1, np.uint64)
    up = np.multiply.accumulate(np.concatenate([ones, np.full(size, _BASE, np.uint64)]))
    down = np.multiply.accumulate(np.concatenate([ones, np.full(size, _BASE_INVERSE, np.uint64)]))
    return up, down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of arbitrary spans of ``values``, equal for equal contents wherever they lie."""

    def __init__(self, values: np.ndarray):
        up, self._down = _usual_powers() if len(values) <= BLOCK_BYTES else _powers(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated ranges ``starts[i] .. starts[i] + lengths[i] - 1``."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    skip = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - skip, lengths)
