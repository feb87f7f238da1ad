"""Pack token sequences of a fixed capacity by solving a configuration linear program.

A configuration says how many pieces of each length share one sequence.  The
program over the length histogram asks for the fewest sequences that hold all
pieces.  Multiplicative weights price the lengths and dynamic programming finds
the best-paid configurations, whose average solves the program.  Rounding makes
whole sequences of it, and best fit places what is left.
Only the histogram, whose size the capacity bounds, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.tokens import blocks, encoder

#: Pieces of one length are numbered in this many independent groups.
SALTS = 64
#: Rounds of price changes before configurations are used, and before each of the passes that use them.
SETTLING_ROUNDS = 60
ROUNDS = 10
PASSES = 8
#: Configurations drawn in a round, and how fast prices fall with what these cover.
DRAWS = 64
RATE = 0.5
#: A price falls in one round as if its lengths were covered at most this often.
MOST_COVERED = 4
#: A shorter piece takes the place of one that has run out if it has this share of its length.
LEAST_FILL = 0.97
#: Share of the best configuration's worth that a drawn one may lack.
SLACK = 0.001
#: Lengths are priced in up to this many groups of about equally many pieces.
PRICE_GROUPS = 64


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each whole text's ids, cut only where they exceed ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers and ends a document
    with ``end_id``, so a null or empty text is one piece of length 1.
    Repeated rows keep their pieces.  Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for whole in batches:
            for batch in blocks(whole):
                rows = []
                for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1).to_pylist())):
                    ids += end
                    for i in range(0, len(ids), size):
                        part = ids[i : i + size]
                        rows.append((doc, i // size, i // 4, len(part) // 4, part))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


@dataclass
class Group:
    """``copies`` sequences that each hold ``items`` (length to number) and have ``space`` left."""

    copies: int
    space: int
    items: dict[int, int]


def knapsack_worth(prices: np.ndarray) -> np.ndarray:
    """The most that lengths paid ``prices[s]`` each are worth within every capacity, by dynamic programming."""
    shortest, longest = np.flatnonzero(prices)[[0, -1]]
    paid, worth = prices[: longest + 1], np.zeros(len(prices))
    for c in range(shortest, len(prices)):
        top = min(c, longest)
        worth[c] = (worth[c - top : c - shortest + 1][::-1] + paid[shortest : top + 1]).max()
    return worth


def draw_configurations(prices: np.ndarray, counts: np.ndarray, number: int, random: np.random.Generator) -> np.ndarray:
    """Rows of lengths, 0 beyond the last, that are each worth at most ``SLACK`` less than the best configuration.

    Among the lengths that keep a row that good, one is drawn by its number of pieces.
    """
    worth = knapsack_worth(prices)
    sizes = np.flatnonzero(prices)
    loss = SLACK * worth[-1] / (len(prices) - 1) * sizes
    space, columns = np.full(number, len(prices) - 1), []
    while (space >= sizes[0]).any():
        fitting = sizes[: np.searchsorted(sizes, space.max(), side="right")]
        n = len(fitting)
        rest = space[:, None] - fitting
        good = prices[fitting] + worth[rest] + loss[:n] >= worth[space][:, None] - 1e-9
        pieces = np.where(good & (rest >= 0), counts[fitting], 0).cumsum(axis=1)
        drawn = (random.permutation(number) + random.random(number)) / number * pieces[:, -1]
        length = np.where(pieces[:, -1] > 0, fitting[np.minimum((pieces <= drawn[:, None]).sum(axis=1), n - 1)], 0)
        columns.append(length)
        space = np.where(length > 0, space - length, 0)
    return np.stack(columns, axis=1)


class Prices:
    """Prices of the lengths, lowered in every round by what its configurations cover.

    A length's first price is its share of a sequence, the optimal dual when all
    sequences can be filled.  Neighbouring lengths with few pieces change together.
    """

    def __init__(self, capacity: int):
        self._factors, self._rounds = np.ones(capacity + 1), 0
        self._random = np.random.default_rng(0)

    def cover(self, counts: np.ndarray, rounds: int) -> np.ndarray:
        """Configurations that, used equally often, cover ``counts[s]`` pieces of each length nearly evenly."""
        sizes, there = np.arange(len(counts)), counts > 0
        group = (np.cumsum(counts) - counts) * PRICE_GROUPS // counts.sum()
        group = np.unique(np.where(there, group, group[there][0]), return_inverse=True)[1]
        share, drawn = np.bincount(group, counts) / counts.sum(), []
        for _ in range(rounds):
            prices = np.where(there, sizes * self._factors, 0.0)
            drawn.append(draw_configurations(prices, counts, DRAWS, self._random))
            found = np.bincount(group[drawn[-1][drawn[-1] > 0]], minlength=len(share))
            self._rounds += 1
            covered = np.minimum(found / found.sum() / share, MOST_COVERED)
            self._factors *= np.exp(-RATE / np.sqrt(self._rounds) * covered)[group]
            self._factors /= self._factors[there].max()
        width = max(d.shape[1] for d in drawn)
        return np.concatenate([np.pad(d, ((0, 0), (0, width - d.shape[1]))) for d in drawn])


def solve(counts: np.ndarray) -> list[Group]:
    """Sequences for ``counts[s]`` pieces of each length ``s`` up to the capacity ``len(counts) - 1``.

    The first rounds over the whole histogram only settle the prices.  The
    configurations of later rounds are rounded to whole sequences as far as the
    pieces reach, and those left over are priced again.  Where a length has run
    out, the next shorter one takes its place in the end.  Best fit places the
    last pieces, longest first.
    """
    capacity = len(counts) - 1
    sizes, left, groups = np.arange(capacity + 1), counts.astype(np.int64).copy(), []
    prices = Prices(capacity)
    if left @ sizes > capacity:
        prices.cover(left, SETTLING_ROUNDS)
    for done in range(PASSES):
        if left @ sizes <= capacity:
            break  # one sequence holds the rest
        drawn = prices.cover(left, ROUNDS)
        wanted = int(left @ sizes) / drawn.sum()  # times that each configuration is used
        uses = np.diff(np.floor(np.arange(len(drawn) + 1) * wanted).astype(np.int64))
        for row, copies in zip(drawn[uses > 0], uses[uses > 0].tolist()):
            if done == PASSES - 1:
                there = np.flatnonzero(left)
                row = row[row > 0]
                at = np.searchsorted(there, row, side="right") - 1
                if (at < 0).any() or (there[at] < LEAST_FILL * row).any():
                    continue
                row = there[at]
            lengths, numbers = np.unique(row[row > 0], return_counts=True)
            copies = min(copies, int((left[lengths] // numbers).min()))
            if copies:
                left[lengths] -= copies * numbers
                items = dict(zip(lengths.tolist(), numbers.tolist()))
                groups.append(Group(copies, capacity - int(lengths @ numbers), items))
    return groups + best_fit(left, capacity, [g for g in groups if g.space])


def best_fit(left: np.ndarray, capacity: int, groups: list[Group]) -> list[Group]:
    """Place ``left[s]`` pieces, longest first, in the fullest sequences that have room; return new ones.

    Equal sequences are handled together, so the work depends on the number of
    lengths and not on the number of pieces.
    """
    spaces: dict[int, list[Group]] = {}
    for g in groups:
        spaces.setdefault(g.space, []).append(g)
    made: list[Group] = []
    for s in np.flatnonzero(left)[::-1].tolist():
        n = int(left[s])
        while n:
            room = min((x for x, there in spaces.items() if x >= s and there), default=0)
            if room:
                g = spaces[room].pop()
            else:
                each = capacity // s
                g = Group(max(1, n // each), capacity, {})
                made.append(g)
            per = min(g.space // s, n)
            copies = min(g.copies, n // per)
            if copies < g.copies:  # the other sequences of the group stay as they are
                rest = Group(g.copies - copies, g.space, dict(g.items))
                made.append(rest)
                spaces.setdefault(rest.space, []).append(rest)
                g.copies = copies
            g.items[s] = g.items.get(s, 0) + per
            g.space -= per * s
            n -= per * copies
            if g.space:
                spaces.setdefault(g.space, []).append(g)
    return made


def places(groups: list[Group]) -> np.ndarray:
    """Rows (length, first rank, number per sequence, first sequence, offset), by length and rank.

    The pieces of a length are ranked from 0; those from a row's first rank on
    fill its sequences in turn.
    """
    rows, ranks, sequence = [], {}, 0
    for g in groups:
        offset = 0
        for s, n in g.items.items():
            rows.append((s, ranks.get(s, 0), n, sequence, offset))
            ranks[s] = ranks.get(s, 0) + g.copies * n
            offset += s * n
        sequence += g.copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``; keep all other columns.

    Offsets leave no gaps.  ``pieces`` is read twice, so it should be a stored
    table.  Ties, repeated rows and null keys are separate pieces; an empty
    table stays empty.  A length above the capacity raises an error.
    """
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(SALTS)).cast("int"))
    table = salted.groupBy("length", "_salt").count().toPandas()
    if len(table) and not 1 <= table["length"].min() <= table["length"].max() <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    counts = np.zeros((capacity + 1, SALTS), np.int64)
    counts[table["length"], table["_salt"]] = table["count"]
    first = np.cumsum(counts, axis=1) - counts
    where = places(solve(counts.sum(axis=1)))
    span = int(counts.sum()) + 1

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            length = rows["length"].to_numpy()
            rank = first[length, rows["_salt"]] + rows["_rank"].to_numpy() - 1
            at = np.searchsorted(where[:, 0] * span + where[:, 1], length * span + rank, side="right") - 1
            turn = rank - where[at, 1]
            rows["sequence_id"] = where[at, 3] + turn // where[at, 2]
            rows["offset"] = where[at, 4] + turn % where[at, 2] * length
            yield rows.drop(columns=["_salt", "_rank"])

    order = Window.partitionBy("length", "_salt").orderBy(key)
    ranked = salted.withColumn("_rank", F.row_number().over(order))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInPandas(assign, f"{fields}, sequence_id long, offset long")
