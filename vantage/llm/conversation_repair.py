"""Cheapest repair of chat conversations into alternating user and assistant turns.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Every turn is kept (K), given another role
(R) or deleted (D), and turns without text may be inserted (I).  The cheapest
sequence of edits wins; of several, the one whose letters come first in ASCII.

Both parts of that order live in one integer: its high digits carry the cost,
its low digits the letters, the first letter highest and zeros behind the last.
Edits then only add to a path's weight, and the integer minimum at every node
of the graph of (turn, role written last) decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
#: What a truncated turn that stays adds to the cost.
TRUNCATED = 3
LETTERS = "\0DIKR"  # a letter's digit is its place here
BITS = 3
#: Digits for letters.  A longer conversation folds the letters so far into one digit.
WIDTH = 240
COST = 1 << (BITS * WIDTH)
SPACE = " \t\n\x0b\x0c\r"
#: What may follow the role written last, which is "" before the first turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}


@dataclass(slots=True)
class Path:
    """The best edits that lead to one node.

    ``digest`` is the SHA-256 of the turns written, less ``unwritten``, the
    turns inserted since.  Paths share digests, so none is changed in place.
    """

    weight: int
    used: int
    digest: object
    unwritten: bytes = b""
    folded: tuple | None = None

    def plus(self, letter: str, cost: int) -> int:
        """The weight with one more edit."""
        return self.weight + cost * COST + (LETTERS.index(letter) << (BITS * (WIDTH - 1 - self.used)))

    def letters(self) -> str:
        """The letters since the last folding."""
        places = range(1 if self.folded else 0, self.used)
        return "".join(LETTERS[(self.weight >> (BITS * (WIDTH - 1 - i))) & 7] for i in places)


def _with_inserts(paths: dict[str, Path]) -> dict[str, Path]:
    """``paths`` and the best ones that turns inserted behind them lead to."""
    out = dict(paths)
    for _ in ROLES:  # from any node two inserted turns reach every other
        for last, path in list(out.items()):
            for new in FOLLOWS[last].strip("s"):
                weight = path.plus("I", COSTS["I"])
                if new not in out or weight < out[new].weight:
                    turn = ("\n" if last else "") + ROLES[new] + ":"
                    out[new] = Path(weight, path.used + 1, path.digest, path.unwritten + turn.encode(), path.folded)
    return out


def _with_turn(paths: dict[str, Path], role: str, text: str, useless: bool, truncated: bool) -> dict[str, Path]:
    """The best path to each node after the edit of one turn; useless turns can only be deleted."""
    best: dict[str, tuple] = {}
    for last, path in _with_inserts(paths).items():
        edits = [("D", last, None)]
        if not useless:
            edits += [("R", new, ROLES[new]) for new in FOLLOWS[last].strip("s")]
            if role and role[0] in FOLLOWS[last]:
                edits.append(("K", role[0], role))
        for letter, new, written in edits:
            weight = path.plus(letter, COSTS[letter] + (TRUNCATED if truncated and written else 0))
            if new not in best or weight < best[new][0]:
                best[new] = (weight, path, "\n" if last else "", written)
    out = {}
    for new, (weight, path, line, written) in best.items():
        digest, unwritten = path.digest, path.unwritten
        if written is not None:
            digest = digest.copy()
            digest.update(unwritten + f"{line}{written}:{text}".encode())
            unwritten = b""
        out[new] = Path(weight, path.used + 1, digest, unwritten, path.folded)
    if max(p.used for p in out.values()) > WIDTH - 4:
        _fold(out)
    return out


def _fold(paths: dict[str, Path]) -> None:
    """Replace each path's letters by one digit of the same order.

    Right after a turn's edit no path's letters begin with all of another's,
    so nothing that follows can change that order.
    """
    order = sorted(p.weight % COST for p in paths.values())
    for path in paths.values():
        path.folded = (path.folded, path.letters())
        rank = order.index(path.weight % COST) << (BITS * (WIDTH - 1))
        path.weight = path.weight // COST * COST + rank
        path.used = 1


class Conversation:
    """Turns added one by one, and the report on them."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[int] = []  # first, last and number of different ones
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last_role: str | None = None
        self.paths = {"": Path(0, 0, hashlib.sha256())}

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None:
            if not self.turns:
                self.turns = [turn, turn, 1]
            elif turn != self.turns[1]:
                self.turns = [self.turns[0], turn, self.turns[2] + 1]
        if self.last_role is not None:
            self.illegal += (self.last_role[:1], role[:1]) not in LEGAL_PAIRS
        self.last_role = role
        seen = text.rstrip(SPACE)
        blank, truncated = not seen, seen[-1:] not in (".", "!", "?")
        self.blank += blank
        self.duplicate += repeated and not blank
        truncated = truncated and not (blank or repeated)
        self.truncated += truncated
        self.paths = _with_turn(self.paths, role, text, blank or repeated, truncated)

    def report(self) -> dict:
        ends = _with_inserts(self.paths)
        best = min((ends[last] for last in ("", "a") if last in ends), key=lambda p: p.weight)
        parts, folded = [best.letters()], best.folded
        while folded:
            folded, letters = folded
            parts.append(letters)
        digest = best.digest.copy()
        digest.update(best.unwritten)
        return {
            "conv_id": self.conv_id,
            "gaps": self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0,
            "blank": self.blank,
            "duplicate": self.duplicate,
            "truncated": self.truncated,
            "illegal": self.illegal,
            "cost": best.weight // COST,
            "audit": "".join(reversed(parts)),
            "repaired_sha256": digest.hexdigest(),
        }


REPORT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations side by side, each by turn, role and text, with ``repeated`` for text seen before.

    One shuffle serves both the search for repeats and the final order.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("repeated", F.row_number().over(alike) > 1)
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns(conv_id, turn, role, text)``.

    Rows count in the order of ``turn``, nulls first, ties by role and text.  A
    null role or text is one space.  Blank turns and repeats of an earlier role
    and text must go; turns without a closing mark cost more when they stay.
    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose
    roles do not follow each other.  ``audit`` holds one letter per edit, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    Rows without an id form one conversation.  Other columns are ignored, and
    an empty table gives an empty result.

    A conversation's turns stream through one task in order, as its digest
    needs them, but the task only holds the best paths, never the texts.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.report())
                    current = Conversation(conv_id)
                current.add(turn, role, text, repeated)
            yield pa.RecordBatch.from_pylist(done, REPORT)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.report()], REPORT)

    types = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in REPORT)
    return _in_order(turns).mapInArrow(repair, types)
