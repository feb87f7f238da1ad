"""Toxicity scores from two class-conditional Kneser-Ney models over character sequences.

One model learns from documents labelled toxic, one from ordinary ones.  Both
back off to the same continuation counts, taken from the whole corpus, so an
expression that neither class has shown says nothing.  A text's evidence is its
length-normalised log-likelihood under the first model less that under the
second, over the whole text and over its most suspicious passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.labelled import fold, training_rows
from vantage.llm.stages import stage
from vantage.llm.textblocks import LOWER, Block, text_blocks

ORDER = 5
DISCOUNT = 0.75
#: Up to this many sequences with a ratio are sent whole to every task (about 25 bytes each).
#: Beyond that the ratios are joined with the sequences of each part of the texts.
HELD_RATIOS = 4_000_000
#: Bytes of text in a part.
PART_BYTES = 16 << 20
#: Bytes in a passage.
PASSAGE = 10
#: This fold of the training rows fits the last step, the others the two models.
CALIBRATION_FOLD = 4
CALIBRATION_ROWS = 20_000
EVIDENCE = "doc_id long, passage double, whole double"


def _sequences(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each run of ``ORDER`` bytes within a text as one number, and where it starts."""
    raw = LOWER[block.raw].astype(np.int64)
    n = len(raw) - ORDER + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = np.zeros(n, np.int64)
    for i in range(ORDER):
        grams <<= 8
        grams |= raw[i : i + n]
    inside = np.ones(len(raw), bool)
    for i in range(1, ORDER):
        ends = block.at[1:] - i
        inside[ends[ends >= 0]] = False
    at = np.flatnonzero(inside[:n])
    return grams[at], at


def count_sequences(docs: DataFrame) -> DataFrame:
    """``(gram, ordinary, toxic)``: occurrences by class over ``docs(text, label)``; a null label counts for neither."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.column(1).fill_null(2).to_numpy(zero_copy_only=False).astype(np.int64)
            for block in text_blocks(batch.column(0)):
                grams, at = _sequences(block)
                row = np.searchsorted(block.at, at, side="right") - 1
                keys, n = np.unique(grams << 2 | kind[block.first + row], return_counts=True)
                ordinary, toxic = (np.where(keys & 3 == k, n, 0) for k in (0, 1))
                yield pa.record_batch(
                    [pa.array(keys >> 2), pa.array(ordinary), pa.array(toxic)], ["gram", "ordinary", "toxic"]
                )

    counts = docs.select("text", F.col("label").cast("int")).mapInArrow(count, "gram long, ordinary long, toxic long")
    return counts.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """``(gram, ratio)``: ``log P(next | before, toxic) - log P(next | before, ordinary)`` wherever it is not 0."""
    before, after = F.shiftright("gram", 8), F.col("gram").bitwiseAND((1 << 8 * (ORDER - 1)) - 1)
    history = Window.partitionBy("history")
    table = counts.select("*", before.alias("history"), after.alias("shorter"), F.shiftright(after, 8).alias("middle"))
    table = table.withColumn("backoff", F.count("*").over(Window.partitionBy("shorter")))
    table = table.withColumn("backoff", F.col("backoff") / F.count("*").over(Window.partitionBy("middle")))
    chance = {}
    for kind in ("ordinary", "toxic"):
        total = F.sum(kind).over(history)
        kinds = F.count(F.when(F.col(kind) > 0, 1)).over(history)
        own = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * F.col("backoff")
        chance[kind] = F.when(total > 0, own / total).otherwise(F.col("backoff"))
    table = table.select("gram", *(c.alias(k) for k, c in chance.items()))
    ratio = F.log(F.col("toxic")) - F.log(F.col("ordinary"))
    return table.select("gram", ratio.cast("float").alias("ratio")).where("ratio != 0")


class Ratios:
    """A hash table of ``(gram, ratio)`` rows; every other sequence has a ratio of 0."""

    def __init__(self, rows: pa.Table):
        grams, ratios = rows["gram"].to_numpy(), rows["ratio"].to_numpy()
        self._bits = len(grams).bit_length() + 1
        self._grams = np.full(1 << self._bits, -1)
        self._ratios = np.zeros(1 << self._bits, np.float32)
        slot = self._first_slot(grams)
        while len(grams):
            free = self._grams[slot] < 0
            self._grams[slot[free]] = grams[free]
            placed = self._grams[slot] == grams
            self._ratios[slot[placed]] = ratios[placed]
            grams, ratios, slot = grams[~placed], ratios[~placed], self._next_slot(slot[~placed])

    def _first_slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next_slot(self, slot: np.ndarray) -> np.ndarray:
        return slot + 1 & (1 << self._bits) - 1

    def __getitem__(self, grams: np.ndarray) -> np.ndarray:
        slot = self._first_slot(grams)
        there = self._grams[slot]
        out = np.where(there == grams, self._ratios[slot], np.float32(0))
        left = np.flatnonzero((there != grams) & (there >= 0))
        slot = slot[left]
        while len(left):
            slot = self._next_slot(slot)
            there = self._grams[slot]
            same = there == grams[left]
            out[left[same]] = self._ratios[slot[same]]
            on = ~same & (there >= 0)
            left, slot = left[on], slot[on]
        return out


def _evidence(texts: pa.Array, ratios: Ratios) -> np.ndarray:
    """Per text, the mean ratio over its most toxic passage and over the whole."""
    out = np.zeros((len(texts), 2))
    for block in text_blocks(texts):
        grams, at = _sequences(block)
        sums = np.zeros(len(block.raw) + 1)
        sums[at + 1] = ratios[grams]
        np.cumsum(sums, out=sums)
        lengths = np.diff(block.at)
        rows = np.flatnonzero(lengths >= ORDER)
        ends = np.arange(1, len(block.raw) + 1)
        starts = np.maximum(ends - PASSAGE, np.repeat(block.at[:-1], lengths))
        passage = (sums[ends] - sums[starts]) / PASSAGE
        if len(rows):
            out[block.first + rows, 0] = np.maximum.reduceat(passage, block.at[rows])
            out[block.first + rows, 1] = (sums[block.at[rows + 1]] - sums[block.at[rows]]) / lengths[rows]
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights (the intercept last) of a lightly regularised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w += np.clip(np.linalg.solve(curve, x.T @ (y - p) - 1e-2 * w), -5, 5)
    return w


def _with_evidence(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``(doc_id, passage, whole)`` for every row of ``docs``, by the stored ``ratios(gram, ratio)``."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if ratios.count() > HELD_RATIOS:
        return _with_joined_evidence(docs, ratios)
    shared = docs.sparkSession.sparkContext.broadcast(Ratios(ratios.toArrow()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _measured(batch.column(0), batch.column(1), shared.value)

    return docs.mapInArrow(measure, EVIDENCE)


def _measured(ids: pa.Array, texts: pa.Array, ratios: Ratios) -> pa.RecordBatch:
    found = _evidence(texts, ratios)
    return pa.record_batch([ids, pa.array(found[:, 0]), pa.array(found[:, 1])], ["doc_id", "passage", "whole"])


def _with_joined_evidence(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """The same where no task can hold all ratios: each part of the texts meets those of its own sequences."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch.column(1), PART_BYTES):
                rows = batch.slice(block.first, block.last - block.first)
                yield pa.record_batch([pa.array(np.full(len(rows), part)), *rows.columns], ["part", "doc_id", "text"])
                part += 1

    def list_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).to_numpy()
            cuts = [0, *np.flatnonzero(np.diff(parts)) + 1, len(parts)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                for block in text_blocks(batch.column(1).slice(a, b - a), PART_BYTES):
                    grams = np.unique(_sequences(block)[0])
                    yield pa.record_batch([pa.array(np.full(len(grams), parts[a])), pa.array(grams)], ["part", "gram"])

    def measure(texts: pa.Table, known: pa.Table) -> pa.Table:
        ids, column = (texts[name].combine_chunks() for name in ("doc_id", "text"))
        return pa.Table.from_batches([_measured(ids, column, Ratios(known))])

    parts = stage(docs.mapInArrow(divide, "part long, doc_id long, text string"), "text-parts")
    known = parts.select("part", "text").mapInArrow(list_sequences, "part long, gram long").join(ratios, "gram")
    known = known.select("part", "gram", "ratio")
    return parts.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(measure, EVIDENCE)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, passage, whole)`` for every row of ``docs(doc_id, text)``.

    Labels of held-out rows (fold 0) are never read.  Null, empty and very
    short texts have no evidence and get the score of a text with a ratio of 0.
    Repeated rows keep a score each.  Without labels of both classes every
    score is 0.  Columns besides ``doc_id`` and ``text`` are ignored.
    """
    known = training_rows(docs, labels, "toxic")
    fitted = F.when(F.col("fold") != CALIBRATION_FOLD, F.col("label"))
    unlabelled = docs.select("text", F.lit(None).cast("int").alias("label"))
    counts = count_sequences(unlabelled.unionByName(known.select("text", fitted.alias("label"))))
    ratios = stage(log_ratios(stage(counts, "sequences")), "ratios")
    held = known.where(F.col("fold") == CALIBRATION_FOLD)
    ids = held.select("doc_id", "label").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_ROWS)
    sample = _with_evidence(held, ratios).join(ids, "doc_id").toPandas()
    scored = _with_evidence(docs, ratios)
    score = F.lit(0.0)
    if sample["label"].nunique() == 2:
        a, b, c = map(float, fit_logistic(sample[["passage", "whole"]].to_numpy(), sample["label"].to_numpy()))
        score = 1 / (1 + F.exp(-(a * F.col("passage") + b * F.col("whole") + c)))
    scored = scored.select("doc_id", (fold() == 0).alias("held_out"), score.alias("score"), "passage", "whole")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
