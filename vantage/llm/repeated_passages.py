"""Remove passages that occurred earlier in the corpus: exact matches of 100 bytes or more.

Every 100-byte string picks its anchor, the 20 bytes in it with the smallest
hash, so equal strings pick equal anchors.  Consecutive strings with one anchor
form a run.  Runs with an anchor of their own repeat nothing.  A run that equals
an earlier one is repeated as a whole.  The remaining different runs around one
anchor are compared string by string in their common suffix order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.column_suffixes import ABSENT, columns
from vantage.llm.stages import stage
from vantage.llm.textblocks import SpanHasher, text_blocks

LENGTH = 100
ANCHOR = 20
PLACES = LENGTH - ANCHOR + 1
#: Longer texts are handled in parts of this many strings.
PART = 8 << 20
#: Runs whose suffixes are ordered together.
COLLECTION = 30_000
#: ``place`` packs a run's start, its number of strings and the bytes before its anchor (7 bits each).
RUN = "anchor long, content long, doc_id long, place long"
#: Texts stay where they are if the lists to attach have at most this many numbers.
ATTACHED_NUMBERS = 2_000_000


def _unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and bytes before the anchor."""
    return place >> 14, place >> 7 & 127, place & 127


def _runs(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, content, start, number of strings, bytes before the anchor) of each run."""
    hashes = SpanHasher(raw)
    grams = np.arange(len(raw) - ANCHOR + 1)
    place = np.uint64((1 << 24) - 1)
    keys = (hashes(grams, grams + ANCHOR) & ~place) | grams.astype(np.uint64)
    windows = len(raw) - LENGTH + 1
    padded = np.full(-(-len(keys) // PLACES) * PLACES, ~np.uint64(0))
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, PLACES)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(backward[:windows], forward[PLACES - 1 : PLACES - 1 + windows]) & place).astype(np.int64)
    whole = np.zeros(len(raw) + 1, np.int32)
    lengths = np.diff(at)
    long = lengths >= LENGTH
    np.add.at(whole, at[:-1][long], 1)
    np.add.at(whole, at[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(whole)[:windows] > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    starts = np.flatnonzero(new)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    anchors = anchor[starts]
    a = hashes(anchors, anchors + ANCHOR).astype(np.int64)
    c = hashes(starts, ends + LENGTH - 1).astype(np.int64)
    return a, c, starts, ends - starts, anchors - starts


def find_runs(docs: DataFrame) -> DataFrame:
    """All runs of ``docs(doc_id, text)``, with starts in bytes from the text's begin."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                for begin in range(0, max(len(block.raw) - LENGTH + 1, 0), PART):
                    raw = block.raw[begin : begin + PART + LENGTH - 1]
                    a, c, starts, n, before = _runs(raw, np.clip(block.at - begin, 0, len(raw)))
                    row = np.searchsorted(block.at, starts + begin, side="right") - 1
                    place = starts + begin - block.at[row] << 14 | n << 7 | before
                    columns = [pa.array(x, pa.int64()) for x in (a, c, ids[block.first + row], place)]
                    yield pa.record_batch(columns, ["anchor", "content", "doc_id", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, RUN)


def _join_lists(docs: DataFrame, lists: DataFrame, column: str, how: str) -> DataFrame:
    """Join texts with a list per document, without moving the texts if the lists are few and short."""
    size = lists.agg(F.count("*") + F.coalesce(F.sum(F.size(column)), F.lit(0))).first()[0]
    return docs.join(F.broadcast(lists) if size <= ATTACHED_NUMBERS else lists, "doc_id", how)


def _repeated_within(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, start, n)``: the strings of ``runs(doc_id, place)`` that occur in an earlier one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, places, contents = [], [], []
            for doc, text, there in zip(*(batch.column(i).to_pylist() for i in range(3))):
                raw = text.encode()
                starts, n, _ = _unpacked(np.array(there))
                docs += [doc] * len(there)
                places += there
                contents += [raw[a : a + k + LENGTH - 1] for a, k in zip(starts.tolist(), n.tolist())]
            ends = np.cumsum([0, *map(len, contents)])
            anchors = ends[:-1] + (np.array(places, np.int64) & 127)
            hashes = SpanHasher(np.frombuffer(b"".join(contents), np.uint8))(anchors, anchors + ANCHOR)
            columns = [pa.array((hashes % np.uint64(buckets)).astype(np.int64)), pa.array(docs, pa.int64())]
            columns += [pa.array(places, pa.int64()), pa.array(contents, pa.binary())]
            yield pa.record_batch(columns, ["bucket", "doc_id", "place", "content"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        start, _, before = _unpacked(rows["place"].to_numpy())
        lengths = rows["content"].str.len().to_numpy()
        # Anchors share a column, so equal strings begin in the same one.
        table = np.full((len(rows), PLACES - 1 + LENGTH), ABSENT, np.uint16)
        column = np.arange(table.shape[1]) - (PLACES - 1) + before[:, None]
        filled = (column >= 0) & (column < lengths[:, None])
        table[filled] = np.frombuffer(b"".join(rows["content"]), np.uint8)
        place = start + before
        rank = np.empty(len(rows), np.int64)
        rank[np.lexsort((place, rows["doc_id"]))] = np.arange(len(rows))
        found = []
        for at, order, common in columns(table):
            new = common < LENGTH
            if at < PLACES and not new.all():
                groups = np.flatnonzero(new)
                earliest = np.repeat(np.minimum.reduceat(rank[order], groups), np.diff(np.append(groups, len(order))))
                later = order[rank[order] > earliest]
                found.append(np.stack([rows["doc_id"].to_numpy()[later], place[later] - (PLACES - 1) + at], axis=1))
        out = pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["doc_id", "start"])
        out = out.sort_values(["doc_id", "start"])
        first = (out.diff() != [0, 1]).any(axis=1)
        return out.groupby(first.cumsum()).agg(doc_id=("doc_id", "first"), start=("start", "first"), n=("start", "size"))

    buckets = 1 + runs.count() // COLLECTION
    lists = runs.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    pieces = _join_lists(docs, lists, "places", "inner").select("doc_id", "text", "places")
    pieces = pieces.mapInArrow(cut, "bucket long, doc_id long, place long, content binary")
    return pieces.groupBy("bucket").applyInPandas(compare, "doc_id long, start long, n long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: the merged byte ranges to remove, for the documents that have any."""
    runs = stage(find_runs(docs), "runs")
    shared = runs.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1").select("anchor")
    runs = stage(runs.join(shared, "anchor"), "shared")
    earliest = F.min(F.struct("doc_id", "place")).alias("first")
    firsts = stage(runs.groupBy("anchor", "content").agg(earliest), "firsts")
    whole = runs.join(firsts, ["anchor", "content"]).where(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("place") != F.col("first.place"))
    )
    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1").select("anchor")
    mixed = firsts.join(mixed, "anchor").select("first.*")
    part = _repeated_within(stage(mixed, "mixed"), docs.select(F.col("doc_id").cast("long"), "text"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for there in batch.column(1).to_pylist():
                spans: list[dict[str, int]] = []
                for s in sorted(there, key=lambda s: s["start"]):
                    end = s["start"] + s["n"] + LENGTH - 1
                    if spans and s["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": s["start"], "end": end})
                merged.append(spans)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(merged, kind)], ["doc_id", "spans"])

    start, n = F.shiftright("place", 14), F.shiftright("place", 7).bitwiseAND(127)
    found = whole.select("doc_id", start.alias("start"), n.alias("n")).unionByName(part)
    lists = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("strings"))
    return stage(lists.mapInArrow(merge, "doc_id long, spans array<struct<start: int, end: int>>"), "spans")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs(doc_id, text)``.

    ``kept`` is the text's UTF-8 bytes without those in a 100-byte string that
    also starts earlier, in a document with a smaller id or before in the same
    one; it may begin or end within a character.  Null, empty and shorter texts
    are kept whole.  Rows that share an id count as one document.  Other columns
    are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, there in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw, done, parts = (text or "").encode(), 0, []
                for s in there or ():
                    parts.append(raw[done : s["start"]])
                    done = s["end"]
                kept.append(b"".join(parts) + raw[done:])
                sizes.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                spans.append(len(there or ()))
            columns = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)] + [pa.array(kept, pa.binary())]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows = _join_lists(rows, repeated_spans(docs), "spans", "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
