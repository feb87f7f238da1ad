"""Find benchmark passages in training texts with an FM-index over each shard of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.fm_index import FMIndex
from vantage.llm.textblocks import LOWER, WORD_CHARACTER, SpanHasher, ragged, runs, text_blocks

WINDOW = 10
#: The benchmark is searched for in parts of about this many bytes, each of which every task holds whole.
PART_BYTES = 16 << 20
#: Bytes of text under one index.
SHARD_BYTES = 2 << 20
SPANS = "array<struct<start: int, end: int>>"


class Phrases:
    """The windows of some benchmark items as rows of word numbers, which start from 2."""

    def __init__(self, items: pd.DataFrame):
        texts = pa.array(items["text"], pa.large_string())
        self.words = np.zeros(0, np.uint64)
        rows, owners = [], []
        for block in text_blocks(texts, 1 << 62):
            starts, ends, first = runs(WORD_CHARACTER[block.raw], block.at)
            hashes = SpanHasher(LOWER[block.raw])(starts, ends)
            self.words = np.unique(hashes)
            number = np.searchsorted(self.words, hashes) + 2
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                n = min(WINDOW, b - a)
                if n:
                    windows = np.full((b - a - n + 1, WINDOW), -1)
                    windows[:, WINDOW - n :] = np.lib.stride_tricks.sliding_window_view(number[a:b], n)
                    rows.append(windows)
                    owners.append(np.full(len(windows), i))
        self.windows = np.concatenate(rows) if rows else np.zeros((0, WINDOW), int)
        self.owner = np.concatenate(owners) if owners else np.zeros(0, int)
        self.lengths = (self.windows >= 0).sum(1)
        self.items = items["item_id"].to_numpy()

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 1 for those that no item has."""
        if not len(self.words):
            return np.ones(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 2, 1)


def _search(texts: pa.Array, phrases: Phrases) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: its number of words, the merged hit spans' starts and ends, and the items found."""
    for block in text_blocks(texts, SHARD_BYTES):
        starts, ends, first = runs(WORD_CHARACTER[block.raw], block.at)
        words = np.diff(first)
        numbers = phrases.numbers(SpanHasher(LOWER[block.raw])(starts, ends))
        # A 1 after each text keeps phrases from crossing into the next; of several in a row one is enough.
        row = np.repeat(np.arange(len(words)), words)
        shard = np.ones(len(numbers) + len(words), np.int64)
        shard[np.arange(len(numbers)) + row] = numbers
        kept = np.flatnonzero((shard > 1) | np.concatenate([[True], shard[:-1] > 1]))
        index = FMIndex(np.append(shard[kept], 0))
        low, high = index.search(phrases.windows)
        window = np.repeat(np.arange(len(low)), high - low)
        at = kept[index.locate(ragged(low, high - low))]
        change = np.zeros(len(shard) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + phrases.lengths[window], -1)
        hit = np.cumsum(change[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        base = first[:-1] + np.arange(len(words))
        found = np.unique(np.stack([np.searchsorted(base, at, side="right") - 1, phrases.owner[window]]), axis=1)
        spans = np.searchsorted(edges[::2], np.append(base, len(shard)))
        items = np.searchsorted(found[0], np.arange(len(words) + 1))
        for i, n in enumerate(words):
            span = edges[2 * spans[i] : 2 * spans[i + 1]] - base[i]
            yield n, span[::2], span[1::2], phrases.items[found[1, items[i] : items[i + 1]]]


def _parts(benchmark: DataFrame) -> Iterator[Phrases]:
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // PART_BYTES
    for i in range(n):
        yield Phrases(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).toPandas())


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, spans, items)`` for every row of ``docs(doc_id, text)``.

    Words are runs of ASCII letters and digits and characters beyond ASCII, in
    any case of A-Z.  ``spans`` are the merged word ranges inside occurrences of
    ten consecutive words of a ``benchmark(item_id, text)`` item, or of a whole
    shorter item; ``items`` are the ids of such items as text, sorted.  Null
    and empty texts have no words and match nothing.  Repeated rows and items
    are allowed; other columns are ignored.
    """
    schema = f"doc_id long, text string, n_words long, spans {SPANS}, items array<string>"
    empty = [F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans")]
    rows = docs.select(F.col("doc_id").cast("long"), "text", *empty, F.array().cast("array<string>").alias("items"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for part in _parts(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, spans, items = [], [], []
                before = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())
                for (n, starts, ends, found), (old_spans, old_items) in zip(_search(batch.column(1), shared.value), before):
                    words.append(n)
                    spans.append(old_spans + [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
                    items.append(sorted({*old_items, *found}))
                new = [pa.array(words, pa.int64()), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))]
                yield pa.record_batch([batch.column(0), batch.column(1), *new], ["doc_id", "text", "n_words", "spans", "items"])

        rows = rows.mapInArrow(search, schema)
    return rows.select("doc_id", "n_words", merged("spans").alias("spans"), "items")


def merged(spans: str):
    """A column of spans sorted and joined where they touch or overlap."""
    start = F.array().cast(SPANS)

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        apart = (F.size(done) == 0) | (span.start > F.try_element_at(done, F.lit(-1)).end)
        rest = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(rest, F.array(joined)))

    return F.when(F.size(spans) < 2, F.col(spans)).otherwise(F.aggregate(F.array_sort(spans), start, add))
