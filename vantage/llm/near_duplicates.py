"""Near-duplicate documents: ProbMinHash sketches, banding, exact verification, connected groups.

Two texts are linked when at least 0.8 of their distinct five-word shingles are
common.  Texts that share a band are first compared with the band's best
connected text, which settles most of a large group with one comparison each.
Of the pairs that this leaves in different groups, those with similar sketches
are then compared one by one, until their groups are connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.prob_minhash import sketches
from vantage.llm.stages import join_small, stage
from vantage.llm.textblocks import LOWER, WORD_CHARACTER, Block, SpanHasher, mix, ragged, runs, text_blocks
from vantage.operators.graph import connected_components

SHINGLE = 5
SIMILAR = 0.8
#: 36 bands of 7 registers: texts with a similarity of 0.8 share one with a probability of 0.9998.
BANDS = 36
BAND_ROWS = 7
PAIRS_AT_ONCE = 200
SKETCHED_BYTES = 1 << 20
#: Leaders of leaders are followed for up to two to the power of this many steps.
JUMPS = 3
#: Texts of a band that meet in one task are at most twice this many, or twice this many bytes, on average.
BLOCK_TEXTS = 512
BLOCK_TEXT_BYTES = 16 << 20
#: Sketches of texts with a similarity of 0.8 agree in less than this share with a probability of 0.0001.
LIKELY = 0.69


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(row, shingle) of the distinct shingles of each text, by row.

    A text of one to four words is one shingle.
    """
    starts, ends, first = runs(WORD_CHARACTER[block.raw], block.at)
    words = SpanHasher(LOWER[block.raw])(starts, ends)
    lengths = np.diff(first)
    n = np.where(lengths > 0, np.maximum(lengths - SHINGLE + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), n)
    at = ragged(first[:-1], n)
    found = SpanHasher(words)(at, np.minimum(at + SHINGLE, first[row + 1]))
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (row[1:] != row[:-1])])[: len(found)])
    return row[new], found[new]


def sketch_bands(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, sketch, bands)``: a checksum of each whole text, its sketch and the keys of its bands.

    ``sketch`` keeps one byte of every register.  All shingles weigh the same, so
    registers agree with the probability of the similarity that links need.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).reshape(BANDS, BAND_ROWS)
        for batch in batches:
            for block in text_blocks(batch.column(1), SKETCHED_BYTES):
                rows = block.last - block.first
                row, shingle = shingles(block)
                kept = sketches(row, shingle, np.ones(len(shingle)), rows, BANDS * BAND_ROWS)
                keys = mix(mix(kept.reshape(rows, BANDS, BAND_ROWS) ^ salts).sum(axis=2)).astype(np.int64)
                full = np.bincount(row, minlength=rows) > 0
                ends = pa.array(np.cumsum([0, *full * BANDS]).astype(np.int32))
                raw = memoryview(np.ascontiguousarray(block.raw))
                digests = [hashlib.md5(raw[a:b]).digest() for a, b in zip(block.at[:-1], block.at[1:])]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(block.first, rows),
                        pa.array(digests, pa.binary()),
                        pa.array([r.tobytes() for r in kept.astype(np.uint8)], pa.binary()),
                        pa.ListArray.from_arrays(ends, pa.array(keys[full].ravel())),
                    ],
                    ["doc_id", "digest", "sketch", "bands"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sketch, "doc_id long, digest binary, sketch binary, bands array<long>")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose texts, found in ``texts(doc_id, text)``, are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PAIRS_AT_ONCE):
                batch = whole.slice(at, PAIRS_AT_ONCE)
                keys, sizes = [], []
                for column in (2, 3):
                    (block,) = text_blocks(batch.column(column), 1 << 62)
                    row, shingle = shingles(block)
                    keys.append((row, mix(shingle ^ mix(row.astype(np.uint64)))))
                    sizes.append(np.bincount(row, minlength=batch.num_rows))
                common = np.bincount(keys[0][0][np.isin(keys[0][1], keys[1][1])], minlength=batch.num_rows)
                similar = common >= SIMILAR * (sizes[0] + sizes[1] - common) - 1e-9
                yield batch.select([0, 1]).filter(pa.array(similar & (common > 0)))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long")


def _links(first: DataFrame, docs: DataFrame) -> DataFrame:
    """Verified pairs that connect the texts of ``first(doc_id, sketch, bands)``."""
    bands = first.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    rows = stage(bands.join(shared, "band"), "bands")
    degrees = rows.groupBy("doc_id").agg(F.sum("n").alias("degree"))
    texts = stage(join_small(docs.select("doc_id", "text"), degrees.select("doc_id"), "doc_id", "left_semi"), "texts")

    best = F.max_by("doc_id", F.struct("degree", "doc_id")).alias("leader")
    leaders = rows.join(degrees, "doc_id").groupBy("band").agg(best)
    led = rows.join(leaders, "band").groupBy("doc_id", "leader").agg(F.count("*").alias("n"))
    led = led.where("doc_id != leader").groupBy("doc_id").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
    stars = stage(verified(led.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")), texts), "stars")

    settled = stars.select(F.col("a").alias("doc_id"), F.col("b").alias("center"))
    for _ in range(JUMPS):  # a leader may have a leader itself, of a higher degree
        further = settled.select(F.col("doc_id").alias("center"), F.col("center").alias("next"))
        settled = settled.join(further, "center", "left").select("doc_id", F.coalesce("next", "center").alias("center"))
    placed = rows.select("band", "doc_id", "n").join(settled, "doc_id", "left")
    placed = placed.select("band", "doc_id", "n", F.coalesce("center", "doc_id").alias("center"))
    mixed = placed.groupBy("band").agg(F.min("center").alias("low"), F.max("center").alias("high")).where("low < high")
    placed = placed.join(mixed.select("band"), "band").join(first.select("doc_id", "sketch", "bands"), "doc_id")
    return stars.unionByName(_missing_links(placed.join(texts, "doc_id")))


def _missing_links(placed: DataFrame) -> DataFrame:
    """Verified pairs ``(a, b)`` that connect the different centers of a band wherever texts are similar enough.

    A band's texts are dealt into blocks, and every two blocks meet in one
    task, so no task holds more than two blocks however large the band is.
    Pairs are compared in the first band that they share.  Once a pair
    has connected two centers, their other pairs add nothing and are left out.
    """

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
        bands, band = np.stack(rows["bands"].to_list()), rows["band"].iloc[0]
        _, group = np.unique(rows["center"].to_numpy(), return_inverse=True)
        own, doc, text = rows["own"].to_numpy(), rows["doc_id"].to_numpy(), rows["text"].to_list()
        within = rows["low"].iloc[0] == rows["high"].iloc[0]
        content = lru_cache(maxsize=None)(lambda i: _distinct_shingles(text[i]))
        found = []
        for i in range(len(rows) - 1):
            others = i + 1 + np.flatnonzero((group[i + 1 :] != group[i]) & (within | (own[i + 1 :] != own[i])))
            others = others[(sketch[others] == sketch[i]).mean(axis=1) >= LIKELY]
            shared = bands[others] == bands[i]
            for j in others[bands[i][shared.argmax(axis=1)] == band].tolist():
                if group[i] == group[j]:
                    continue
                both = len(content(i)) + len(content(j))
                common = len(np.intersect1d(content(i), content(j), assume_unique=True))
                if common >= SIMILAR * (both - common) - 1e-9:
                    found.append((doc[i], doc[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    size = placed.groupBy("band").agg(F.sum(F.octet_length("text")).alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_TEXT_BYTES, F.lit(1)))
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    dealt = placed.join(size, "band")
    dealt = dealt.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return dealt.drop("n", "bytes", "other").groupBy("band", "low", "high").applyInPandas(connect, "a long, b long")


def _distinct_shingles(text: str) -> np.ndarray:
    (block,) = text_blocks(pa.array([text], pa.large_string()))
    return shingles(block)[1]


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, class_id)`` for every row of ``docs(doc_id, text)``; ``digest`` is the MD5 of the text.

    ``class_id`` is the smallest ``doc_id`` of the texts connected by links.
    Equal texts always share a class, null and empty ones together; other texts
    without words are alone.  Repeated rows keep a row each, a null ``doc_id``
    gives no links, and other columns are ignored.
    """
    sketched = stage(sketch_bands(docs), "sketches")
    own = F.min_by(F.struct("sketch", "bands"), "doc_id").alias("own")
    first = stage(sketched.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), own), "first")
    links = stage(_links(first.select("doc_id", "own.*"), docs), "links")
    groups = connected_components(links, "a", "b").select(F.col("node").alias("doc_id"), "component")
    classes = first.select("digest", "doc_id").join(groups, "doc_id", "left")
    classes = classes.select("digest", F.coalesce("component", "doc_id").alias("class_id"))
    return sketched.select("doc_id", "digest").join(classes, "digest").select("doc_id", "digest", "class_id")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, the one with the smallest id.

    Different texts under one id are judged each for itself.  Rows without an
    id give way to equal texts that have one, and else one of them stays.
    """
    groups = duplicate_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    kept = stage(groups.groupBy("doc_id", "digest").agg(F.count("*").alias("n")), "kept")
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))

    def rows(keys: DataFrame) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
        same = F.col("doc_id").cast("long").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
        return docs.withColumn("digest", digest).join(keys, same, "left_semi")

    repeated = rows(kept.where("n > 1")).dropDuplicates(["doc_id", "digest"])
    return rows(kept.where("n = 1")).unionByName(repeated).select(docs.columns)
