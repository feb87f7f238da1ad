"""Tokenised corpora as ORC files in document order.

Each row holds a document id and its token ids.  ORC run-length encodes the
ids, keeps minimum and maximum of every row group in its row indexes and adds
Bloom filters on the document id, so readers take stripes in parallel and skip
those without the ids they look for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.llm.tokens import blocks, encoder

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(32 << 20),
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` and write the ids to ORC files under ``path``.

    ``end_id`` closes each document, so a null or empty text is that one id.
    Files and the rows in them ascend by ``doc_id``, null ids first.  Repeated
    ids and texts keep a row each.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for batch in blocks(whole):
                ids = [x + end for x in encoder(tokenizer).encode(batch.column(1).to_pylist())]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                values = np.frombuffer(b"".join(ids), "<i4")
                yield pa.record_batch(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["doc_id", "ids"]
                )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "doc_id long, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, ids)`` of every document under ``path``; filters on ``doc_id`` skip stripes."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_positions(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: each stored document's place in the corpus's id stream.

    ``start`` counts the ids of all documents before it by ``doc_id``.
    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit
    numbers.  Only these numbers are shuffled: a running sum per file follows
    one over the files' totals.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            ends = np.asarray(ids.offsets)
            raw = memoryview(np.asarray(ids.values).astype("<u4").tobytes())
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            lengths = pa.array(np.diff(ends).astype(np.int64))
            columns = [batch.column(0), lengths, pa.array(crc, pa.int64()), batch.column(2)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_crc32", "file"])

    rows = tokens.select("doc_id", "ids", F.input_file_name().alias("file"))
    rows = rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_crc32 long, file string")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    start = (F.col("base") + F.col("inside")).alias("start")
    return rows.join(files, "file").select("doc_id", start, "n_tokens", "ids_crc32")
