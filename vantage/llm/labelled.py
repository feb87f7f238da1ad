"""Labelled documents: the fixed split into training and held-out rows, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.stages import join_small

FOLDS = 5


def fold(key: str = "doc_id") -> Column:
    """0 to 4 by the CRC-32 of the id as text; fold 0 is held out from every label-based fit."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def training_rows(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, text, label, fold)`` of the documents with a 0/1 label outside fold 0.

    Of several labels for one id the largest counts; null labels do not.
    """
    known = labels.where(F.col(label).isin(0, 1) & (fold() != 0)).groupBy("doc_id").agg(F.max(label).alias("label"))
    return join_small(docs.select("doc_id", "text"), known, "doc_id").withColumn("fold", fold())


def sample_ids(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` labelled ids outside fold 0, the same ones on every run."""
    known = labels.where(F.col(label).isin(0, 1) & (fold() != 0)).groupBy("doc_id").agg(F.max(label).alias(label))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
