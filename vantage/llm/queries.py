"""Each corpus job over one folder of tables, as ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.config import scratch_path
from vantage.llm import (
    bpe_trie,
    decontamination,
    html_text,
    near_duplicates,
    packing,
    quality_passages,
    quality_rules,
    repeated_passages,
    secrets,
    token_files,
    toxicity,
    whitening,
)
from vantage.llm.stages import stage


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), 1, 4096)
    pieces = stage(pieces, "pieces").withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, 4096)


def token_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum in the token files written from the corpus."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"), 2)
    return token_files.token_positions(token_files.read_token_files(spark, path))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality_passages.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Form statistics of every document and whether it is good enough to keep."""
    return quality_rules.judge(_table(spark, root, "documents"), _table(spark, root, "labels"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts and a checksum for the fixed patterns, all spans as text."""
    docs = _table(spark, root, "documents")
    found = secrets.find_secrets(docs, secrets.learn_formats(docs))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(told(F.filter("spans", lambda s: s.kind != "format")), 256).alias("base_sha256"),
        told(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicates.duplicate_groups(_table(spark, root, "documents")).select("doc_id", "class_id")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of what is left."""
    left = repeated_passages.remove_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and checksum of every document's token ids, and a checksum of the text that they spell."""
    path = _tokenizer("byte_bpe_50k.json")
    both = bpe_trie.decode(bpe_trie.encode(_table(spark, root, "documents"), path), path)
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's first four whitened components."""
    return whitening.whiten(_table(spark, root, "embeddings"), 4)
