"""Quality rules: fixed limits on a text's form, then boosted trees over its statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.boosted_trees import Trees, fit_trees
from vantage.llm.labelled import sample_ids
from vantage.llm.stages import join_small
from vantage.llm.text_stats import CHARACTERS, FEATURES, SYMBOLS, TextStats
from vantage.llm.textblocks import text_blocks

#: The trees are fitted on at most this many labelled documents; every document is judged.
FITTED_DOCUMENTS = 20_000
KEPT_FROM = 0.3
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: More of these never makes a text better.
ONLY_WORSE = ("symbols", "exclamations", "repeated_windows", "same_as_before")


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Trees | None:
    """Trees fitted on the sampled training documents, or None without labels of both classes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                stats = TextStats(block)
                x = stats.features(stats.first[:-1], stats.first[1:])
                y = batch.column(1).slice(block.first, block.last - block.first)
                yield pa.record_batch([y, *(pa.array(c) for c in x.T)], ["label", *FEATURES])

    known = join_small(docs.select("doc_id", "text"), sample_ids(labels, label, FITTED_DOCUMENTS), "doc_id")
    schema = "label int, " + ", ".join(f"{f} double" for f in FEATURES)
    table = known.select("text", F.col(label).cast("int")).mapInArrow(describe, schema).toPandas()
    if table["label"].nunique() < 2:
        return None
    direction = np.array([-1 if f in ONLY_WORSE else 0 for f in FEATURES])
    return fit_trees(table[list(FEATURES)].to_numpy(), table["label"].to_numpy(), direction)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, limits and the trees' verdict for every row of ``docs(doc_id, text)``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words in five-word windows that the text has twice
    or more.  ``base_failed`` marks texts with fewer than 10 words or more than
    20 % such words, which are never kept.  A null text has no words.  Repeated
    rows are judged each.  Without labels of both classes the limits decide
    alone.  Columns besides ``doc_id`` and ``text`` are ignored.
    """
    trees = fit_rules(docs, labels)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                stats = TextStats(block)
                again = np.concatenate([[0], np.cumsum(stats.repeated_windows())])
                counts = (
                    np.diff(stats.first),
                    stats.per_row(CHARACTERS, words_only=True),
                    stats.per_row(SYMBOLS),
                    stats.duplicate_lines(),
                    np.diff(again[stats.first]),
                )
                x = stats.features(stats.first[:-1], stats.first[1:])
                score = np.ones(len(x)) if trees is None else trees.score(x)
                ids = batch.column(0).slice(block.first, block.last - block.first)
                columns = [ids, *(pa.array(c.astype(np.int64)) for c in counts), pa.array(score)]
                yield pa.record_batch(columns, ["doc_id", *names, "score"])

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", score double"
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    rows = rows.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= KEPT_FROM))
