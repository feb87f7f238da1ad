"""Document quality by attention over passages (multiple-instance learning).

Labels exist only for whole documents.  A small network encodes every passage,
gated attention weighs the passages, and the weighted mean is scored, so the
model learns from the document labels which passages decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.labelled import fold, sample_ids
from vantage.llm.stages import join_small
from vantage.llm.text_stats import FEATURES, TextStats
from vantage.llm.textblocks import ragged, text_blocks

PASSAGE_WORDS = 32
#: The network is fitted on at most this many labelled documents; every document is scored.
FITTED_DOCUMENTS = 12_000
PREDICTED_FROM = 0.3
UNITS = 16


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of each passage and the number of passages of each text.

    A text without words has one passage of zeros.
    """
    rows, counts = [], []
    for block in text_blocks(texts):
        stats = TextStats(block)
        first, words = stats.first[:-1], np.diff(stats.first)
        n = np.maximum(1, -(-words // PASSAGE_WORDS))
        at = np.repeat(first, n) + PASSAGE_WORDS * ragged(np.zeros(len(n), np.int64), n)
        rows.append(stats.features(at, np.minimum(at + PASSAGE_WORDS, np.repeat(first + words, n))))
        counts.append(n)
    if not rows:
        return np.zeros((0, len(FEATURES))), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(counts)


class AttentionNetwork:
    """Passage encoder, gated attention and a logistic output over the attended mean."""

    def __init__(self, inputs: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        layer = lambda a, b: draw.normal(0, a**-0.5, (a, b))
        self.shift, self.scale = np.zeros(inputs), np.ones(inputs)
        self.weights = {
            "encode": layer(inputs + 1, UNITS),
            "view": layer(UNITS, UNITS),
            "gate": layer(UNITS, UNITS),
            "attend": layer(UNITS, 1),
            "out": layer(UNITS + 1, 1),
        }

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(counts) - counts
        x = np.column_stack([(x - self.shift) / self.scale, np.ones(len(x))])
        h = np.tanh(x @ w["encode"])
        view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = ((view * gate) @ w["attend"])[:, 0]
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        share /= np.repeat(np.add.reduceat(share, starts), counts)
        z = np.column_stack([np.add.reduceat(h * share[:, None], starts), np.ones(len(counts))])
        p = 1 / (1 + np.exp(-np.clip(z @ w["out"], -30, 30)[:, 0]))
        return {"x": x, "h": h, "view": view, "gate": gate, "share": share, "z": z, "p": p, "starts": starts}

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward(x, counts)["p"] if len(counts) else np.zeros(0)

    def _gradients(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, counts)
        error = ((f["p"] - y) / len(y))[:, None]
        to_mean = np.repeat(error @ w["out"][:-1].T, counts, axis=0)
        pull = (to_mean * f["h"]).sum(1) * f["share"]
        pull -= f["share"] * np.repeat(np.add.reduceat(pull, f["starts"]), counts)
        pull = pull[:, None]
        gated = pull @ w["attend"].T
        view = gated * f["gate"] * (1 - f["view"] ** 2)
        gate = gated * f["view"] * f["gate"] * (1 - f["gate"])
        h = to_mean * f["share"][:, None] + view @ w["view"].T + gate @ w["gate"].T
        return {
            "encode": f["x"].T @ (h * (1 - f["h"] ** 2)),
            "view": f["h"].T @ view,
            "gate": f["h"].T @ gate,
            "attend": (f["view"] * f["gate"]).T @ pull,
            "out": f["z"].T @ error,
        }

    def fit(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 256) -> None:
        """Adam over random batches of documents."""
        self.shift, self.scale = x.mean(0), x.std(0) + 1e-3
        draw, starts, step = np.random.default_rng(11), np.cumsum(counts) - counts, 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = draw.permutation(len(y))
            for at in range(0, len(y), batch):
                docs = order[at : at + batch]
                found = self._gradients(x[ragged(starts[docs], counts[docs])], counts[docs], y[docs])
                step += 1
                for k, g in found.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= 0.01 * (1 - epoch / epochs) * move


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> AttentionNetwork | None:
    """A network fitted on the sampled training documents, or None without labels of both classes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, counts = passages(batch.column(0))
            ends = pa.array(np.cumsum([0, *counts * len(FEATURES)]).astype(np.int32))
            features = pa.ListArray.from_arrays(ends, pa.array(x.astype(np.float32).ravel()))
            yield pa.record_batch([batch.column(1), features], ["label", "features"])

    known = join_small(docs.select("doc_id", "text"), sample_ids(labels, label, FITTED_DOCUMENTS), "doc_id")
    table = known.select("text", F.col(label).cast("int")).mapInArrow(describe, "label int, features array<float>").toArrow()
    y = table["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        return None
    features = table["features"].combine_chunks()
    counts = np.diff(np.asarray(features.offsets)) // len(FEATURES)
    network = AttentionNetwork(len(FEATURES))
    network.fit(np.asarray(features.flatten()).reshape(-1, len(FEATURES)).astype(float), counts, y)
    return network


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    Labels of held-out rows (fold 0) are never read.  A null or empty text is
    scored as one passage without any mark.  Repeated rows keep a score each.
    Without labels of both classes every score is 1: nothing speaks against a
    document.  Columns besides ``doc_id`` and ``text`` are ignored.
    """
    network = fit_quality(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = np.ones(batch.num_rows) if network is None else network.score(*passages(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(p)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    predicted = (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", predicted)
