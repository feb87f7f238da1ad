"""Find secrets in texts: fixed patterns, and any string in a format learnt from them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.credential_formats import Automaton, infer

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_LENGTH = 12
#: Kinds in the order in which they are listed where two begin together; ``format`` ones are learnt.
KINDS = ("assign", "access", "hex", "format")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Each format is inferred from at most this many distinct credentials; every text is searched.
EXAMPLES = 1000
SPANS = "array<struct<kind: string, start: int, end: int>>"


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, credential) of each fixed pattern's matches, leftmost first per kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEXADECIMAL.finditer(text)]
    return sorted(found)


def secret_spans(text: str, formats: list[Automaton]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start and kind; ends are exclusive.

    A candidate string counts when some format finds it as likely as its own
    examples and no fixed pattern touches it.
    """
    found = [(start, kind, end) for start, kind, end, _ in known_secrets(text)]
    fixed = list(found)
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        if any(a < end and start < b for start, _, end in fixed):
            continue
        if any(f.likelihood(m[0]) >= f.least for f in formats):
            found.append((a, 3, b))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def learn_formats(docs: DataFrame) -> list[Automaton]:
    """One automaton for each kind of credential that the fixed patterns find in ``docs(text)``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, s) for text in batch.column(0).to_pylist() if text for _, kind, _, s in known_secrets(text)}
            kinds, texts = zip(*found) if found else ((), ())
            yield pa.record_batch([pa.array(kinds, pa.int32()), pa.array(texts, pa.string())], ["kind", "credential"])

    known = docs.select("text").mapInArrow(collect, "kind int, credential string").distinct()
    sample = None
    for kind in range(3):
        part = known.where(F.col("kind") == kind).orderBy(F.xxhash64("credential"), "credential").limit(EXAMPLES)
        sample = part if sample is None else sample.unionByName(part)
    examples: dict[int, list[str]] = {}
    for kind, credential in sample.collect():
        examples.setdefault(kind, []).append(credential)
    return [infer(sorted(examples[kind])) for kind in sorted(examples)]


def find_secrets(docs: DataFrame, formats: list[Automaton]) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``; offsets count code points.

    Null and empty texts have no spans.  Repeated rows keep theirs; other
    columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = [
                [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text or "", formats)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.record_batch([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, spans {SPANS}")


def redact(docs: DataFrame, formats: list[Automaton], mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all columns and rows stay."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = []
            for text in batch.column(at).to_pylist():
                parts, done = [], 0
                for _, start, end in secret_spans(text or "", formats):
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                texts.append("".join(parts) + text[done:] if done else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)
