"""Near-duplicates, repeated passages, benchmark leaks and secrets against brute force."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from made_texts import odd_texts, prose
from vantage.llm import decontamination, near_duplicates, repeated_passages, secrets


def edited(text: str, seed: int, every: int) -> str:
    words = text.split()
    for i in range(seed % every, len(words), every):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_near_duplicates_share_a_class(corpus):
    base = prose(10, 400)
    texts = [base, *(edited(base, i, 60 if i % 2 else 9) for i in range(1, 40)), *(prose(100 + i, 50) for i in range(20)), *odd_texts()]
    shingles = []
    for text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        shingles.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    parent = list(range(len(texts)))

    def top(i: int) -> int:
        return i if parent[i] == i else top(parent[i])

    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if (texts[i] or "") == (texts[j] or "") or a and len(a & b) >= 0.8 * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_groups(corpus(texts)).collect()}
    assert found == {i: top(i) for i in range(len(texts))}


def test_a_repeated_line_does_not_hide_a_near_duplicate(corpus):
    texts = [prose(200 + i, 104) for i in range(20)]
    texts += [" ".join([text, *[prose(300 + i, 15)] * 50]) for i, text in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_groups(corpus(texts)).collect()}
    assert found == {i: i % 20 for i in range(40)}


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (prose(400 + i, 60) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (2, c), (None, d), (None, d), (None, None), (None, "")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text or "") for r in left.collect())
    assert found == sorted([(1, a), (3, b), (2, c), (0, d), (0, "")])


def test_no_documents_have_no_duplicates(odd):
    assert near_duplicates.duplicate_groups(odd.where("doc_id < 0")).count() == 0


def test_repeated_strings_go_wherever_they_start_later(corpus):
    draw = random.Random(8)
    shared = [prose(i, 40) for i in range(6)]
    texts = odd_texts() + [
        " ".join(draw.choice(shared)[draw.randint(0, 60) :] if draw.random() < 0.5 else prose(draw.randint(0, 10**6), 12) for _ in range(8))
        for _ in range(60)
    ]
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(corpus(texts).repartition(4)).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            string = raw[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert tuple(found[i]) == (i, len(raw), sum(gone), spans, kept), i


def test_benchmark_windows_are_found(corpus, spark):
    item = prose(50, 30)
    words = item.split()
    items = [(1, item), (2, "Tiny Item"), (3, None), (4, ""), (5, item), (11, prose(51, 10))]
    texts = odd_texts() + ["x " + " ".join(words[5:15]).upper() + " y", " ".join(words[:9]), "a tiny, ITEM! tiny item", item + " " + item]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(corpus(texts), benchmark).collect()}
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for i, text in enumerate(texts):
        there, hit, names = split(text), set(), set()
        for name, content in items:
            own = split(content)
            n = min(10, len(own))
            for a in range(len(own) - n + 1 if n else 0):
                for at in range(len(there) - n + 1):
                    if there[at : at + n] == own[a : a + n]:
                        hit.update(range(at, at + n))
                        names.add(str(name))
        got = found[i]
        assert (got.n_words, {w for s in got.spans for w in range(s.start, s.end)}, got.items) == (len(there), hit, sorted(names)), text


def test_secrets_are_found_and_redacted(corpus):
    # Credentials made up for this test.
    keys = ["AKIA" + "".join(random.Random(i).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)) for i in range(60)]
    texts = [f"use {k} now" for k in keys] + ['é Password = "abcdefgh1234"', "token: short", "0123456789abcdef0", *odd_texts()]
    docs = corpus(texts)
    formats = secrets.learn_formats(docs)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, formats).collect()}
    assert all(found[i] == [("access", 4, 24)] for i in range(60))
    assert found[60] == [("assign", 2, 26)] and found[61] == [] and found[62] == [("hex", 0, 17)]
    clean = secrets.redact(docs, formats)
    assert clean.columns == docs.columns
    left = {r.doc_id: r.text for r in clean.collect()}
    assert left[0] == "use [secret] now" and left[60] == 'é [secret]"'
    assert [left[63 + i] for i in range(len(odd_texts()))] == odd_texts()
