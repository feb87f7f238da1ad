"""Learnt scores on held-out rows, exact statistics, and the main text of pages."""

from __future__ import annotations

import collections
import random
import re
import zlib

import numpy as np
from made_texts import odd_texts, prose
from vantage.llm import html_text, quality_passages, quality_rules, toxicity
from vantage.llm.boosted_trees import fit_trees


def labelled(spark, corpus, spoil, column: str):
    """600 texts, every third one spoilt, then the odd ones; two thirds carry a label."""
    texts = [spoil(prose(i, 60)) if i % 3 == 0 else prose(i, 60) for i in range(600)] + odd_texts()
    labels = [(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(600) if i % 7] + [(602, None, None)]
    return corpus(texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scored, truth) -> float:
    rows = [r for r in scored.collect() if r.doc_id < 600]
    held = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert {r.doc_id for r in rows if r.held_out} == {r.doc_id for r in held}
    assert all(0 <= r.score <= 1 for r in rows)
    return float(np.mean([r.predicted == truth(r.doc_id) for r in held]))


def test_toxicity_of_held_out_texts(spark, corpus):
    # "zzfool" and "qqscum" stand for insults.
    docs, labels = labelled(spark, corpus, lambda t: t[:150] + " zzfool qqscum " + t[150:], "toxic")
    scored = toxicity.score_toxicity(docs, labels)
    assert scored.count() == docs.count()
    assert accuracy(scored, lambda i: int(i % 3 == 0)) > 0.95


def test_toxicity_does_not_depend_on_unrelated_text(spark, corpus, monkeypatch):
    # "zzfool" and "qqscum" stand for insults; the unrelated text has millions of other sequences.
    texts = [prose(i, 60) + " zzfool qqscum" * (i % 3 == 0) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    other = "".join(map(chr, np.random.default_rng(3).integers(0x400, 0x500, 2_000_000)))

    def evidence(texts):
        return {r.doc_id: (r.passage, r.whole) for r in toxicity.score_toxicity(corpus(texts), labels).collect()}

    alone, beside = evidence(texts), evidence([*texts, other])
    assert beside.pop(60) == (0, 0)
    assert all(np.allclose(alone[i], beside[i]) for i in range(60))
    monkeypatch.setattr(toxicity, "HELD_RATIOS", 0)
    monkeypatch.setattr(toxicity, "PART_BYTES", 2000)
    assert evidence(texts) == alone


def test_quality_of_held_out_texts(spark, corpus):
    docs, labels = labelled(spark, corpus, lambda t: t[:100] + t[100:].upper().replace(" ", "!! "), "quality")
    scored = quality_passages.score_quality(docs, labels)
    assert scored.count() == docs.count()
    assert accuracy(scored, lambda i: int(i % 3 != 0)) > 0.95
    assert quality_passages.score_quality(docs, labels.where("quality = 1")).where("score < 1").count() == 0


def test_rules_count_exactly_and_keep_good_texts(spark, corpus):
    docs, labels = labelled(spark, corpus, lambda t: t.replace(" ", " | "), "quality")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    kept = []
    for r in quality_rules.judge(docs, labels).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)), len(again))
        assert tuple(r)[1:6] == expected, r.doc_id
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (r.base_failed and r.kept)
        if r.doc_id < 600:
            kept.append(r.kept == (r.doc_id % 3 != 0))
    assert np.mean(kept) > 0.97


def test_trees_respect_directions():
    draw = np.random.default_rng(2)
    x = draw.random((3000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.2 * draw.random(3000) > 0.6).astype(int)
    trees = fit_trees(x, y, np.array([1, 0]))
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(trees.score(line)) >= -1e-12).all()
    assert np.mean((trees.score(x) > 0.5) == y) > 0.85


PAGE = """<html><head><title>T</title><style>p{}</style><script>if (1 < 2) "</p>"</script></head><body>
<div class="cookie-notice">We use cookies.</div><header><a href="/">Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
<div><div class="text"><h1>A  title</h1><p>First &amp; <b>bo</b>ld text that is long enough to matter, with a <a href=x>link</a>.<p>Second
paragraph, also with a good many words in it.<br>New line.</div><div id="sidebar">More</div></div>
<form>Mail <input></form><section class="comments"><p>Great article, thank you very much for writing it!</p></section><footer>&copy;</footer>"""


def test_main_text_leaves_out_the_rest(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>menu</nav>"), (5, "u", "plain"), (1, "u", PAGE)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = sorted(html_text.extract_text(docs).collect(), key=lambda r: r.page_id)
    text = (
        "A title First & bold text that is long enough to matter, with a link. "
        "Second paragraph, also with a good many words in it. New line."
    )
    assert [r.text for r in rows] == [text, text, "", "", "", "plain"]
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows]


def test_unclosed_boilerplate_ends_where_browsers_end_it():
    page = '<article><p>Start</p><p class="ad">Buy<p>Text</p><ul><li>One<li class="ad">Buy<li>Two</ul><p>End</p></article>'
    assert html_text.main_text(page) == "Start Text One Two End"
    assert html_text.main_text("<head><title>T</title><body><p>Text") == "Text"


LONG = "A sentence with a good many words in it, as the text of an article has them."


def test_boilerplate_words_on_wrappers_do_not_hide_the_text():
    side = '<div class="sidebar">Side</div>'
    for inner in (f"<main><p>{LONG}</p></main>", f"<article><p>{LONG}</p></article>", f"<div><p>{LONG}</p></div>"):
        assert html_text.main_text(f'<div class="content-sidebar-wrap">{inner}{side}</div>') == LONG
        assert html_text.main_text(f'<main><div class="has-sidebar">{inner}{side}</div></main>') == LONG
    assert html_text.main_text(f'<main><p>Short.</p><div id="comments"><p>{LONG}</p></div></main>') == "Short."


def test_text_around_the_densest_element_is_kept():
    assert html_text.main_text(f"<div>Intro.<br><div><p>{LONG}</p><p>{LONG}</p></div></div>") == f"Intro. {LONG} {LONG}"
    links = "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>"
    page = f"{links}<h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div><p>The <a href=c>end</a>.</p>"
    assert html_text.main_text(page) == f"Title {LONG} {LONG} The end."


def test_pages_without_article_give_the_article_alone():
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    whole = f"Title {LONG} {LONG}"
    assert html_text.main_text(f"<form action=x><input><label>Find</label><div>{text}</div></form>") == whole
    assert html_text.main_text(f"<form action=x><div>{text}</div></form><form>Your mail <input></form>") == whole
    assert html_text.main_text("<form>Your mail <input></form>") == ""
    menu = "<div><a href=a>Start</a> <a href=b>News</a> <a href=c>About us</a></div>"
    for links in ("", menu):
        page = f"<div>The Daily Site</div>{links}<div>{text}</div><div>&copy; 2020 The Daily Site, all rights reserved</div>"
        assert html_text.main_text(page) == whole
    assert html_text.main_text(f'<div>{text}</div><div class="replies"><p>{LONG}</p></div>') == whole


def test_headline_in_the_header_of_an_article():
    page = f"<header><h1>Site</h1></header><article><header><div><h1>The <b>title</b></h1></div><p>By me</p></header><p>{LONG}</p></article>"
    assert html_text.main_text(page) == f"The title {LONG}"


def test_random_markup_never_fails():
    draw = random.Random(4)
    parts = ["<p>", "</p>", "<div>", "</div>", "<b>", "</a>", "<a>", "<table><tr><td>", "</body>", "<br/>", "<nav>", "x ", "&#0;", "<!--", "-->", "<", "</"]
    for _ in range(2000):
        html_text.main_text("".join(draw.choices(parts, k=20)))
