"""Encodings and decodings equal those of the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from made_texts import odd_texts
from tokenizers import Tokenizer

from vantage.llm import bpe_trie as B

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def equal(library, encoder, texts):
    for text, ids in zip(texts, encoder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:200]
        assert B.decode_ids(ids, PATH) == library.decode(want, skip_special_tokens=False)


def random_texts(n):
    """Made-up texts with many repeats, marks, white space of all kinds, and characters of every plane."""
    rng = random.Random(11)
    alphabets = ["ab", "a ", "-=*", "the nation's ", "0123456789.", "'sSdlL ", " \n\t\r\x1c  ", "äßéñŁж ", "日本語のひらがな 한국어 ՘x1"]
    wild = lambda: chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)]))
    for _ in range(n):
        letters = rng.choice(alphabets)
        yield "".join(rng.choice(letters) if rng.random() < 0.97 else wild() for _ in range(rng.randrange(120)))


def test_encodings_equal_the_library(library):
    special = ["<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext |>"]
    equal(library, B.trie_encoder(PATH), [*random_texts(3000), *special, *(t or "" for t in odd_texts())])


def test_a_full_store_of_words_loses_nothing(library, monkeypatch):
    monkeypatch.setattr(B, "KEPT_WORDS", 50)
    encoder = B.TrieEncoder(PATH)
    texts = list(random_texts(200))
    for i in range(0, len(texts), 20):
        equal(library, encoder, texts[i : i + 20])


def test_cut_texts_encode_alike(library, monkeypatch):
    monkeypatch.setattr(B, "PIECE", 10)
    encoder = B.trie_encoder(PATH)
    for text in [*random_texts(300), "word " * 30]:
        assert "".join(B.pieces(text)) == text
        got = b"".join(encoder.encode([p])[0] for p in B.pieces(text))
        assert np.frombuffer(got, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_row_makes_the_round_trip(odd, library):
    rows = B.decode(B.encode(odd, PATH), PATH).collect()
    texts = odd_texts()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r.text == (texts[r.doc_id] or "")
        assert len(r.ids) == 4 * len(library.encode(r.text, add_special_tokens=False).ids)
    assert B.encode(odd.where("false"), PATH).count() == 0
