"""Token ids against the library itself, the files' round trip, and the packing's invariants."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from made_texts import odd_texts, prose
from vantage.llm import packing, token_files, tokens
from vantage.llm.tokens import ChunkEncoder


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_as_whole_texts(name):
    draw, whole, encoder = random.Random(5), Tokenizer.from_file(tokenizer(name)), ChunkEncoder(tokenizer(name))
    parts = ["ab", "é.", "a!,", "x'", "'s", "12", "\n", " ", "  ", "\t", "\x1c", "\xa0", "́", "中", "Σ", "--", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_keep_wide_white_space_and_line_ends_together(name):
    draw, whole, encoder = random.Random(6), Tokenizer.from_file(tokenizer(name)), ChunkEncoder(tokenizer(name))
    parts = ["a", "é", "İ", "»", "अ", " ", " ", "\n", "\r", "\x0b", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u205f", "\u3000", ".", "'s"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 8))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_reach_the_model_without_being_split_again(name):
    whole, encoder = Tokenizer.from_file(tokenizer(name)), ChunkEncoder(tokenizer(name))
    encoder._tokenizer = SimpleNamespace(model=whole.model)  # offers no way to encode whole texts
    texts = [prose(seed, 50).title() for seed in range(20)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_blocks_keep_every_row_once():
    texts = [None, "abc", "", "defgh", "i" * 25, None, "é", "j"]
    batch = pa.record_batch([pa.array(range(8)), pa.array(texts)], ["doc_id", "text"])
    assert [b.column(0).to_pylist() for b in tokens.blocks(batch, 8)] == [[0, 1, 2, 3], [4], [5, 6, 7]]
    assert list(tokens.blocks(batch.slice(0, 0))) == []


def test_a_worker_gives_back_what_encoding_took():
    script = """
import sys
import pyarrow as pa
from vantage.llm import tokens

def held():
    return int(open("/proc/self/statm").read().split()[1]) * 4096 >> 20

encoder, texts = tokens.encoder(sys.argv[1]), [" ".join(f"word{i % 5000}" for i in range(n, n + 2000)) for n in range(1500)]
batch = pa.record_batch([pa.array(range(1500)), pa.array(texts)], ["doc_id", "text"])
encoder.encode(texts[:10])
before = held()
for block in tokens.blocks(batch):
    encoder.encode(block.column(1).to_pylist())
print(held() - before)
"""
    run = [sys.executable, "-c", script, tokenizer("word_bpe_49k.json")]
    assert int(subprocess.run(run, capture_output=True, text=True, check=True).stdout) < 60


def test_a_full_cache_loses_no_words(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 40)
    whole, encoder = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), ChunkEncoder(tokenizer("byte_bpe_50k.json"))
    for seed in range(12):
        texts = [prose(seed % 5, 30) + ", and. " + prose(100 + i, 60) for i in range(4)]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder._ids) <= 40


def test_token_files_hold_every_text_in_order(spark, odd, scratch_dir):
    path, name = f"{scratch_dir}/tokens", tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(odd.repartition(3), path, name, 2)
    stored = token_files.read_token_files(spark, path)
    places = {r.doc_id: r for r in token_files.token_positions(stored).collect()}
    start, whole = 0, Tokenizer.from_file(name)
    for i, text in enumerate(odd_texts()):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(places[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_positions(stored.where("doc_id < 0")).count() == 0


def test_packed_pieces_fill_sequences_without_gaps(odd):
    pieces = packing.token_pieces(odd, tokenizer("word_bpe_49k.json"), 1, 512).cache()
    packed = packing.pack(pieces, 512).toPandas()
    assert len(packed) == pieces.count() and set(packed["doc_id"]) == set(range(len(odd_texts())))
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        ends = (rows["offset"] + rows["length"]).tolist()
        assert rows["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 512
    assert packing.pack(pieces.where("doc_id < 0"), 512).count() == 0


def test_the_program_needs_few_sequences():
    draw = np.random.default_rng(3)
    counts = np.bincount(np.minimum(np.exp(draw.normal(5, 1, 20_000)).astype(int) + 1, 1024), minlength=1025)
    groups = packing.solve(counts)
    placed = np.zeros_like(counts)
    for g in groups:
        assert sum(s * n for s, n in g.items.items()) <= 1024
        for s, n in g.items.items():
            placed[s] += n * g.copies
    assert (placed == counts).all()
    assert sum(g.copies for g in groups) <= 1.001 * (counts @ np.arange(1025)) / 1024 + 1


def sequences(lengths: np.ndarray, capacity: int) -> int:
    return sum(g.copies for g in packing.solve(np.bincount(lengths, minlength=capacity + 1)))


def test_short_pieces_are_kept_for_long_ones():
    draw = np.random.default_rng(4)
    assert sequences(np.repeat([2500, 1365], 3000), 4096) <= 3030
    assert sequences(np.r_[draw.integers(2100, 2700, 5000), draw.integers(1300, 1370, 5000)], 4096) <= 5050


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """By trying every place of every piece."""
    best = len(lengths)

    def place(rest: list[int], spaces: list[int]) -> None:
        nonlocal best
        if len(spaces) >= best:
            return
        if not rest:
            best = len(spaces)
            return
        for i, space in enumerate(spaces):
            if space >= rest[0]:
                place(rest[1:], [*spaces[:i], space - rest[0], *spaces[i + 1 :]])
        place(rest[1:], [*spaces, capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_few_pieces_need_hardly_more_sequences_than_the_best_packing():
    draw, ours, best = np.random.default_rng(5), [], []
    for _ in range(20):
        lengths = draw.integers(3, 16, 8)
        ours.append(sequences(lengths, 30))
        best.append(fewest_sequences(lengths.tolist(), 30))
    assert all(b <= n <= b + 1 for n, b in zip(ours, best)) and sum(ours) <= sum(best) + 2
