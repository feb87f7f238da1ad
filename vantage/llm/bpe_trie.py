"""Byte-pair encoding by a trie of words: what words begin with alike is encoded once.

The last token of every prefix of a word determines the whole encoding of that
prefix: it is the encoding of what comes before that token, then the token.
Walking a trie depth first, each node needs only the states above it.  A token
fits behind another if no merge ever joins bytes across the border between them.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The words of a text with characters below ``WIDE``.  Other texts are split by the tokenizers library, whose
#: letters and digits follow another version of Unicode than those of this pattern.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WIDE = regex.compile("[^\0-ԯ]")
#: A word always begins at a single space between other characters, so long texts are cut there.
CUT = regex.compile(r"(?<=\S) (?=\S)")
PIECE = 1 << 20
BLOCK = 1 << 21
#: Encoded words that a process keeps, and pairs of tokens whose fit it remembers.
KEPT_WORDS = 300_000
KEPT_PAIRS = 400_000
ROWS_AT_ONCE = 1000


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; all other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(vocabulary: dict) -> dict[int, bytes]:
    """What each id of a parsed byte-level tokenizer file spells."""
    characters = byte_characters()
    spelt = {i: bytes(map(characters.__getitem__, token)) for token, i in vocabulary["model"]["vocab"].items()}
    return spelt | {t["id"]: t["content"].encode() for t in vocabulary["added_tokens"]}


class TrieEncoder:
    """Encodes with a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self._splitter = Tokenizer.from_file(path).pre_tokenizer
        vocabulary = stored["model"]["vocab"]
        self.bytes_of = token_bytes(stored)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        pattern = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self._special = regex.compile(f"({pattern})" if pattern else "(?!)()")

        self._rank: dict[tuple[int, int], int] = {}
        # Per token, what stood at its right and left border while it was built, and the merge that ended each.
        self._right, self._left = ({i: [(i, math.inf)] for i in self.bytes_of} for _ in range(2))
        self._ids = {text: i for i, text in self.bytes_of.items() if len(text) == 1}
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        for rank, (a, b) in enumerate(merges):
            self._rank.setdefault((vocabulary[a], vocabulary[b]), rank)
        for rank, (a, b) in enumerate(merges):
            one, two, both = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self.bytes_of[both] not in self._ids and self._joined(one, two) == (one, two):
                self._ids[self.bytes_of[both]] = both
                self._left[both] = [*self._left[one][:-1], (one, rank), (both, math.inf)]
                self._right[both] = [*self._right[two][:-1], (two, rank), (both, math.inf)]
        #: Lengths above 1 of the tokens that may end in given three bytes, longest first.
        self._lengths: dict[bytes, list[int]] = {}
        for text in sorted((t for t in self._ids if len(t) > 2), key=len):
            lengths = self._lengths.setdefault(text[-3:], [2])
            if len(text) != lengths[0]:
                lengths.insert(0, len(text))
        self._fits = lru_cache(KEPT_PAIRS)(lambda one, two: self._joined(one, two) is None)
        self._known: dict[str, bytes] = {}

    def _joined(self, one: int, two: int) -> tuple[int, int] | None:
        """The first pair that a merge joins across the border of two tokens, if any does."""
        right, left = self._right[one], self._left[two]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = right[i], left[j]
            rank = self._rank.get((a, b), math.inf)
            # Of equal merges the leftmost comes first: one that ends ``a`` wins, one that ends ``b`` loses.
            if rank < a_ends and rank <= b_ends and rank < math.inf:
                return a, b
            if a_ends == b_ends == math.inf:
                return None
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _walk(self, words: Iterable[str]) -> None:
        """Encode new words along their trie, depth first.

        Sorted words are a trie: each adds the branch that leaves the path of
        the word before it, and only the states on the current path are held.
        """
        ids, fits, lengths = self._ids, self._fits, self._lengths
        path, last, starts = b"", [-1], [0]  # per depth, the last token of the prefix and where it starts
        for branch, word in sorted((w.encode(), w) for w in words):
            shared, ends = 0, min(len(path), len(branch))
            while shared < ends and path[shared] == branch[shared]:
                shared += 1
            path = branch
            del last[shared + 1 :], starts[shared + 1 :]
            for depth in range(shared + 1, len(path) + 1):
                token, start = ids[path[depth - 1 : depth]], depth - 1
                for length in lengths.get(path[max(depth - 3, 0) : depth], (2,)):
                    if length <= depth:
                        found = ids.get(path[depth - length : depth])
                        if found is not None and (length == depth or fits(last[depth - length], found)):
                            token, start = found, depth - length
                            break
                last.append(token)
                starts.append(start)
            found, depth = [], len(path)
            while depth:
                found.append(last[depth])
                depth = starts[depth]
            self._known[word] = array("I", reversed(found)).tobytes()

    def _words(self, text: str) -> list[str]:
        if WIDE.search(text):
            return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        split, new = [], set()
        for text in texts:
            parts = []
            for i, part in enumerate(self._special.split(text)):
                parts.append(self.special[part].to_bytes(4, "little") if i % 2 else self._words(part))
                if not i % 2:
                    new.update(parts[-1])
            split.append(parts)
        fresh = new.difference(self._known)
        if len(self._known) + len(fresh) > KEPT_WORDS:
            self._known.clear()
            fresh = new
        self._walk(fresh)
        get = self._known.__getitem__
        return [b"".join(p if isinstance(p, bytes) else b"".join(map(get, p)) for p in parts) for parts in split]


@lru_cache(maxsize=2)
def trie_encoder(path: str) -> TrieEncoder:
    """The process's encoder for a tokenizer file, kept between tasks."""
    return TrieEncoder(path)


@lru_cache(maxsize=2)
def _spelling(path: str) -> dict[int, bytes]:
    with open(path, encoding="utf-8") as file:
        return token_bytes(json.load(file))


def decode_ids(ids: bytes, tokenizer: str) -> str:
    """The text of little-endian unsigned 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
    tokens = map(_spelling(tokenizer).__getitem__, np.frombuffer(ids, "<u4").tolist())
    return b"".join(tokens).decode(errors="replace")


def pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of about ``PIECE`` characters whose encodings can be put together."""
    start = 0
    while len(text) - start > PIECE and (cut := CUT.search(text, start + PIECE)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text of ``docs(doc_id, text)``, as the tokenizers library gives them.

    ``ids`` holds little-endian unsigned 32-bit numbers.  The text of a special
    token becomes that token.  A null text counts as empty and has no ids.
    Repeated rows keep a row each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            first, size, parts = 0, 0, []
            for i in range(batch.num_rows):
                text = texts[i].as_py() or ""
                parts.append(list(pieces(text)))
                size += len(text)
                if size >= BLOCK or i == batch.num_rows - 1:
                    yield pa.record_batch([ids[first : i + 1], pa.array(_together(parts), pa.binary())], ["doc_id", "ids"])
                    first, size, parts = i + 1, 0, []

    def _together(parts: list[list[str]]) -> list[bytes]:
        encoder = trie_encoder(tokenizer)
        if sum(map(len, parts)) == len(parts):
            return encoder.encode([p[0] for p in parts])
        return [b"".join(encoder.encode([piece])[0] for piece in text) for text in parts]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``tokens(doc_id, ids)`` with ``text``, what the ids spell, special tokens included; null ids spell nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                text = pa.array([decode_ids(x or b"", tokenizer) for x in part.column(1).to_pylist()], pa.string())
                yield pa.record_batch([*part.columns, text], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
