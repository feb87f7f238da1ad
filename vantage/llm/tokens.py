"""Token ids of whole texts with the tokenizers library, encoding each distinct word once.

Both byte-level and word-level vocabularies split a text before white space
first, and no token crosses such a split.  A text's ids are therefore the ids
of its chunks (a space and the word after it, a line end, closing marks) put
together, and a corpus repeats most of its chunks.
"""

from __future__ import annotations

import ctypes
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


def _bytes_among(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


MARKS = b".,;:!?"
BREAKS = _bytes_among(b" \t\n\r" + MARKS)
LETTERS = _bytes_among(bytes(c for c in range(128) if chr(c).isalpha()))
#: Letters below this character never join with their neighbours when a text is normalised.
SIMPLE = 0x530
#: Chunks kept per process.  When the cache is full the newer half goes, as common words come early.
CACHED_WORDS = 500_000
BATCH_WORDS = 20_000
#: Bytes of text encoded together: many, as each distinct chunk is looked up once, but few enough for a small worker.
BLOCK = 16 << 20


def release_memory() -> None:
    """Give freed memory back to the system.

    Arrow and the C library keep it for later, but a worker process outlives
    its task and then shares its executor with jobs that need the memory.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU library has it
        trim(0)


def blocks(batch: pa.RecordBatch, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """``batch(doc_id, text)`` in runs of rows whose texts begin within the same ``size`` bytes.

    What a run took is given back before the next one.
    """
    lengths = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    number = (np.cumsum(lengths) - lengths) // size
    ends = [*(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
    for start, end in zip([0, *ends], ends):
        if end > start:
            yield batch.slice(start, end - start)
            release_memory()


def chunk_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the chunks of texts begin that lie end to end in the UTF-8 bytes ``text``, each from one of ``starts`` on.

    A chunk begins at white space after another character, at closing marks
    after a letter, and behind a single line end.
    """
    at = np.flatnonzero(BREAKS[text])
    before, second, third = text[at - 1], text[at - 2], text[at - 3]
    # White space beyond ASCII begins with these bytes.  It belongs to the white space after it.
    wide = (third >= 0xE1) & (third <= 0xE3) & ((second == 0x80) | (second == 0x81) | (second == 0x9A))
    blank = (before <= 0x20) | (before >= 0x80) & ((second == 0xC2) | wide)
    at = at[np.where(text[at] > 0x20, LETTERS[before], ~blank)]
    behind = at[text[at] == 0x0A] + 1
    behind = behind[behind < len(text)]
    behind = behind[(text[behind] > 0x20) & (text[behind] < 0x80)]
    begins = np.zeros(len(text), bool)
    begins[at] = begins[behind] = begins[starts[starts < len(text)]] = True
    return np.flatnonzero(begins)


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens around them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._ids: dict[str, bytes] = {}
        letters = {c: self._spelt(chr(c)) for c in range(SIMPLE) if chr(c).isalpha()}
        letters = {c: parts[0] for c, parts in letters.items() if len(parts) == 1}
        #: How the vocabulary spells the characters of a plain word.
        self._spelling = letters | {ord(" "): "".join(self._spelt(" "))}
        self._plain = re.compile(f" ?[{''.join(map(chr, letters))}]+")

    def _spelt(self, text: str) -> list[str]:
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of new chunks, kept for later texts; when the cache is full, its newer half goes.

        A plain word is never split further, so the library's model gets it directly.
        """
        known, fresh, tokenize = self._ids, {}, self._tokenizer.model.tokenize
        plain = [c for c in chunks if self._plain.fullmatch(c)]
        for chunk, word in zip(plain, "\n".join(plain).translate(self._spelling).split("\n")):
            fresh[chunk] = array("I", [token.id for token in tokenize(word)]).tobytes()
        others = [c for c in chunks if c not in fresh]
        for i in range(0, len(others), BATCH_WORDS):
            part = others[i : i + BATCH_WORDS]
            found = self._tokenizer.encode_batch_fast(part, add_special_tokens=False)
            fresh.update((chunk, array("I", x.ids).tobytes()) for chunk, x in zip(part, found))
        if len(known) + len(fresh) > CACHED_WORDS:
            for rare in list(islice(known, len(known) // 2, None)):
                del known[rare]
        known.update(islice(fresh.items(), max(CACHED_WORDS - len(known), 0)))
        return fresh

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        _, starts, text = pa.array([t or "" for t in texts], pa.large_string()).buffers()
        starts = np.frombuffer(starts, np.int64, len(texts) + 1)
        if not starts[-1]:
            return [b""] * len(texts)
        at = chunk_starts(np.frombuffer(text, np.uint8, starts[-1]), starts)
        ends = pa.py_buffer(np.append(at, starts[-1]))
        chunks = pa.LargeStringArray.from_buffers(len(at), ends, text).dictionary_encode()
        words = chunks.dictionary.to_pylist()
        ids = list(map(self._ids.get, words))
        if missing := [w for w, known in zip(words, ids) if known is None]:
            fresh = self._learn(missing)
            ids = [fresh[w] if known is None else known for w, known in zip(words, ids)]
        _, ends, joined = pa.array(ids, pa.large_binary()).take(chunks.indices).buffers()
        bounds = np.frombuffer(ends, np.int64)[np.searchsorted(at, starts)].tolist()
        joined = memoryview(joined or b"")
        return [joined[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """The process's encoder for a tokenizer file, kept between tasks."""
    return ChunkEncoder(path)
