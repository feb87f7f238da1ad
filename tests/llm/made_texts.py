"""Texts that the tests make up."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéghiklmnoprstuv", k=draw.randint(2, 8))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Texts that break careless code: null, empty, blank, one word, no word, long, repeated, beyond ASCII."""
    long = prose(1, 4000)
    return [None, "", "  \n ", "word", "!!! ???", long, long, prose(2, 60), prose(2, 60), "é中\U0001f600 " * 40, "a b\n" * 80]
