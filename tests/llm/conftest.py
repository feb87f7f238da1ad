"""Small corpora that the tests build themselves."""

from __future__ import annotations

import os

import pytest
from made_texts import odd_texts

# Spark's Python workers import the library from the repository.
HERE = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([HERE, *filter(None, [os.environ.get("PYTHONPATH")])])

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, label int, row int"


@pytest.fixture(scope="session")
def corpus(spark):
    """Make ``documents`` of texts, with further columns whose names clash with those that the operators use."""

    def make(texts: list[str | None]):
        rows = [(i, text, None, "s", len(text or ""), 1, i) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd(corpus):
    return corpus(odd_texts())
