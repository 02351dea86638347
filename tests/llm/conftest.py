"""Small tables for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes a documents table of ``id, text`` pairs, with a column whose name clashes with inner ones."""

    def make(pairs):
        rows = [(i, t, "en", None if i is None else f"s{i % 3}", len(t or ""), "clash") for i, t in pairs]
        return spark.createDataFrame(rows, DOCS + ", row string")

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, non-Latin and very long texts."""
    return [None, "", " \t\n ", "a", "one two", "one two", "éè \U0001f600 中文", "x" * 60_000, "ab " * 20_000]


@pytest.fixture(scope="session")
def prose():
    """Invented sentences from a small vocabulary, the same on every run."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))
