"""Small tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "lm")]


@pytest.fixture(scope="session")
def prose():
    """A function that makes ``n`` made-up words from a seed."""
    return lambda seed, n: " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="session")
def documents(spark, prose):
    """Made-up documents with copies, near copies and odd rows, and clashing column names."""
    base = prose(1, 200).split(" ")
    near = base[:100] + ["changed"] + base[101:]
    rows = [(0, " ".join(base), "a"), (1, " ".join(near), "a"), (2, " ".join(base), None), (3, prose(3, 80), "b"), (4, None, "b"),
            (5, "", "c"), (6, "two words", "c"), (7, "  \t\n", "a"), (8, prose(8, 20_000), "b"), (None, prose(9, 50), "a"),
            (3, prose(3, 80), "b"), (10, "TWO\nWords", None), (11, "x" * 300_000, "a")]
    return spark.createDataFrame([(i, t, s, "en") for i, t, s in rows], "doc_id bigint, text string, source string, label string")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
