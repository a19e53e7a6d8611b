"""Small made-up documents and helpers for the corpus operators."""

from __future__ import annotations

import random

import pytest

# Invented texts with the cases that break naive code: nulls, blanks, ties and repeats.
ODD_TEXTS = [None, "", " ", "\n", "a", "a b", "A b\tc", "word " * 3000, "x\n\nx\nx", "é b c", "𝔘𝔫 12 + é"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture
def rng():
    return random.Random(3)


def table(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)
