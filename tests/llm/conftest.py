"""Small tables with odd rows, made up for these tests."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text, score): nulls, blanks, a very long text, runs, copies, near copies, shared passages and a repeated row."""
    passage, long = prose(1, 60), prose(2, 30_000, 5_000)
    texts = [None, "", " \t\n", "one", "Two  Words", "no " * 90, "ab cd " * 50, prose(3, 19), prose(4, 20), prose(4, 20), long]
    texts += [f"{prose(10 + i, 15 * i)} {passage} {prose(50 + i, 7)}" for i in range(6)]
    texts += [prose(5, 300), prose(5, 300) + " more", prose(5, 300).replace("w1 ", "W1  ", 1), passage[:200].upper(), "É é Σ ß 'S it's 3.14 ...,"]
    return [(3 * i, t, i / 7) for i, t in enumerate(texts)] + [(9, "one", 3 / 7)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with a column named like one that operators add."""
    return spark.createDataFrame(rows, "doc_id long, text string, score double")
