"""Near-duplicate groups by common shingles against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from harborcast.llm import minhash
from harborcast.llm.minhash import _band_keys, _detours, near_duplicate_sets
from tests.llm.conftest import prose


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(text: str, changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def direct(rows):
    sets = [shingles(t) for _, t in rows]
    group = [i for i, _ in rows]
    near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
    for _ in rows:
        for i, j in near:
            group[i] = group[j] = min(group[i], group[j])
    return sorted((i, len(s), g) for (i, _), s, g in zip(rows, sets, group))


@pytest.fixture(scope="module")
def family():
    """Made-up texts: chains of edits, copies of one text that are less like each other, short texts, and strangers with a common part."""
    base, shared = prose(900, 400, 3000), prose(901, 120, 3000)
    texts = [edited(base, 5, i) for i in range(40)] + [base] * 5
    chain = prose(902, 300, 3000)
    for i in range(12):
        chain = edited(chain, 3, i)
        texts.append(chain)
    texts += [f"{shared} {prose(910 + i, 30, 3000)}" for i in range(30)]
    short = prose(903, 11, 3000)
    texts += [short, short + " x", short + " x y", short[:-3], "a b c", "A  b\nC", "a b c d", None, "", " \t"]
    random.Random(1).shuffle(texts)
    return [(7 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [3_000, 2_000_000])
def test_groups_are_those_of_all_pairs(spark, docs, rows, family, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    given = spark.createDataFrame(family, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_sets(given).collect())) == direct(family)
    assert sorted(map(tuple, near_duplicate_sets(docs).collect())) == direct([r[:2] for r in rows])


def test_signatures_agree_as_often_as_sets_do():
    rng, bins, detours = np.random.default_rng(3), 240, _detours(240)
    for size, common in ((1000, 800), (60, 48), (9, 8)):
        seen = []
        for _ in range(60):
            pool = np.unique(rng.integers(0, 2**64, 2 * size - common, dtype=np.uint64))
            mixed = pool[rng.permutation(len(pool))]
            one, other = mixed[:size], mixed[size - common :]
            keys = [_band_keys(np.sort(s), np.array([len(s)]), bins, 1, detours) for s in (one, other)]
            seen.append((keys[0] == keys[1]).mean())
        assert abs(np.mean(seen) - common / (2 * size - common)) < 0.03


def test_empty_and_null(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_sets(spark.createDataFrame([], schema)).collect() == []
    given = spark.createDataFrame([(None, "a b"), (3, "a b"), (None, "c d"), (4, None)], schema)
    got = near_duplicate_sets(given).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 1, 3), (3, 1, 3), (None, 1, None), (4, 0, 4)], key=str)
