"""Near-duplicate groups against all pairs of fingerprints."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from harborcast.llm.simhash import _groups_of, masks, near_duplicates


def fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    ones = [sum(xxh64_intdigest(s, 42) >> b & 1 for s in shingles) for b in range(64)]
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))


def test_masks_cover_every_pair_within_the_distance():
    rng, kept = random.Random(1), masks(3)
    assert len(kept) == 15
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(mask & difference == 0 for mask in kept)


def test_groups_are_those_of_all_pairs(docs, rows):
    prints = {(i, t): fingerprint(t) for i, t, *_ in rows}
    group = {k: k[0] for k in prints}
    for _ in rows:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    got = sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect())
    assert got == sorted((i, prints[i, t], group[i, t]) for i, t, *_ in rows)


def test_large_bucket_is_connected_like_all_pairs():
    rng = np.random.default_rng(2)
    values = np.unique(rng.integers(0, 4, 300).astype(np.uint64) << np.uint64(40) | np.uint64(1) << rng.integers(0, 30, 300).astype(np.uint64))
    links = [pair for a, b in _groups_of(values, 3) for pair in zip(a.tolist(), b.tolist())]
    label = {v: v for v in values.tolist()}
    for a, b in links * 3:
        label[a] = label[b] = min(label[a], label[b])
    assert len(links) == len(values) - len(set(label.values()))
    far = [(a, b) for a in label for b in label if (a ^ b).bit_count() <= 3 and label[a] != label[b]]
    assert far == []


def test_empty_table(docs):
    assert near_duplicates(docs.limit(0)).collect() == []
