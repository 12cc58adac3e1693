"""Repeat removal against a direct search for windows that occurred before."""

from __future__ import annotations

import numpy as np
import pytest

from harborcast.llm import words as W
from harborcast.llm.repeats import interior_symbols, mark_repeats


def direct(rows, window):
    seen, out = set(), []
    for i, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "")):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            if key in seen:
                gone[s : s + window] = [True] * window
            seen.add(key)
        kept = None if text is None else b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out.append((i, len(words), sum(gone), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("window,blocks", [(20, 1), (20, 5), (7, 3)])
def test_same_words_go_as_in_a_direct_search(docs, rows, window, blocks):
    found = mark_repeats(docs, window=window, blocks=blocks)
    assert found.columns == ["doc_id", "text", "score", "n_words", "n_removed", "kept_text"]
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()]
    assert sorted(got, key=str) == direct(rows, window)


def test_equal_passages_get_equal_interior_symbols():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 50, 200)
    ranges = []
    for before in (3, 40):
        text = np.concatenate([rng.integers(0, 50, before), shared, rng.integers(0, 50, 9)])
        low, high = interior_symbols(W.mix(text.astype(np.uint64)), np.array([len(text)]))
        inside = (low >= before) & (high <= before + 200)
        ranges.append(set(zip((low[inside] - before).tolist(), (high[inside] - before).tolist())))
    assert ranges[0] == ranges[1] and len(ranges[0]) > 20


def test_empty_table(docs):
    assert mark_repeats(docs.limit(0)).collect() == []
