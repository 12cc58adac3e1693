"""Benchmark overlap against a direct search for item windows."""

from __future__ import annotations

import re

from tests.llm.conftest import prose

from harborcast.llm.overlap import find_overlaps

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(FOLD))


def test_same_hits_as_a_direct_search(spark, docs, rows):
    passage = prose(1, 60)
    items = [(1, passage[:150]), (2, "two; words"), (3, "no"), (4, None), (5, "?!"), (10, passage[60:260]), (7, prose(99, 40)), (8, prose(4, 20)), (8, "é Σ"), (None, "one")]
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).update([str(item)] if item is not None else [])
    expected = []
    for i, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(own) - size + 1):
                if (key := tuple(own[s : s + size])) in windows:
                    found |= windows[key]
                    hit |= set(range(s, s + size))
        expected.append((i, len(own), len(hit), sorted(found), bool(hit)))
    result = find_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in result.collect()]
    assert sorted(got) == sorted(expected)
    assert "Python" not in result._jdf.queryExecution().toString() and "Arrow" not in result._jdf.queryExecution().toString()


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_overlaps(docs.limit(0), none).collect() == []
    assert not any(r.contaminated for r in find_overlaps(docs, none).collect())
