"""Votes of the nearest rows against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from harborcast.operators import votes


def direct(q, r, value, k, shared):
    out = []
    for i in range(len(q)):
        d = np.sqrt(((q[i] - r) ** 2).sum(axis=1))
        near = sorted((j for j in range(len(r)) if np.isfinite(d[j]) and shared[i, j]), key=lambda j: (d[j], j))[:k]
        out.append(float(np.mean(value[near])) if near else None)
    return out


@pytest.mark.parametrize("bucketed", [False, True])
def test_votes_are_those_of_all_distances(spark, monkeypatch, bucketed):
    """Small blocks and chunks, many ties, a reference that is not finite, and more neighbours than some queries have."""
    for name, rows in (("QUERY_ROWS", 40), ("LEAST_ROWS", 20), ("CHUNK_ROWS", 16), ("PIECE_BYTES", 2048)):
        monkeypatch.setattr(votes, name, rows)
    rng = np.random.default_rng(3)
    q, r = rng.normal(size=(130, 3)).round(), rng.normal(size=(210, 3)).round()
    r[7, 1] = np.nan
    value = rng.integers(0, 2, len(r)).astype(float)
    marks = [np.column_stack([x[:, 0] * 0 + rng.integers(0, 30, len(x)), rng.integers(0, 30, len(x))]).astype(int) for x in (q, r)]
    queries = spark.createDataFrame([(i, x.tolist(), m.tolist()) for i, (x, m) in enumerate(zip(q, marks[0]))], "qid int, features array<double>, marks array<long>")
    refs = spark.createDataFrame([(f"r{i:03d}", x.tolist(), m.tolist(), v) for i, (x, m, v) in enumerate(zip(r, marks[1], value.tolist()))], "rid string, features array<double>, marks array<long>, hit double")
    if not bucketed:
        queries, refs = queries.drop("marks"), refs.drop("marks")
    found = votes.mean_of_nearest(queries, refs, 9, ["qid"], ["rid"], "hit", buckets="marks" if bucketed else None)
    assert found.columns == ["qid", "score"]
    shared = (marks[0][:, None] == marks[1][None]).any(axis=2) if bucketed else np.ones((len(q), len(r)), bool)
    want = direct(q, r, value, 9, shared)
    got = [r["score"] for r in sorted(found.collect(), key=lambda r: r["qid"])]
    assert [g is None for g in got] == [w is None for w in want]
    assert [g for g in got if g is not None] == pytest.approx([w for w in want if w is not None], abs=1e-12)


def test_each_query_leaves_its_task_as_one_row(spark):
    """Without a neighbour list in between, what is written does not grow with k."""
    rows = spark.range(300).selectExpr("id", "array(cast(id as double)) as features", "id % 2 as label")
    found = votes.mean_of_nearest(rows, rows, 100, ["id"], ["id"], "label")
    assert found.count() == 300
    assert votes.mean_of_nearest(rows.limit(0), rows, 5, ["id"], ["id"], "label").count() == 0
    assert votes.mean_of_nearest(rows, rows.limit(0), 5, ["id"], ["id"], "label").where("score is null").count() == 300


def test_only_references_at_the_distance_of_the_last_neighbour_are_compared_exactly():
    """Nearer ones are known to count from the matrix product, which is far cheaper."""
    rng = np.random.default_rng(5)
    q, r = rng.normal(size=(40, 6)), rng.normal(size=(600, 6))
    value = rng.integers(0, 2, len(r)).astype(float)
    nearest = votes._Nearest(q, None, 50)
    for start in range(0, len(r), 100):
        nearest.look(r[start : start + 100], None)
    for start in range(0, len(r), 100):
        nearest.add(r[start : start + 100], None, start, value[start : start + 100])
    assert sum(len(query) for query, *_ in nearest.found) == len(q)
    assert nearest.means().tolist() == pytest.approx(direct(q, r, value, 50, np.ones((len(q), len(r)), bool)))
