"""Graph measures on the sf0.01 connectivity graph against direct NumPy computations."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from harborcast.plans import graph_jobs
from harborcast.plans.workspace import Workspace


@pytest.fixture(scope="module")
def graph_data(spark, sf001):
    edges = [(r["src"], r["dst"], r["weight"]) for r in Workspace.of(spark, sf001).directed_edges().collect()]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    und = {}
    for a, b, w in edges:
        und.setdefault((min(a, b), max(a, b)), []).append(w)
    und = {k: float(np.mean(v)) for k, v in und.items()}
    return edges, nodes, und


def test_degree(spark, sf001, graph_data):
    edges, nodes, _ = graph_data
    expect = {n: 0.0 for n in nodes}
    for a, b, w in edges:
        expect[a] += w
        expect[b] += w
    got = {r["node"]: r["degree"] for r in graph_jobs.weighted_degree(spark, sf001).collect()}
    assert got.keys() == expect.keys()
    for n in nodes:
        assert got[n] == pytest.approx(expect[n])


def test_components_closeness_eccentricity(spark, sf001, graph_data):
    _, nodes, und = graph_data
    idx = {n: i for i, n in enumerate(nodes)}
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in und:
        if a != b:
            parent[find(idx[a])] = find(idx[b])
    comps = {}
    for n in nodes:
        comps.setdefault(find(idx[n]), []).append(n)
    largest = min(comps.values(), key=lambda c: (-len(c), min(c)))
    got_comp = {r["node"]: r for r in graph_jobs.largest_component(spark, sf001).collect()}
    for n in nodes:
        assert got_comp[n]["in_largest"] == (n in largest)
    m = len(largest)
    li = {n: i for i, n in enumerate(largest)}
    d = np.full((m, m), np.inf)
    np.fill_diagonal(d, 0.0)
    for (a, b), w in und.items():
        if a != b and a in li and b in li:
            c = 1.0 / (w + 1e-6)
            d[li[a], li[b]] = d[li[b], li[a]] = min(d[li[a], li[b]], c)
    for k in range(m):
        d = np.minimum(d, d[:, [k]] + d[[k], :])
    close = {n: ((m - 1) / d[li[n]].sum() if m > 1 else 0.0) for n in largest}
    ecc = {n: d[li[n]].max() for n in largest}
    top = max(ecc.values())
    got_c = {r["node"]: r["closeness"] for r in graph_jobs.closeness(spark, sf001).collect()}
    got_e = {r["node"]: r["score"] for r in graph_jobs.inverse_eccentricity(spark, sf001).collect()}
    for n in nodes:
        assert got_c[n] == pytest.approx(close.get(n, 0.0), rel=1e-9)
        assert got_e[n] == pytest.approx(top / ecc[n] if n in ecc and ecc[n] > 0 else 0.0, rel=1e-9)


def test_weighted_clustering(spark, sf001, graph_data):
    _, nodes, und = graph_data
    wmax = max(und.values())
    adj = {n: {} for n in nodes}
    for (a, b), w in und.items():
        if a != b:
            adj[a][b] = adj[b][a] = w / wmax
    got = {r["node"]: r["coefficient"] for r in graph_jobs.weighted_clustering(spark, sf001).collect()}
    for u in nodes:
        nb = sorted(adj[u])
        k = len(nb)
        if k < 2:
            assert got[u] == 0.0
            continue
        s = sum((adj[u][v] * adj[u][w] * adj[v][w]) ** (1 / 3) for v, w in itertools.combinations(nb, 2) if w in adj[v])
        assert got[u] == pytest.approx(2 * s / (k * (k - 1)), rel=1e-9, abs=1e-12)
