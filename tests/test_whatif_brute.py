"""The what-if chain against a direct NumPy computation from the collected snapshot."""

from __future__ import annotations

import math

import numpy as np
import pytest

from harborcast.plans import whatif_jobs
from harborcast.plans.whatif_jobs import WhatIf


def _sigmoid(z):
    return 1.0 / (1.0 + math.exp(-z))


@pytest.fixture(scope="module")
def direct(spark, sf001):
    w = WhatIf.of(spark, sf001)
    names = w.names
    ev = [i for i, n in enumerate(names) if "events__n_events" in n]
    x_pos = names.index("events__n_events")
    snap = {r["join_key"]: np.array(r["features"]) for r in w.snapshot().collect()}
    res = {r["scenario_id"]: (r["source_key"], r["shock"]) for r in w.resolved().collect()}
    keys = sorted(snap)
    k = min(50, len(keys) - 1)

    def p(f):
        return _sigmoid(-2.5 + 1.2 * f[x_pos])

    def neighbours(src):
        d = {j: float(np.sqrt(((snap[j] - snap[src]) ** 2).sum())) for j in keys if j != src}
        order = sorted(d, key=lambda j: (d[j], j))[:k]
        dist = np.array([d[j] for j in order])
        sd = dist.std()
        sigma = sd if sd > 0 else (dist.mean() if dist.mean() > 0 else 1.0)
        return {j: math.exp(-(d[j] - dist.min()) / (sigma + 1e-12)) for j in order}, d

    def intensity(sid, shock):
        src, _ = res[sid]
        wts, _ = neighbours(src)
        total = 0.0
        for j, wt in wts.items():
            f = snap[j].copy()
            f[ev] += shock * 0.6 * wt
            inc = p(f) - p(snap[j])
            if inc >= 1e-4:
                total += inc
        return total

    return w, snap, res, neighbours, intensity, p, ev


def test_neighbours_and_weights(spark, sf001, direct):
    w, snap, res, neighbours, *_ = direct
    got = {}
    for r in whatif_jobs.decay_weights(spark, sf001).collect():
        got.setdefault(r["scenario_id"], {})[r["join_key"]] = (r["distance"], r["weight"])
    for sid, (src, _) in res.items():
        wts, d = neighbours(src)
        assert set(got[sid]) == set(wts)
        for j, wt in wts.items():
            assert got[sid][j][0] == pytest.approx(d[j], rel=1e-9)
            assert got[sid][j][1] == pytest.approx(wt, rel=1e-9, abs=1e-12)


def test_impacts_and_intensity(spark, sf001, direct):
    w, snap, res, neighbours, intensity, p, ev = direct
    frag = {r["scenario_id"]: r["intensity"] for r in whatif_jobs.fragility_metrics(spark, sf001).collect()}
    for sid, (_, shock) in res.items():
        expect = intensity(sid, shock)
        assert frag.get(sid, 0.0) == pytest.approx(expect, rel=1e-9, abs=1e-12)


def test_sweep_levels(spark, sf001, direct):
    w, snap, res, neighbours, intensity, *_ = direct
    sweep = {(r["scenario_id"], r["level"]): r for r in whatif_jobs.mitigation_sweep(spark, sf001).collect()}
    for sid, (_, shock) in res.items():
        base = intensity(sid, shock)

        for level in (0, 4, 9):
            f = 0.01 + level * 0.29 / 9
            row = sweep[(sid, level)]
            assert row["ip_reduced"] == pytest.approx(intensity(sid, shock * (1 - f)), rel=1e-9, abs=1e-12)
            assert row["benefit"] == pytest.approx(base - row["ip_reduced"], rel=1e-9, abs=1e-12)
