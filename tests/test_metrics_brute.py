"""Metric operators against direct NumPy computations on a random score table with ties."""

from __future__ import annotations

import math

import numpy as np
import pytest

from harborcast.operators import metrics


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(7)
    rows = []
    data = {}
    for model, n in (("m1", 300), ("m2", 57)):
        s = np.round(rng.random(n), 2)
        y = (rng.random(n) < s * 0.5).astype(int)
        data[model] = (s, y)
        rows += [(model, f"k{i:04d}", 2022, int(y[i]), float(s[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "model string, join_key string, year int, label int, score double")
    return df, data


def _f(p, r, beta):
    return (1 + beta**2) * p * r / (beta**2 * p + r + 1e-12)


def test_confusion_brier_calibration(table):
    df, data = table
    conf = {r["model"]: r for r in metrics.confusion_report(df).collect()}
    brier = {r["model"]: r["brier"] for r in metrics.brier_score(df).collect()}
    ece = {r["model"]: r["ece"] for r in metrics.calibration_error(df).collect()}
    for m, (s, y) in data.items():
        pred = s >= 0.5
        tp, fp = int((pred & (y == 1)).sum()), int((pred & (y == 0)).sum())
        assert (conf[m]["tp"], conf[m]["fp"]) == (tp, fp)
        assert brier[m] == pytest.approx(np.mean((s - y) ** 2))
        edges = [i * 0.1 for i in range(11)]
        bins = np.array([max(i for i in range(10) if v >= edges[i]) for v in s])
        e = sum((bins == b).sum() / len(s) * abs(y[bins == b].mean() - s[bins == b].mean()) for b in set(bins))
        assert ece[m] == pytest.approx(e)


def test_best_threshold_and_lift(table):
    df, data = table
    best = {r["model"]: r for r in metrics.best_fbeta_threshold(df).collect()}
    lift = {r["model"]: r for r in metrics.top_decile_lift(df).collect()}
    for m, (s, y) in data.items():
        cands = []
        for t in sorted(set(s)):
            tp = ((s >= t) & (y == 1)).sum()
            fp = ((s >= t) & (y == 0)).sum()
            p = tp / (tp + fp)
            r = tp / y.sum()
            cands.append((-_f(p, r, 0.5), t))
        f, t = min(cands)
        assert best[m]["threshold"] == pytest.approx(t) and best[m]["f_beta"] == pytest.approx(-f)
        thr = np.quantile(s, 0.9)
        top = s >= thr
        assert lift[m]["threshold"] == pytest.approx(thr)
        assert lift[m]["n_top"] == top.sum()
        assert lift[m]["lift"] == pytest.approx(y[top].mean() / (y.mean() + 1e-12))


def test_decile_gains_ranks_with_key_ties(table):
    df, data = table
    got = {(r["model"], r["decile"]): r for r in metrics.decile_gains(df).collect()}
    for m, (s, y) in data.items():
        n = len(s)
        keys = [f"k{i:04d}" for i in range(n)]
        order = sorted(range(n), key=lambda i: (-s[i], keys[i]))
        dec = np.empty(n, dtype=int)
        for r, i in enumerate(order, start=1):
            dec[i] = max(0, math.ceil(10 * (r - 1) / (n - 1)) - 1)
        cum = 0
        for d in sorted(set(dec)):
            pos = int(y[dec == d].sum())
            cum += pos
            row = got[(m, d)]
            assert (row["positives"], row["rows"]) == (pos, int((dec == d).sum()))
            assert row["capture_rate"] == pytest.approx(cum / y.sum())
