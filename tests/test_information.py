"""The distributed mutual-information estimate equals a direct NumPy computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from harborcast.operators.information import mutual_information


def _psi(v: float) -> float:
    z = v + 6.0
    s = math.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6) + 1 / (240 * z**8)
    return s - sum(1.0 / (v + j) for j in range(6))


def _direct(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    keep = np.array([(y == c).sum() > 1 for c in y])
    x, y = x[keep], y[keep]
    n = len(x)
    ks, ms, ns = [], [], []
    for i in range(n):
        same = np.sort(np.abs(x[y == y[i]] - x[i]))[1:]
        cnt = int((y == y[i]).sum())
        k_i = min(k, cnt - 1)
        d = same[k_i - 1]
        ms.append(int((np.abs(x - x[i]) < d).sum()))
        ks.append(k_i)
        ns.append(cnt)
    return max(0.0, _psi(n) + np.mean([_psi(v) for v in ks]) - np.mean([_psi(v) for v in ns]) - np.mean([_psi(v) for v in ms]))


def test_mutual_information_matches_direct(spark):
    rng = np.random.default_rng(1)
    n = 240
    y = (rng.random(n) < 0.3).astype(int)
    y[0] = 2  # a class with one member is left out
    informative = y * 1.5 + rng.normal(size=n)
    noise = rng.normal(size=n)
    rows = [("informative", i, float(informative[i]), int(y[i])) for i in range(n)]
    rows += [("noise", i, float(noise[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "feature string, row_id long, x double, y int")
    got = {r["feature"]: r["mi"] for r in mutual_information(df).collect()}
    assert got["informative"] == pytest.approx(_direct(informative, y), abs=1e-9)
    assert got["noise"] == pytest.approx(_direct(noise, y), abs=1e-9)
    assert got["informative"] > got["noise"]
