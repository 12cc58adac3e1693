"""Augmentation laws: hashed dropout is reproducible; jitter noise has the stated mean and spread."""

from __future__ import annotations

import numpy as np
import pytest

from harborcast.operators import features as fx


def test_gaussian_jitter_law(spark):
    rng = np.random.default_rng(4)
    n, d = 2000, 5
    x = rng.normal(size=(n, d)) * np.array([1.0, 10.0, 0.1, 5.0, 0.0])
    rows = [(f"k{i}", 2000 + i % 20, [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "join_key string, year int, features array<double>")
    out = {(r["join_key"], r["year"]): r["features"] for r in fx.gaussian_jitter(df, d).collect()}
    noise = np.array([np.array(out[(f"k{i}", 2000 + i % 20)]) - x[i] for i in range(n)])
    s = np.where(x.std(axis=0) > 0, 0.05 * x.std(axis=0), 1e-4)
    for f in range(d):
        assert abs(noise[:, f].mean()) <= 4 * s[f] / np.sqrt(n)
        assert noise[:, f].std() == pytest.approx(s[f], rel=0.10)
    again = {(r["join_key"], r["year"]): r["features"] for r in fx.gaussian_jitter(df.repartition(7), d).collect()}
    assert again == out


def test_identity_dropout_is_hashed_and_targets_identity_columns(spark):
    names = ["activity__x", "meta__lat", "country__lsci_index", "plsci__plsci_index", "meta__iso3_ABC"]
    rows = [(f"k{i}", 2020, [1.0] * len(names)) for i in range(400)]
    df = spark.createDataFrame(rows, "join_key string, year int, features array<double>")
    out = fx.identity_dropout(df, names).collect()
    share = np.mean([r["dropped"] for r in out])
    assert 0.4 < share < 0.6
    for r in out:
        expect = [1.0, 0.0, 0.0, 1.0, 0.0] if r["dropped"] else [1.0] * 5
        assert r["features"] == expect


def test_dropout_compiles_to_plain_expressions(spark):
    rows = spark.createDataFrame([("a", 2019, [1.0, 2.0])], "join_key string, year int, features array<double>")
    plan = fx.identity_dropout(rows, ["meta__lat", "events__n_events"])._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan
