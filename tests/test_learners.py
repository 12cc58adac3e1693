"""Tree, network and regression learners against direct computations on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from harborcast.operators import descent, rowblocks, trees
from harborcast.operators.rowblocks import RowBlocks


def training_rows(spark, n=900, width=20, seed=0, weight=lambda y: 1.0 + 2 * y):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, width)), 2)
    x[:, -3:] = rng.random((n, 3)) < 0.1  # flags, as encoded categories are
    y = (rng.random(n) < 1 / (1 + np.exp(1.5 - 1.8 * x[:, 0] + x[:, 1] - 2 * x[:, -1]))).astype(int)
    rows = [(f"p{i}", 2010 + i % 6, int(y[i]), float(weight(y[i])), x[i].tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "join_key string, year int, label int, weight double, features array<double>"), x, y


def test_blocks_hold_the_same_rows_however_they_arrive(spark, monkeypatch):
    monkeypatch.setattr(rowblocks, "BLOCK_BYTES", 1200)
    monkeypatch.setattr(rowblocks, "COMBINED_AT_ONCE", 5)
    df, x, y = training_rows(spark)
    found = []
    for given in (df, df.repartition(7), df.orderBy("label").coalesce(1)):
        with RowBlocks(given) as blocks:
            assert blocks.count == 120 and blocks.rows == 900
            found.append(blocks.combine(lambda r: np.concatenate([r.label @ r.x, [r.weight.sum()]])))
            assert len(blocks.sample(300)) == pytest.approx(300, rel=0.3)
    assert np.allclose(found[0], [*(y @ x), (1 + 2 * y).sum()])
    assert (found[0] == found[1]).all() and (found[0] == found[2]).all()


def test_a_boosted_leaf_minimises_the_penalised_loss():
    for g, h in ((130.0, 40.0), (-75.0, 10.0), (30.0, 80.0), (-49.9, 1.0)):
        value = np.linspace(-3, 3, 600_001)
        best = value[np.argmin(g * value + 0.5 * (h + 50) * value**2 + 50 * np.abs(value))]
        assert trees.leaf_value(np.array(g), np.array(h), 50.0, 50.0) == pytest.approx(best, abs=2e-5)


def test_boosting_follows_a_direct_computation(spark):
    df, x, y = training_rows(spark, n=1500)
    w = 1.0 + 2 * y
    model = trees.fit_boosted(df, seed=3, rounds=12, rows_share=1.0)
    quantiles = np.quantile(x, np.arange(1, trees.BINS) / trees.BINS, axis=0, method="lower")
    margin = np.full(len(x), np.log((w * y).sum() / (w * (1 - y)).sum()))
    soft = lambda g: np.sign(g) * max(abs(g) - 50, 0)
    split_rounds = 0
    for turn in range(12):
        tried = set(trees._node_features(3, turn, 0, 20, 2).tolist())
        p = 1 / (1 + np.exp(-margin))
        g, h = w * (p - y), w * p * (1 - p)
        feature, threshold = model.feature[turn], model.threshold[turn]
        assert set(feature[np.isfinite(threshold)].tolist()) <= tried
        worth = lambda rows: soft(g[rows].sum()) ** 2 / (h[rows].sum() + 50)
        gains = {(f, t): worth(x[:, f] <= t) + worth(x[:, f] > t) for f in tried for t in quantiles[:, f] if min(h[x[:, f] <= t].sum(), h[x[:, f] > t].sum()) >= 1}
        if np.isfinite(threshold[0]):
            split_rounds += 1
            assert gains[feature[0], threshold[0]] == pytest.approx(max(gains.values()))
        leaf = trees.leaves(x, feature, threshold, 2)
        for i in np.unique(leaf):
            assert model.value[turn, i] == pytest.approx(-0.05 * soft(g[leaf == i].sum()) / (h[leaf == i].sum() + 50))
        margin += model.value[turn, leaf]
    assert split_rounds >= 3
    assert np.allclose(model.margins(x), margin)


def test_random_thresholds_lie_in_the_node_and_differ_by_seed(spark):
    df, x, y = training_rows(spark)
    one, other = (trees.fit_random_thresholds(df, seed=s, trees=15) for s in (1, 2))
    assert not np.isin(one.threshold[np.isfinite(one.threshold)], other.threshold).any()
    assert not np.isin(one.threshold[np.isfinite(one.threshold)], x).all()
    w = 1.0 + 2 * y
    for feature, threshold, value in zip(one.feature, one.threshold, one.value):
        assert x[:, feature[0]].min() <= threshold[0] < x[:, feature[0]].max()
        leaf = trees.leaves(x, feature, threshold, 3)
        for i in np.unique(leaf):
            assert 15 * value[i] == pytest.approx((w * y)[leaf == i].sum() / w[leaf == i].sum())
    again = trees.fit_random_thresholds(df.repartition(6), seed=1, trees=15)
    assert (again.threshold == one.threshold).all() and (again.value == one.value).all()


def test_network_gradient_matches_finite_differences():
    rng, sizes = np.random.default_rng(4), np.array([6, 5, 3, 1])
    x, y, w = rng.normal(size=(40, 6)), rng.integers(0, 2, 40).astype(float), rng.random(40) + 0.5
    flat = rng.normal(size=6 * 5 + 5 + 5 * 3 + 3 + 3 + 1)
    sums = lambda v: descent.network_sums(v, sizes, x, y, w)
    for i in range(len(flat)):
        step = np.zeros_like(flat)
        step[i] = 1e-5
        assert sums(flat)[i] == pytest.approx((sums(flat + step)[-1] - sums(flat - step)[-1]) / 2e-5, abs=1e-5)


def test_network_penalty_and_row_weights(spark):
    df, x, y = training_rows(spark, n=400)
    heavy, light = (descent.fit_network(df, seed=1, penalty=p, passes=60) for p in (500.0, 1.0))
    size = lambda m: sum((a**2).sum() for a, _ in descent._layers(m.flat, m.sizes))
    assert size(heavy) < 0.5 * size(light)
    even, uneven = (training_rows(spark, n=400, weight=w)[0] for w in (lambda y: 1.0, lambda y: 1.0 + 2 * y))
    even, uneven = (descent.fit_network(rows, seed=1, penalty=30.0, passes=60).scores(x).mean() for rows in (even, uneven))
    assert uneven > even + 0.1  # disrupted rows weigh three times as much


def test_several_regressions_in_one_series_of_passes(spark):
    df, x, y = training_rows(spark)
    year = 2010 + np.arange(len(x)) % 6
    used = np.ones((3, 20), bool)
    used[2, :5] = False
    last, weights = np.array([2012, 2015, 2015]), np.array([[1.0, 1.0], [0.7, 2.0], [1.0, 1.0]])
    with RowBlocks(df.withColumn("weight", F.lit(1.0))) as blocks:
        found = descent.fit_logistics(blocks, last, weights, used, c=0.05)
    for i, b in enumerate(found):
        rows = year <= last[i]
        p = 1 / (1 + np.exp(-(x[rows] @ b[:-1] + b[-1])))
        off = weights[i][y[rows]] * (p - y[rows])
        assert (b[:-1][~used[i]] == 0).all()
        assert np.abs(off.sum()) < 1e-2 and np.abs((off @ x[rows] + b[:-1] / 0.05)[used[i]]).max() < 1e-2


def test_several_networks_in_one_series_of_passes(spark, monkeypatch):
    df, x, _ = training_rows(spark)
    years, weights, passes = np.array([2012, 2015]), np.array([[1.0, 2.0], [1.5, 1.0]]), []
    combine = RowBlocks.combine
    monkeypatch.setattr(RowBlocks, "combine", lambda *args: passes.append(1) or combine(*args))
    with RowBlocks(df.withColumn("weight", F.lit(1.0))) as blocks:
        found = descent.fit_networks(blocks, years, weights, seed=1, passes=40)
    assert len(passes) <= 41
    for network, year, (no, yes) in zip(found, years, weights):
        own = df.where(F.col("year") <= int(year)).withColumn("weight", F.when(F.col("label") == 1, float(yes)).otherwise(float(no)))
        assert network.scores(x) == pytest.approx(descent.fit_network(own, seed=1, passes=40).scores(x), abs=1e-6)


def test_models_score_alike_after_reloading(spark, tmp_path):
    df, x, _ = training_rows(spark, n=200)
    for i, model in enumerate((trees.fit_random_thresholds(df, 1, trees=5), trees.fit_boosted(df, 1, rounds=3), descent.fit_network(df, 1, passes=5))):
        model.save(spark, str(tmp_path / str(i)))
        assert (type(model).load(spark, str(tmp_path / str(i))).scores(x) == model.scores(x)).all()
        got = {r.join_key: r.score for r in model.score(df).collect()}
        assert all(got[f"p{i}"] == pytest.approx(s) for i, s in enumerate(model.scores(x)))
