"""Classifier laws: scores in [0, 1], repeatable under repartitioning, and planted signal found."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from harborcast.operators import metrics, models


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up training and test rows: the label depends on the first two features.
    rng = np.random.default_rng(0)
    n, d = 2600, 12
    x = rng.normal(size=(n, d))
    logit = -3.0 + 1.8 * x[:, 0] - 1.2 * x[:, 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(f"p{i}", 2000 + i % 7, int(y[i]), float(1.0 + y[i]), [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "join_key string, year int, label int, weight double, features array<double>")
    return df.where(F.col("year") <= 2004), df.where(F.col("year") > 2004)


@pytest.mark.parametrize("name", ["fit_logistic", "fit_random_forest", "fit_extra_trees", "fit_boosted_trees", "fit_mlp"])
def test_fit_laws(planted, name):
    train, test = planted
    assert train.count() >= 1800
    fit = getattr(models, name)
    scored = models.score(fit(train), test)
    rows = scored.select("join_key", "year", "score").collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    auc = metrics.roc_auc_gini(scored.withColumn("model", F.lit(name))).first()["auc"]
    assert auc >= 0.6
    again = models.score(fit(train.repartition(5)), test).select("join_key", "year", "score").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
