"""Saved leaderboard models and the tables that last beyond one run."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from harborcast.plans import eval_jobs, model_jobs
from harborcast.plans.feature_jobs import FeatureSpace


def test_the_fixed_scorer_scores_alike_after_reloading(spark, sf0001):
    path = model_jobs.save_best_model(spark, sf0001, "reference")
    again = SQLTransformer.load(path).transform(FeatureSpace.of(spark, sf0001).design()).select("join_key", "year", "score")
    given = eval_jobs.score_probabilities(spark, sf0001).select("join_key", "year", F.col("score").alias("given"))
    rows = again.join(given, ["join_key", "year"]).collect()
    assert rows and all(r["score"] == pytest.approx(r["given"]) for r in rows)
