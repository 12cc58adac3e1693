"""Planning and validation jobs on the smallest tables: results that must agree with each other."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from harborcast.operators import mitigation, neighbors, whatif
from harborcast.plans import eval_jobs, model_jobs, whatif_jobs


def test_folds_whose_training_years_hold_one_class_score_one_half(spark, sf0001):
    folds = sorted(model_jobs.expanding_window_cv(spark, sf0001).collect(), key=lambda r: r.fold)
    assert [r.fold for r in folds] == [1, 2, 3, 4, 5] and folds[3].auc == 0.5
    known = [r.auc for r in folds if r.auc is not None]
    assert all(r.mean_auc == pytest.approx(sum(known) / len(known)) for r in folds)


def test_features_reach_the_model_by_name(spark, sf0001):
    job = whatif_jobs.WhatIf.of(spark, sf0001)
    place = [job.names.index(n) for n in job.fs.model_names()]
    whole = {r.join_key: r.features for r in whatif_jobs.entity_snapshot(spark, sf0001).collect()}
    aligned = {r.join_key: r.features for r in whatif_jobs.align_features(spark, sf0001).collect()}
    assert aligned == {k: [x[p] for p in place] for k, x in whole.items()}


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_the_plan_starts_with_the_best_single_investment(spark, request, scale):
    base = request.getfixturevalue(scale)
    job = whatif_jobs.WhatIf.of(spark, base)
    plan = sorted(whatif_jobs.greedy_mitigation_plan(spark, base, rounds=2).collect(), key=lambda r: r.step)
    # Computed after the plan: its stored portfolios must not be taken for these.
    alone = {r.portfolio_id: r.mean_risk for r in whatif_jobs.portfolio_risk(spark, base).collect()}
    assert len(alone) == 1 + job.resolved().count()
    gain = alone[0] - min(risk for i, risk in alone.items() if i)
    best = whatif_jobs.best_next_investment(spark, base).first()
    assert best.gain == pytest.approx(gain) if gain >= 0 else best is None
    assert len(plan) > 0 if gain > 0 else plan == []
    remaining = [alone[0], *[r.remaining_risk for r in plan]]
    assert all(a - r.marginal_reduction == pytest.approx(b) for a, b, r in zip(remaining, remaining[1:], plan))
    assert not plan or plan[0].marginal_reduction == pytest.approx(gain)


def test_approximate_neighbours_score_like_exact_ones(spark, sf0001):
    exact = {(r.join_key, r.year): r.score for r in eval_jobs.knn_classify(spark, sf0001, k=20).collect()}
    near = {(r.join_key, r.year): r.score for r in eval_jobs.approx_knn_classify(spark, sf0001, k=20).collect()}
    assert near.keys() == exact.keys() and all(0 <= s <= 1 for s in near.values())
    assert sum(abs(near[k] - exact[k]) for k in exact) / len(exact) < 0.05


def test_portfolios_share_one_search_of_the_ports_they_leave_alone(spark, sf0001, monkeypatch):
    job = whatif_jobs.WhatIf.of(spark, sf0001)
    keys, searched, knn = job.source_keys(), [], neighbors.knn
    monkeypatch.setattr(neighbors, "knn", lambda queries, refs, *args, **named: searched.append(refs.count()) or knn(queries, refs, *args, **named))
    portfolios = job.portfolios(keys[:1], keys[1:3], 0.25)
    found = {r.portfolio_id: r.mean_risk for r in job.portfolio_risk(portfolios).collect()}
    assert sum(searched) <= job.snapshot().count() + 3 * len(keys)
    for i, funded in enumerate((keys[:1], keys[:2], [keys[0], keys[2]])):
        factor = F.when(F.col("join_key").isin(funded), 0.75)
        snap = job.snapshot().withColumn("features", mitigation.scale_funded(F.col("features"), job.event_positions, factor))
        weights = whatif.decay_weights(whatif.scenario_neighbors(job.resolved(), snap, whatif_jobs.NEIGHBOURS))
        risks = []
        for trial in whatif_jobs.TRIAL_FACTORS:
            shocks = job.resolved().withColumn("shock", F.col("shock") * trial)
            shocked = whatif.apply_shocks(shocks, weights, snap, job.event_positions)
            risks.append(whatif.scenario_impacts(snap, shocked, shocks, job.scorer()).agg(F.sum("shocked_risk")).first()[0] or 0.0)
        assert found[i] == pytest.approx(sum(risks) / len(risks))
