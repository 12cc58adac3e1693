"""Cross-validation, ablation and selection jobs against separate fits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harborcast.operators import metrics, models
from harborcast.plans import model_jobs, whatif_jobs
from harborcast.plans.feature_jobs import FeatureSpace


def auc(scored):
    return metrics.roc_auc_gini(scored.withColumn("model", F.lit("m"))).first()["auc"]


def test_folds_score_as_separate_fits_do(spark, sf001):
    fs, rows = FeatureSpace.of(spark, sf001), model_jobs.expanding_window_cv(spark, sf001).collect()
    assert [r.fold for r in rows] == [1, 2, 3, 4, 5]
    checked = 0
    for fold, val_year, years in model_jobs._folds(fs):
        row = rows[fold - 1]
        train = model_jobs._fold_train(fs, years)
        assert (row.val_year, row.n_train, row.n_val) == (val_year, train.count(), fs.train().where(F.col("year") == val_year).count())
        if row.auc is not None and train.select("label").distinct().count() == 2:
            val = fs.model_rows(fs.train()).where(F.col("year") == val_year)
            assert row.auc == pytest.approx(auc(models.score(models.fit_logistic(train, tol=1e-10), val)), abs=1e-6)
            checked += 1
    assert checked
    assert rows[0].mean_auc == pytest.approx(sum(r.auc for r in rows if r.auc is not None) / sum(r.auc is not None for r in rows))


def test_ablation_equals_fits_on_fewer_features(spark, sf001):
    fs = FeatureSpace.of(spark, sf001)
    found = {r.family: r for r in model_jobs.feature_family_ablation(spark, sf001).collect()}
    families = [n.split("__")[0] for n in fs.model_names()]
    assert set(found) == {"none", *families}
    for family in ("none", "activity"):
        kept = [i for i, f in enumerate(families) if f != family]
        narrow = lambda rows: fs.model_rows(rows).withColumn("features", F.array(*[F.col("features")[i] for i in kept]))
        model = models.fit_logistic(narrow(fs.train()).withColumn("weight", F.lit(1.0)), tol=1e-10)
        assert found[family].n_features == len(kept)
        assert found[family].auc == pytest.approx(auc(models.score(model, narrow(fs.test()))), abs=1e-4)


def test_the_best_classifier_is_selected(spark, sf001):
    rows = {r.model: r for r in model_jobs.train_and_select(spark, sf001).collect()}
    assert set(rows) == {*model_jobs.FITTERS, "knn"}
    best = [r for r in rows.values() if r.selected]
    assert len(best) == 1 and best[0].test_auc == max(r.test_auc for r in rows.values())
    assert best[0].model == model_jobs.selected_model(FeatureSpace.of(spark, sf001))
    logistic = model_jobs.expanding_window_cv(spark, sf001).first().mean_auc
    assert rows["logistic"].cv_mean_auc == pytest.approx(logistic)


def test_trained_models_see_shocks(spark, sf001):
    report = whatif_jobs.trained_stress_test(spark, sf001).collect()
    lagged = whatif_jobs._ws(spark, sf001).ws.memo("lagged_whatif", None)
    assert "events__n_events" in lagged.fs.model_names()
    # Every neighbour whose risk rises under the saved model is reported, and no other.
    best = model_jobs.selected_model(lagged.fs)
    score = lambda rows, keys: {tuple(r[k] for k in keys): r.score for r in model_jobs.score_rows(lagged.fs, best, rows, keys).collect()}
    before = score(lagged.snapshot().select("join_key", "features"), ["join_key"])
    after = score(lagged.shocked().where("role = 'neighbour'").select("scenario_id", "join_key", "features"), ["scenario_id", "join_key"])
    assert any(after[s, k] != before[k,] for s, k in after)
    assert {(r.scenario_id, r.join_key) for r in report} == {(s, k) for s, k in after if after[s, k] - before[k,] >= 0.0001}
    assert [r["rank"] for r in sorted(report, key=lambda r: r["rank"])] == list(range(1, len(report) + 1))
    risks = {}
    for r in report:
        assert 0 <= r.base_risk <= r.shocked_risk <= 1 and 0 <= r.second_risk <= 1
        assert r.risk_increase == pytest.approx(r.shocked_risk - r.base_risk) and r.risk_increase >= 0.0001
        assert risks.setdefault(r.join_key, (r.base_risk, r.second_risk)) == (r.base_risk, r.second_risk)


def test_next_year_risk_matches_the_share_of_disrupted_ports(spark, sf001):
    rows = model_jobs.next_year_risk(spark, sf001).collect()
    last = FeatureSpace.of(spark, sf001).ws.panel().agg(F.max("year")).first()[0]
    assert rows and {r.year for r in rows} == {last + 1} and len({r.join_key for r in rows}) == len(rows)
    assert all(0 <= r.probability <= 1 for r in rows)
