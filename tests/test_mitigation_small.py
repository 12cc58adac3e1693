"""What-if ranking and mitigation operators on small tables with hand-worked answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from harborcast.operators import mitigation as mg
from harborcast.operators import whatif as wi

RESOLVED = "scenario_id long, source string, source_key string, shock double"


@pytest.fixture(scope="module")
def resolved(spark):
    return spark.createDataFrame([(1, "A", "a", 2.0), (2, "B", "b", 1.0)], RESOLVED)


@pytest.fixture(scope="module")
def snapshot(spark):
    rows = [("a", "X", [0.0, 1.0]), ("b", "X", [0.0, 2.0]), ("c", "Y", [1.0, 4.0])]
    return spark.createDataFrame(rows, "join_key string, country string, features array<double>")


def test_snapshot_summarises_recent_years(spark):
    rows = [("a", 2021, 1.0, 5.0, "X"), ("a", 2022, 3.0, 7.0, "Y"), ("a", 2023, 5.0, 9.0, "Y")]
    recent = spark.createDataFrame(rows, "join_key string, year int, activity__n double, meta__lat double, meta__country string")
    encode = F.array("activity__n", "meta__lat").alias("features")
    assert [tuple(r) for r in wi.entity_snapshot(recent, encode).collect()] == [("a", "Y", [3.0, 5.0])]


def test_shocks_set_the_source_and_add_to_neighbours(spark, resolved, snapshot):
    weights = spark.createDataFrame([(1, "b", 0.5), (1, "c", 1.0)], "scenario_id long, join_key string, weight double")
    got = {(r.scenario_id, r.join_key, r.role): r.features for r in wi.apply_shocks(resolved, weights, snapshot, [0]).collect()}
    assert got == {(1, "a", "source"): [2.0, 1.0], (2, "b", "source"): [1.0, 2.0], (1, "b", "neighbour"): [0.6, 2.0], (1, "c", "neighbour"): [2.2, 4.0]}


def test_tiers_follow_the_second_risk(spark, snapshot):
    impacts = spark.createDataFrame([(1, "A", k, "X", 0.1, 0.1 + i, i) for k, i in (("a", 0.02), ("b", 0.019), ("c", 0.5))], "scenario_id long, source string, join_key string, country string, base_risk double, shocked_risk double, risk_increase double")
    tiers = lambda second: {r.join_key: (r.second_risk, r.tier, r.is_high_confidence, r.is_actionable) for r in wi.confidence_tiers(impacts, snapshot, second).collect()}
    by_column = tiers(lambda f: f[1] * 0.04)
    assert by_column == {"a": (0.04, "Low_Confidence", False, True), "b": (0.08, "Moderate_Confidence", False, False), "c": (0.16, "High_Confidence", True, True)}
    assert tiers(snapshot.select("join_key", (F.col("features")[1] * 0.04).alias("second_risk"))) == by_column
    assert tiers(None)["a"] == (0.0, "N/A", False, False)


def test_capture_curve_finds_half_of_the_risk(spark):
    report = spark.createDataFrame([(1, 5.0), (2, 3.0), (3, 2.0)], "rank int, risk_increase double")
    got = {r["rank"]: (round(r.cum_share, 9), r.half_rank) for r in wi.risk_capture_curve(report).collect()}
    assert got == {1: (0.5, 1), 2: (0.8, 1), 3: (1.0, 1)}


def test_fragility_ranks_and_quadrants(spark):
    rows = [(1, 4.0, 4, 1.0), (2, 4.0, 1, 4.0), (3, 1.0, 2, 0.5)]
    frag = spark.createDataFrame(rows, "scenario_id long, intensity double, reach long, fragility_index double")
    assert {r.scenario_id: (r.rank_fragility, r.rank_intensity) for r in wi.fragility_ranking(frag).collect()} == {1: (2, 1), 2: (1, 2), 3: (3, 3)}
    assert {r.scenario_id: r.quadrant for r in wi.fragility_quadrants(frag).collect()} == {1: "contagion", 2: "bottleneck", 3: "low_intensity"}


def test_sensitivity_at_one_cell_equals_the_chain(spark, resolved, snapshot):
    scorer = wi.logistic(-1.0, {0: 1.0})
    nearest = wi.scenario_neighbors(resolved, snapshot, 2)
    got = wi.scenario_sensitivity(resolved, nearest, snapshot, [0], scorer, [0.0, wi.SPREAD], [1, 2]).collect()
    assert len(got) == 8 and all(r.intensity == r.reach == 0 for r in got if r.spread == 0.0)
    for k in (1, 2):
        weights = wi.decay_weights(wi.scenario_neighbors(resolved, snapshot, k))
        impacts = wi.scenario_impacts(snapshot, wi.apply_shocks(resolved, weights, snapshot, [0]), resolved, scorer)
        chain = {r.scenario_id: (pytest.approx(r.intensity), r.reach) for r in wi.fragility_metrics(impacts, resolved).collect()}
        assert {r.scenario_id: (r.intensity, r.reach) for r in got if r.spread == wi.SPREAD and r.neighbours == k} == chain


def test_budget_is_shared_in_proportion_to_cost(spark):
    chosen = spark.createDataFrame([(1, 0.15), (2, 0.0), (3, 0.3)], "scenario_id long, selected_fraction double")
    free = {r.scenario_id: (r.amount, r.fraction) for r in mg.allocate_budget(chosen).collect()}
    assert free[1] == (pytest.approx(math.log(2)), pytest.approx(0.15)) and free[2] == (0.0, 0.0) and free[3][0] > 10
    assert sum(r.amount for r in mg.allocate_budget(chosen, 5.0).collect()) == pytest.approx(5.0)


def test_useless_reductions_escalate_to_the_first_useful_one(spark):
    grid = spark.createDataFrame([(s, t, f, 1.0, 0.1) for s in (1, 2) for t, f in ((-1, 0.0), (0, 0.02), (1, 0.02), (2, 0.1), (3, 0.2))], "scenario_id long, tag int, f double, shock double, amount double")
    level = {1: {-1: 5.0, 0: 5.0, 1: 5.0, 2: 4.0, 3: 3.0}, 2: {-1: 5.0, 0: 4.5, 1: 4.5, 2: 4.0, 3: 3.0}}
    ip = spark.createDataFrame([(s, t, v) for s in level for t, v in level[s].items()], "scenario_id long, tag int, ip double")
    got = {r.scenario_id: (r.fraction, r.benefit, r.escalated) for r in mg.escalate_zero_benefit(grid, ip).collect()}
    assert got == {1: (0.1, 1.0, True), 2: (0.02, 0.5, False)}


def test_investments_rank_by_benefit(spark, resolved):
    decisions = spark.createDataFrame([(1, 2.0, 0.1), (2, 0.0, 0.0)], "scenario_id long, amount double, fraction double")
    before_after = spark.createDataFrame([(1, 5.0, 4.0), (2, 5.0, 2.0)], "scenario_id long, ip_before double, ip_after double")
    got = {r["rank"]: (r.scenario_id, r.benefit, r.roi) for r in mg.investment_ranking(decisions, before_after, resolved).collect()}
    assert got == {1: (2, 3.0, None), 2: (1, 1.0, 0.5)}


def test_prescore_keeps_the_best_candidates(spark):
    rows = [(f"k{i}", float(i), 8.0 - i) for i in range(8)]
    got = mg.candidate_prescore(spark.createDataFrame(rows, "join_key string, pr double, ev double")).collect()
    assert [r.join_key for r in sorted(got, key=lambda r: r["rank"])] == ["k7", "k6", "k5", "k4", "k3", "k2"]
    assert max(r.prescore for r in got) == pytest.approx(0.6)


def test_next_investment_brings_the_largest_gain(spark):
    risks = spark.createDataFrame([(0, 10.0, 0.0), (1, 8.0, 0.5), (2, 6.0, 2.0), (3, 9.5, 0.0)], "portfolio_id long, mean_risk double, std_risk double")
    portfolios = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "c")], "portfolio_id long, marginal_key string")
    row = mg.best_next_investment(risks, portfolios).first()
    assert (row.portfolio_id, row.join_key, row.gain, row.sigma, row.confidence) == (2, "b", 4.0, 2.0, 2.0)
