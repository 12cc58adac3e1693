"""Operators on small inputs built here, with answers worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from harborcast.operators import events, graph, markov, metrics, mitigation, panel, whatif
from harborcast.operators.clean import clean_daily_activity
from harborcast.operators.entities import containment_pairs, match_names, port_master
from harborcast.operators.neighbors import knn
from harborcast.operators.ordering import exact_medians, exact_quantiles, prefix_totals


def test_daily_activity_derivations(spark):
    cols = ["date", "year", "month", "day", "portid", "portname", "country", "iso3"]
    kinds = ["container", "dry_bulk", "general_cargo", "roro", "tanker", "cargo"]
    row = ["2020-01-01", 2020, 1, 1, "p1", "A", "C", "CCC"] + [0] * 6 + [1, 9.0, 4.0]
    schema = ", ".join(
        [f"{c} string" for c in cols[:1]] + ["year int", "month int", "day int"] + [f"{c} string" for c in cols[4:]]
        + [f"portcalls_{k} int" for k in kinds] + ["portcalls int", "import double", "export double"]
    )
    df = spark.createDataFrame([tuple(row)], schema)
    r = clean_daily_activity(df).first()
    assert (r["total_trade_volume_tonnes"], r["import_export_ratio"], r["avg_cargo_per_call_tonnes"]) == (13.0, 2.0, 7.0)


def test_port_master_priority_and_ties(spark):
    reg = spark.createDataFrame(
        [("p2", " Alpha ", "X", "XXX"), ("p1", "alpha", "Y", "YYY")], "portid string, portname string, country string, iso3 string"
    )
    reg = reg.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("lat", "double"), ("lon", "double"), ("vessel_count_total", "int"), ("vessel_count_container", "int"),
        ("industry_top1", "string"), ("industry_top2", "string"), ("industry_top3", "string")]])
    gaz = spark.createDataFrame([("Z1", "ALPHA", "QQ", 1.0, 2.0), ("Z2", "Beta", "QQ", 3.0, 4.0)],
                                "location_code string, port_name string, country_code string, lat double, lon double")
    m = {r["join_key"]: r for r in port_master(reg, gaz, None).collect()}
    assert set(m) == {"alpha", "beta"}
    assert m["alpha"]["port_id"] == "p1" and m["alpha"]["country"] == "Y"
    assert m["beta"]["port_id"] == "Z2" and m["beta"]["country"] is None and m["beta"]["iso3"] == "QQ"


def test_containment_matching_prefers_exact_then_smallest(spark):
    names = spark.createDataFrame([("nation_1",), ("niger",), ("zzz",)], "c string")
    keys = spark.createDataFrame([("nation_1",), ("nation_10",), ("nigeria",), ("niger",)], "k string")
    got = {r["c"]: r["k"] for r in match_names(names, "c", keys, "k").collect()}
    assert got == {"nation_1": "nation_1", "niger": "niger"}
    pairs = {(r["l"], r["r"]) for r in containment_pairs(keys, "k", names, "c", either=False).collect()}
    assert ("nigeria", "niger") in pairs and ("nation_10", "nation_1") in pairs


def test_expand_event_years(spark):
    import datetime as dt
    df = spark.createDataFrame(
        [(1, 1, "a", dt.date(2019, 12, 30), dt.date(2021, 1, 2)), (2, 1, "a", dt.date(2021, 1, 2), dt.date(2019, 12, 30)),
         (3, 2, "b", None, dt.date(2020, 5, 1)), (4, 3, "c", None, None)],
        "object_id long, event_id long, join_key string, from_date date, to_date date",
    )
    got = sorted((r["object_id"], r["year"]) for r in events.expand_event_years(df).collect())
    assert got == [(1, 2019), (1, 2020), (1, 2021), (3, 2020)]


def test_fill_static_and_dynamic(spark):
    rows = [("a", 2018, None, None, None), ("a", 2019, 3.0, 3.0, None), ("a", 2020, None, None, 1), ("a", 2021, 5.0, 5.0, None)]
    df = spark.createDataFrame(rows, "join_key string, year int, meta__lat double, activity__x double, events__disrupted_flag int")
    got = panel.fill_panel(df).orderBy("year").collect()
    assert [r["meta__lat"] for r in got] == [3.0, 3.0, 3.0, 5.0]
    assert [r["activity__x"] for r in got] == [0.0, 3.0, 3.0, 5.0]
    assert [r[panel.LABEL] for r in got] == [0, 0, 1, 0]


def test_markov_known_panel(spark):
    rows = [("a", 2018, 0), ("a", 2019, 1), ("a", 2020, 1), ("a", 2021, 1), ("b", 2018, 0), ("b", 2019, 0), ("b", 2020, 1), ("b", 2021, 0)]
    st = spark.createDataFrame(rows, "entity string, period int, state int")
    train, test = st.where("period <= 2020"), st.where("period > 2020")
    trans = markov.markov_transitions(train)
    p = {(r["from_state"], r["to_state"]): r["probability"] for r in trans.collect()}
    assert p[(0, 0)] == pytest.approx(2 / 5) and p[(0, 1)] == pytest.approx(3 / 5)
    assert p[(1, 0)] == pytest.approx(1 / 3) and p[(1, 1)] == pytest.approx(2 / 3)
    fc = markov.markov_forecast(trans, test, markov.markov_last_state(train))
    bench = markov.markov_benchmark(trans, fc).first()
    assert bench["accuracy"] == pytest.approx(0.5) and bench["f1"] == pytest.approx(2 / 3)


def test_markov_rolls_forward_without_observed_states(spark):
    rows = [("a", 2020, 0), ("a", 2021, 1), ("a", 2022, 1), ("a", 2023, 0)]
    st = spark.createDataFrame(rows, "entity string, period int, state int")
    # A transition table where g(0) = 1 and g(1) = 0, so predictions alternate.
    trans = spark.createDataFrame([(0, 0, 0, 0.2), (0, 1, 0, 0.8), (1, 0, 0, 0.9), (1, 1, 0, 0.1)],
                                  "from_state int, to_state int, n long, probability double")
    last = markov.markov_last_state(st.where("period <= 2020"))
    fc = markov.markov_forecast(trans, st.where("period > 2020"), last).orderBy("period")
    assert [r["predicted"] for r in fc.collect()] == [1, 0, 1]


def test_closeness_and_eccentricity_on_a_path(spark):
    w = 1.0 - 1e-6  # cost 1/(w + 1e-6) == 1
    d = spark.createDataFrame([("a", "b", w), ("b", "c", w)], "src string, dst string, weight double")
    got = {r["node"]: (r["closeness"], r["score"]) for r in graph.closeness_and_eccentricity(d).collect()}
    assert got["a"][0] == pytest.approx(2 / 3) and got["b"][0] == pytest.approx(1.0) and got["c"][0] == pytest.approx(2 / 3)
    assert got["a"][1] == pytest.approx(1.0) and got["b"][1] == pytest.approx(2.0)


def test_components_and_pagerank(spark):
    d = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "d", 2.0), ("d", "e", 1.0)], "src string, dst string, weight double")
    comps = {r["node"]: (r["component"], r["size"], r["in_largest"]) for r in graph.largest_component(d).collect()}
    assert comps["e"] == ("c", 3, True) and comps["a"] == ("a", 2, False)
    ranks = {r["node"]: r["rank"] for r in graph.pagerank(d).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-6)
    # Power iteration on the same graph in NumPy (dangling mass spread evenly).
    nodes = sorted(ranks)
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((5, 5))
    for s, t, wt in [("a", "b", 1.0), ("b", "a", 1.0), ("c", "d", 2.0), ("d", "e", 1.0)]:
        m[idx[t], idx[s]] += wt
    out = m.sum(axis=0)
    x = np.full(5, 0.2)
    for _ in range(100):
        dangling = x[out == 0].sum()
        nx = 0.85 * (m @ np.where(out > 0, x / np.where(out > 0, out, 1), 0) + dangling / 5) + 0.15 / 5
        if np.abs(nx - x).sum() < 5e-6:
            x = nx
            break
        x = nx
    for n in nodes:
        assert ranks[n] == pytest.approx(x[idx[n]], abs=1e-6)


def test_weighted_clustering_triangle(spark):
    und = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "d", 1.0)], "a string, b string, weight double")
    got = {r["node"]: r["coefficient"] for r in graph.weighted_clustering(und).collect()}
    assert got["a"] == pytest.approx(1.0) and got["c"] == pytest.approx(1 / 3) and got["d"] == 0.0


def _scores(spark, rows):
    return spark.createDataFrame(rows, "model string, join_key string, year int, label int, score double")


def test_auc_with_ties(spark):
    df = _scores(spark, [("m", "a", 1, 0, 0.2), ("m", "b", 1, 1, 0.5), ("m", "c", 1, 0, 0.5), ("m", "d", 1, 1, 0.9)])
    r = metrics.roc_auc_gini(df).first()
    assert r["auc"] == pytest.approx(0.875) and r["gini"] == pytest.approx(0.75)


def test_auc_matches_pair_count_on_random_scores(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(400), 2)
    labels = (rng.random(400) < 0.3).astype(int)
    rows = [("m", f"k{i}", 2020, int(labels[i]), float(scores[i])) for i in range(400)]
    pos, neg = scores[labels == 1], scores[labels == 0]
    expect = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    got = metrics.roc_auc_gini(_scores(spark, rows)).first()["auc"]
    assert got == pytest.approx(expect)
    ap = metrics.precision_recall_curve(_scores(spark, rows)).first()["average_precision"]
    order = np.argsort(-scores, kind="stable")
    ths = sorted(set(scores), reverse=True)
    ap_ref, prev = 0.0, 0.0
    for t in ths:
        tp = ((scores >= t) & (labels == 1)).sum()
        fp = ((scores >= t) & (labels == 0)).sum()
        rec = tp / labels.sum()
        ap_ref += (rec - prev) * tp / (tp + fp)
        prev = rec
    assert ap == pytest.approx(ap_ref)
    del order


def test_prefix_totals_equals_cumsum(spark):
    rng = np.random.default_rng(5)
    # In the second run all values tie, so only the second column tells rows apart.
    for vals in (rng.integers(0, 50, 300).astype(float), np.zeros(300)):
        df = spark.createDataFrame([("g", float(v), i) for i, v in enumerate(vals)], "g string, v double, i int")
        out = prefix_totals(df, ["g"], [F.col("v"), F.col("i")], {"c": F.lit(1)})
        got = {r["i"]: r["c"] for r in out.collect()}
        order = sorted(range(300), key=lambda i: (vals[i], i))
        for rank, i in enumerate(order, start=1):
            assert got[i] == rank


def test_exact_quantiles_are_interpolated(spark):
    values = [3.0, 1.0, 1.0, 8.0, None, 2.5, 100.0, -4.0]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 7.0), ("c", None)], "g string, v double")
    got = {r["g"]: r["quantiles"] for r in exact_quantiles(df, "g", "v", [0.0, 0.5, 0.9]).collect()}
    known = [v for v in values if v is not None]
    assert got == {"a": pytest.approx(np.quantile(known, [0.0, 0.5, 0.9]).tolist()), "b": [7.0] * 3}
    wide = spark.createDataFrame([(1, None), (2, None), (5, None)], "x int, y double")
    assert exact_medians(wide, ["x", "y"]) == {"x": 2.0, "y": None}


def test_calibration_bins_use_double_edges(spark):
    df = _scores(spark, [("m", "a", 1, 1, 0.3), ("m", "b", 1, 0, 1.0)])
    bins = {r["bin"] for r in metrics.reliability_table(df).collect()}
    assert bins == {2, 9}
    ece = metrics.calibration_error(df).first()["ece"]
    assert ece == pytest.approx(0.5 * abs(1 - 0.3) + 0.5 * abs(0 - 1.0))


def test_decay_weights_known_distances(spark):
    nb = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (1, "c", 3.0)], "scenario_id long, join_key string, distance double")
    got = {r["join_key"]: r["weight"] for r in whatif.decay_weights(nb).collect()}
    sigma = np.std([1.0, 2.0, 3.0])
    assert got["a"] == pytest.approx(1.0)
    assert got["b"] == pytest.approx(math.exp(-1.0 / (sigma + 1e-12)))
    assert got["c"] == pytest.approx(math.exp(-2.0 / (sigma + 1e-12)))


def test_pareto_frontier_duplicates_stay(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 1.0, 5.0), (3, 2.0, 5.0), (4, 3.0, 9.0)], "scenario_id long, amount double, benefit double")
    got = {r["scenario_id"]: r["on_frontier"] for r in mitigation.pareto_frontier(df).collect()}
    assert got == {1: True, 2: True, 3: False, 4: True}


def test_elbow_flat_benefit_picks_level_one(spark):
    rows = [(1, i, 0.01 + i * 0.29 / 9, 0.0, 0.0, 0.0, 0.0) for i in range(10)]
    sweep = spark.createDataFrame(rows, "scenario_id long, level int, fraction double, reduced_shock double, ip_reduced double, benefit double, step double")
    r = mitigation.elbow_selection(sweep).first()
    assert r["selected_level"] == 1 and r["selected_fraction"] == pytest.approx(0.0422222, abs=1e-6)


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    q = rng.normal(size=(37, 4)).round(1)
    r = rng.normal(size=(53, 4)).round(1)
    r[5] = r[6]  # a tied pair of reference rows
    qdf = spark.createDataFrame([(f"q{i}", [float(v) for v in q[i]]) for i in range(len(q))], "qid string, features array<double>")
    rdf = spark.createDataFrame([(f"r{i:02d}", [float(v) for v in r[i]]) for i in range(len(r))], "rid string, features array<double>")
    k = 7
    got = knn(qdf, rdf, k, ["qid"], ["rid"], query_block_rows=10, ref_block_rows=12).collect()
    by_q = {}
    for row in got:
        by_q.setdefault(row["qid"], []).append((row["rank"], row["nb_rid"]))
    for i in range(len(q)):
        d = np.sqrt(((q[i][None, :] - r) ** 2).sum(axis=1))
        expect = [f"r{j:02d}" for j in sorted(range(len(r)), key=lambda j: (d[j], f"r{j:02d}"))[:k]]
        assert [rid for _, rid in sorted(by_q[f"q{i}"])] == expect
