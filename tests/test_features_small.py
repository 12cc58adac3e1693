"""Feature preparation, scores and panel summaries on small tables with hand-worked answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from harborcast.operators import features as fx
from harborcast.operators import graph, metrics, models, panel


def test_roles_exclude_keys_labels_and_constant_text(spark):
    row = ("a", 2020, 1.0, 1, "X", "same", 1)
    columns = "join_key string, year int, activity__n double, events__disrupted_flag int, meta__country string, meta__note string, target_is_disrupted_in_year int"
    roles = dict(fx.feature_roles(spark.createDataFrame([row, ("b", *row[1:])], columns)))
    assert roles.pop("activity__n") == "numeric" and roles.pop("meta__country") == "categorical" and set(roles.values()) == {"excluded"}


def test_encoder_imputes_scales_and_ignores_unseen_levels(spark):
    train = spark.createDataFrame([(1.0, "X"), (3.0, None), (None, "X"), (2.0, "Y")], "n double, c string")
    encoder = fx.fit_encoder(train, ["n"], ["c"])
    assert encoder.feature_names == ["n", "c_Unknown", "c_X", "c_Y"]
    unseen = spark.createDataFrame([(None, "Z"), (3.0, "X")], train.schema)
    rows = [r.features for r in unseen.select(encoder.encode()).collect()]
    assert rows == [[0.0, 0.0, 0.0, 0.0], [pytest.approx(math.sqrt(2)), 0.0, 1.0, 0.0]]
    again = fx.Encoder.from_stats(encoder.stats_table(spark))
    assert (again.feature_names, again.means, again.stds) == (encoder.feature_names, encoder.means, encoder.stds)


def test_leaks_are_named_and_proxies_correlate(spark):
    assert fx.leak_flags(["events__disrupted_flag", "events__n_events_dis", "events__n_events", "target_x", "meta__lat"]) == [False, False, True, False, True]
    design = spark.createDataFrame([(0, [0.0, 5.0, 1.0]), (1, [2.0, 5.0, 0.0]), (1, [2.0, 5.0, 1.0]), (0, [0.0, 5.0, 0.0])], "label int, features array<double>")
    found = {r.position: r.correlation for r in fx.label_correlations(design, [0, 1, 2]).collect()}
    assert found == {0: pytest.approx(1.0), 1: None, 2: pytest.approx(0.0)}


def test_class_weights_are_clipped(spark):
    labels = spark.createDataFrame([(0,)] * 9 + [(1,)], "label int")
    assert {r.label: (r.n, r.weight) for r in fx.class_weights(labels).collect()} == {0: (9, 1.0), 1: (1, 2.0)}


def test_approximate_medians_skip_nulls(spark):
    given = spark.createDataFrame([(float(i), None) for i in range(1, 10)] + [(None, None)], "a double, b double")
    assert {r.feature: r["median"] for r in fx.approx_medians(given, ["a", "b"]).collect()} == {"a": 5.0, "b": None}


def test_scores_come_from_probabilities_margins_or_labels(spark):
    from pyspark.ml.functions import array_to_vector

    vector = lambda c: array_to_vector(F.col(c))
    given = spark.createDataFrame([([0.2, 0.8], 1.0), ([0.9, 0.1], 0.0), ([0.5, 0.45], 0.0)], "v array<double>, prediction double")
    scores = lambda df: [r.score for r in models.score_column(df).orderBy(F.col("v")[1].desc()).collect()]
    assert scores(given.withColumn("probability", vector("v"))) == [0.8, 0.45, 0.1]
    assert scores(given.withColumn("rawPrediction", vector("v"))) == [1.0, pytest.approx(0.5), 0.0]
    assert scores(given.limit(1).withColumn("rawPrediction", vector("v"))) == [0.5]
    assert scores(given) == [1.0, 0.0, 0.0]


def test_fit_metrics_per_split(spark):
    rows = [("m", "train", 1, 0.9), ("m", "train", 0, 0.1), ("m", "test", 1, 0.5), ("m", "test", 0, 0.5)]
    got = {r.split: r for r in metrics.fit_metrics(spark.createDataFrame(rows, "model string, split string, label int, score double")).collect()}
    assert (got["train"].accuracy, got["train"].auc, got["train"].log_loss) == (1.0, 1.0, pytest.approx(-math.log(0.9)))
    assert (got["test"].accuracy, got["test"].auc, got["test"].auc_gap) == (0.5, 0.5, 0.5)


def test_enrichment_and_leaderboard(spark):
    rows = [("good", str(i), 2021, int(i >= 90), i / 100) for i in range(100)] + [("bad", str(i), 2021, int(i >= 90), 0.5) for i in range(100)]
    scores = spark.createDataFrame(rows, "model string, join_key string, year int, label int, score double")
    got = {(r.model, r.bucket): (r.n_rows, r.rate_pct) for r in metrics.quantile_enrichment(scores).collect()}
    assert got["good", "top_10"] == (10, 100.0) and got["good", "overall"] == (100, 10.0) and got["bad", "top_1"] == (100, 10.0)
    board = sorted(metrics.model_leaderboard(scores).collect(), key=lambda r: r["rank"])
    assert [(r.model, r.roc_auc) for r in board] == [("good", 1.0), ("bad", 0.5)]


def test_coverage_counts_ports_and_years(spark):
    rows = spark.createDataFrame([("a", 2019), ("a", 2021), ("b", 2020)], "join_key string, year int")
    got = {r.source: tuple(r)[1:] for r in panel.panel_coverage({"x": rows, "none": rows.limit(0)}).collect()}
    assert got == {"x": (2, 2019, 2021, 3), "none": (0, None, None, 0)}


def test_graph_measures_reach_ports_by_country(spark):
    measures = [f"net_{m}" for m in panel.GRAPH_MEASURES]
    net = spark.createDataFrame([("Aland", *[1.0] * 5), ("ALAND ", *[3.0] * 5), ("Big Beland", *[7.0] * 5)], ["country_name", *measures])
    master = spark.createDataFrame([("p", "aland"), ("q", "Beland"), ("r", "Zed"), ("s", None)], "join_key string, country string")
    got = {r.join_key: r.network__degree for r in panel.attach_graph_features(master, net).collect()}
    assert got == {"p": 2.0, "q": 7.0, "r": 0.0, "s": 0.0}


@pytest.fixture(scope="module")
def two_groups(spark):
    """Two triangles with heavy links, joined by one light link."""
    links = [("a", "b", 1.0), ("b", "c", 1.0), ("a", "c", 1.0), ("d", "e", 1.0), ("e", "f", 1.0), ("d", "f", 1.0), ("c", "d", 0.1)]
    return spark.createDataFrame(links, "src string, dst string, weight double")


def test_communities_are_the_dense_groups(two_groups):
    found = {r.node: r.community for r in graph.louvain_communities(graph.undirected_edges(two_groups)).collect()}
    assert found == dict.fromkeys("abc", "a") | dict.fromkeys("def", "d")


def test_closeness_from_all_sources_ranks_like_the_exact_one(two_groups):
    order = lambda df: [r.node for r in df.orderBy(F.round("closeness", 9).desc(), "node").collect()]
    assert order(graph.sampled_closeness(two_groups, fraction=1.0)) == order(graph.closeness(two_groups))
