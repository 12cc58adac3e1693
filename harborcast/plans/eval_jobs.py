"""Scoring and evaluation jobs over the design matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import metrics, votes
from harborcast.operators.information import mutual_information, top_features
from harborcast.operators.util import attach_row
from harborcast.plans.feature_jobs import FeatureSpace

KNN_K = 500
EVENT_FEATURE = "events__n_events"


def reference_scorer(names: list[str]):
    """The fixed logistic scorer p = 1 / (1 + exp(-(-2.5 + 1.2 x))), x = the events__n_events feature."""
    pos = names.index(EVENT_FEATURE)

    def score(features: F.Column) -> F.Column:
        return 1.0 / (1.0 + F.exp(-(F.lit(-2.5) + 1.2 * features[pos])))

    return score


def score_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """One probability per design-matrix row from the fixed reference scorer (model 'reference')."""
    fs = FeatureSpace.of(spark, base)
    scorer = reference_scorer(fs.names())
    d = fs.design()
    return d.select(
        F.lit("reference").alias("model"), "join_key", "year", "split", "label",
        F.least(F.greatest(scorer(F.col("features")), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )


def _test_scores(spark, base) -> DataFrame:
    return score_probabilities(spark, base).where(F.col("split") == "test")


def neighbour_share(test: DataFrame, train: DataFrame, k: int = KNN_K, keys: tuple[str, ...] = ("join_key", "year")) -> DataFrame:
    """Adds ``score``, the share of disrupted rows among each test row's k nearest training rows (all, if fewer); drops the features."""
    return votes.mean_of_nearest(test, train, k, list(keys), ["join_key", "year"], "label")


def knn_classify(spark: SparkSession, base: str, k: int = KNN_K) -> DataFrame:
    """Share of disrupted rows among each test row's k nearest training rows (exact, ties by key)."""
    fs = FeatureSpace.of(spark, base)
    scored = lambda: neighbour_share(fs.model_rows(fs.test()), fs.model_rows(fs.train()), k).select("join_key", "year", "label", "score")
    return fs.ws.stored(f"knn_scores_{k}", scored)


def approx_knn_classify(spark: SparkSession, base: str, k: int = KNN_K, n_tables: int = 3, bucket_length: float = 4.0, seed: int = 11) -> DataFrame:
    """Positive share among approximate neighbours found within random-projection hash buckets.

    Each row is hashed by ``n_tables`` random projections
    (``floor(w.x / bucket_length)``); a test row's candidates are the
    training rows sharing a bucket in any table.  The k nearest candidates
    vote; a row with no candidate gets the training positive rate.
    """
    fs = FeatureSpace.of(spark, base)
    width = len(fs.model_positions())
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((n_tables, width)) if width else np.zeros((n_tables, 0))

    def hashed(df):
        hs = [
            F.floor(F.aggregate(F.zip_with(F.col("features"), F.array(*[F.lit(float(v)) for v in planes[t]]), lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x) / bucket_length)
            for t in range(n_tables)
        ]
        return df.withColumn("buckets", F.array(*hs))

    train, test = (hashed(fs.model_rows(rows).select("join_key", "year", "label", "features")) for rows in (fs.train(), fs.test()))
    voted = votes.mean_of_nearest(test, train, k, ["join_key", "year"], ["join_key", "year"], "label", buckets="buckets")
    base_rate = fs.train().agg(F.avg(F.col("label").cast("double")).alias("base_rate"))
    return attach_row(voted, base_rate).select("join_key", "year", "label", F.coalesce("score", "base_rate").alias("score"))


def confusion_report(spark, base):
    return metrics.confusion_report(_test_scores(spark, base))


def fit_metrics(spark, base):
    return metrics.fit_metrics(score_probabilities(spark, base))


def roc_auc_gini(spark, base):
    return metrics.roc_auc_gini(_test_scores(spark, base))


def precision_recall_curve(spark, base):
    return metrics.precision_recall_curve(_test_scores(spark, base))


def best_fbeta_threshold(spark, base):
    return metrics.best_fbeta_threshold(_test_scores(spark, base))


def brier_score(spark, base):
    return metrics.brier_score(_test_scores(spark, base))


def calibration_error(spark, base):
    return metrics.calibration_error(_test_scores(spark, base))


def reliability_table(spark, base):
    return metrics.reliability_table(_test_scores(spark, base))


def top_decile_lift(spark, base):
    return metrics.top_decile_lift(_test_scores(spark, base))


def quantile_enrichment(spark, base):
    return metrics.quantile_enrichment(_test_scores(spark, base))


def decile_gains(spark, base):
    return metrics.decile_gains(_test_scores(spark, base))


def leaderboard_scores(spark: SparkSession, base: str) -> DataFrame:
    ref = _test_scores(spark, base).select("model", "join_key", "year", "label", "score")
    knn = knn_classify(spark, base).select(F.lit("knn").alias("model"), "join_key", "year", "label", "score")
    return ref.unionByName(knn)


def mutual_information_topk(spark: SparkSession, base: str, k: int = 40) -> DataFrame:
    """Model features ranked by nearest-neighbour mutual information with the label on test rows."""
    fs = FeatureSpace.of(spark, base)
    names = fs.model_names()
    rows = fs.model_rows(fs.test()).select(
        F.concat_ws("|", "join_key", F.col("year").cast("string")).alias("row_id"), F.col("label").alias("y"), "features"
    )
    name_arr = F.array(*[F.lit(n) for n in names])
    long = rows.select("row_id", "y", F.posexplode("features").alias("p", "x")).select(
        name_arr[F.col("p")].alias("feature"), F.xxhash64("row_id").alias("row_id"), "x", "y"
    )
    return top_features(mutual_information(long), k)
