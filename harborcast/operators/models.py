"""Classifier training and scoring.

Training rows carry ``features`` (array<double>), ``label`` and
``weight``.  The random forest is MLlib's.  Randomised trees, boosted trees and
the network are this library's own, as MLlib has neither random thresholds nor
penalised leaves, and no penalty or row weights for networks; regressions share
their optimiser, so that many can be fitted in one series of passes.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import descent, trees
from harborcast.operators.fitted import FittedModel
from harborcast.operators.util import attach_row

SEED = 42
#: Parts that training rows are dealt into.  It belongs to a model as its seed does: another number gives
#: slightly other trees.  Raise it for panels of over some ten million rows.
PARTITIONS = 8


def as_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector(F.col("features")))


def training_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Vectors in a fixed partitioning and row order.

    MLlib's sampling and optimisers see rows partition by partition, so the
    same seed only reproduces a model when every partition holds the same
    rows in the same order: hash-partition by the row key into
    ``PARTITIONS`` parts, whatever the cluster's settings, and sort inside each.
    """
    keys = [c for c in ("join_key", "year") if c in df.columns]
    laid = df.repartition(partitions or PARTITIONS, *keys).sortWithinPartitions(*keys) if keys else df
    return as_vectors(laid).withColumn("label", F.col("label").cast("double"))


def fit_logistic(train: DataFrame, c: float = 0.001, max_iter: int = 1000, tol: float = 1e-9) -> FittedModel:
    """L2 logistic regression with inverse strength C against the weighted log-loss sum; the intercept is not penalised."""
    return descent.fit_logistic(train, c, max_iter, tol)


def fit_random_forest(train: DataFrame, seed: int = SEED, count: int = 150, depth: int = 3, min_rows: int = 500):
    rf = RandomForestClassifier(
        featuresCol="vec", labelCol="label", weightCol="weight", numTrees=count, maxDepth=depth,
        minInstancesPerNode=min_rows, featureSubsetStrategy="0.1", impurity="gini", bootstrap=True, seed=seed,
    )
    return rf.fit(training_layout(train))


def fit_extra_trees(train: DataFrame, seed: int = SEED) -> FittedModel:
    """200 randomised trees of depth 3 on all rows, 10% of features and random thresholds at each split."""
    return trees.fit_random_thresholds(train, seed, trees=200, depth=3, share=0.1)


def fit_boosted_trees(train: DataFrame, seed: int = SEED) -> FittedModel:
    """100 rounds of depth-2 logistic-loss boosting, rate 0.05, 50% rows and 10% features per round, leaf penalties of 50."""
    return trees.fit_boosted(train, seed, rounds=100, depth=2, rate=0.05, rows_share=0.5, features_share=0.1, l1=50.0, l2=50.0)


#: Two hidden layers and a logistic output, with row weights and an L2 penalty.
NETWORK = {"hidden": (16, 8), "penalty": 5.0, "first_step": 1e-4, "passes": 500}


def fit_mlp(train: DataFrame, seed: int = SEED) -> FittedModel:
    return descent.fit_network(train, seed, **NETWORK)


def save(model, spark: SparkSession, path: str) -> None:
    if isinstance(model, FittedModel):
        model.save(spark, path)
    else:
        model.write().save(path)


def load(kind: type, spark: SparkSession, path: str):
    return kind.load(spark, path) if issubclass(kind, FittedModel) else kind.load(path)


def score_column(df: DataFrame) -> DataFrame:
    """One probability per row from a transformed frame.

    Class probabilities give the positive-class probability clipped to
    [0, 1]; margins only give a min-max scaled margin (0.5 when constant);
    labels only give the label.
    """
    if "probability" in df.columns:
        p = vector_to_array(F.col("probability"))[1]
        return df.withColumn("score", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
    if "rawPrediction" in df.columns:
        m = vector_to_array(F.col("rawPrediction"))[1]
        st = df.agg(F.min(m).alias("_lo"), F.max(m).alias("_hi"))
        j = attach_row(df.withColumn("_m", m), st)
        s = F.when(F.col("_hi") > F.col("_lo"), (F.col("_m") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).otherwise(0.5)
        return j.withColumn("score", s).drop("_m", "_lo", "_hi")
    return df.withColumn("score", F.col("prediction").cast("double"))


def score(model, rows: DataFrame) -> DataFrame:
    if isinstance(model, FittedModel):
        return model.score(rows)
    return score_column(model.transform(as_vectors(rows))).drop("vec", "rawPrediction", "probability", "prediction")
