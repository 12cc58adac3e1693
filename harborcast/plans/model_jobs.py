"""Model training, cross-validation and selection jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import features as fx
from harborcast.operators import descent, metrics, models
from harborcast.operators.descent import LogisticModel, NetworkModel
from harborcast.operators.rowblocks import RowBlocks
from harborcast.operators.trees import TreeModel
from harborcast.plans.eval_jobs import EVENT_FEATURE, leaderboard_scores, neighbour_share
from harborcast.plans.feature_jobs import CUTOFF, FeatureSpace
from harborcast.sources.tables import list_dir, new_attempt, table_complete, write_json_summary

FITTERS = {
    "logistic": (models.fit_logistic, LogisticModel),
    "random_forest": (models.fit_random_forest, RandomForestClassificationModel),
    "extra_trees": (models.fit_extra_trees, TreeModel),
    "boosted_trees": (models.fit_boosted_trees, TreeModel),
    "mlp": (models.fit_mlp, NetworkModel),
}


def _fit_and_score(fs: FeatureSpace, kind: str) -> DataFrame:
    """Fit one classifier on the augmented training rows and score the test rows (stored once).

    The fitted model and its ordered feature names are saved under the
    workspace and the saved model is reloaded for scoring, so the scores
    are those of the persisted model.
    """
    spark = fs.spark
    fit, loader = FITTERS[kind]

    def build():
        model = fit(fs.augmented_train())
        test = fs.model_rows(fs.test()).select("join_key", "year", "label", "features")
        path = new_attempt(f"{fs.ws.root}/models/{kind}")
        models.save(model, spark, f"{path}/model")
        names = spark.createDataFrame(list(enumerate(fs.model_names())), "position int, feature string")
        names.write.parquet(f"{path}/features")
        model = models.load(loader, spark, f"{path}/model")
        return models.score(model, test).select("join_key", "year", "label", "score")

    return fs.ws.stored(f"test_scores_{kind}", build)


def saved_model(fs: FeatureSpace, kind: str):
    """The saved model of a kind, fitted first if there is none, and the names of its features in order."""
    _fit_and_score(fs, kind)
    spark, root = fs.spark, f"{fs.ws.root}/models/{kind}"
    path = next(f"{root}/{a}" for a in list_dir(spark, root) if table_complete(spark, f"{root}/{a}/features"))
    names = spark.read.parquet(f"{path}/features").orderBy("position").collect()
    return models.load(FITTERS[kind][1], spark, f"{path}/model"), [r.feature for r in names]


def score_rows(fs: FeatureSpace, kind: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replaces the design-matrix ``features`` of ``rows`` by the ``score`` of a trained classifier.

    Features reach the model by name, absent ones as 0.  ``keys`` identify a row.
    """
    if kind == "knn":
        return neighbour_share(fs.model_rows(rows), fs.model_rows(fs.train()), keys=tuple(keys))
    model, names = saved_model(fs, kind)
    place = {n: i for i, n in enumerate(fs.names())}
    by_name = F.array(*[F.col("features")[place[n]] if n in place else F.lit(0.0) for n in names])
    return models.score(model, rows.withColumn("features", by_name)).drop("features")


def fit_logistic(spark, base):
    """Weighted L2 logistic regression; the model and its feature names are saved and reloaded to score."""
    return _fit_and_score(FeatureSpace.of(spark, base), "logistic")


def fit_random_forest(spark, base):
    return _fit_and_score(FeatureSpace.of(spark, base), "random_forest")


def fit_extra_trees(spark, base):
    return _fit_and_score(FeatureSpace.of(spark, base), "extra_trees")


def fit_boosted_trees(spark, base):
    """Boosted trees; the model is saved for the confidence tiers of what-if scoring."""
    return _fit_and_score(FeatureSpace.of(spark, base), "boosted_trees")


def fit_mlp(spark, base):
    return _fit_and_score(FeatureSpace.of(spark, base), "mlp")


CV_FIRST_YEAR = 2015


def _folds(fs: FeatureSpace) -> list[tuple[int, int, list[int]]]:
    """Fold i validates on the (i+1)-th earliest training year (from 2015) and trains on the earlier ones."""
    years = sorted(r[0] for r in fs.train().where(F.col("year") >= CV_FIRST_YEAR).select("year").distinct().collect())
    out = []
    for i in range(1, min(5, len(years) - 1) + 1):
        out.append((i, years[i], years[:i]))
    return out


def _fold_train(fs: FeatureSpace, years: list[int]) -> DataFrame:
    rows = fs.augmented_train().where(F.col("year").isin(years)).drop("weight")
    w = fx.class_weights(rows).select("label", "weight")
    return rows.join(w, "label")


CV_SCHEMA = "fold int, val_year int, n_train bigint, n_val bigint, auc double, mean_auc double"


def _class_weight(counts: dict[int, int], label: int) -> float:
    """The weight that ``features.class_weights`` gives a label with these counts."""
    return min(2.0, max(1.0, sum(counts.values()) / (2 * counts[label]))) if counts.get(label) else 1.0


def _joint_fold_aucs(fs: FeatureSpace, kind: str, folds: list[tuple[int, int, list[int]]], counts: dict[int, dict[int, int]]) -> dict[int, float | None]:
    """AUC of each fold's regression or network; all folds are fitted in one series of passes over the training rows."""
    seen = {i: {c: sum(counts[y].get(c, 0) for y in years) for c in (0, 1)} for i, _, years in folds}
    fitted = [f for f in folds if min(seen[f[0]].values())]  # a model that has seen one class scores all rows alike
    out = {i: 0.5 if len(counts[y]) == 2 else None for i, y, _ in folds}
    if fitted:
        last = np.array([years[-1] for *_, years in fitted])
        rows = fs.augmented_train().where(F.col("year").between(CV_FIRST_YEAR, int(last.max()))).withColumn("weight", F.lit(1.0))
        weights = np.array([[_class_weight(seen[i], c) for c in (0, 1)] for i, _, _ in fitted])
        held_out = fs.model_rows(fs.train()).where(F.col("year").isin([y for _, y, _ in fitted])).select("year", "label", "features")
        with RowBlocks(rows) as blocks:
            if kind == "mlp":
                networks = descent.fit_networks(blocks, last, weights, models.SEED, **models.NETWORK)
                each = [models.score(n, held_out.where(F.col("year") == y)) for n, (_, y, _) in zip(networks, fitted)]
                scored = reduce(DataFrame.unionByName, each).withColumnRenamed("year", "model")
            else:
                found = descent.fit_logistics(blocks, last, weights, np.ones((len(fitted), blocks.width), bool))
                place = F.create_map(*[F.lit(v) for n, (_, y, _) in enumerate(fitted) for v in (y, n)])
                scored = descent.score_all(held_out, found).select("label", F.col("year").alias("model"), F.expr("scores")[place[F.col("year")]].alias("score"))
        aucs = {r["model"]: r["auc"] for r in metrics.roc_auc_gini(scored).collect()}
        out |= {i: aucs[y] for i, y, _ in fitted}
    return out


def expanding_window_cv(spark: SparkSession, base: str, kind: str = "logistic") -> DataFrame:
    """Out-of-time AUC: fold i validates on the (i+1)-th training year and trains on all earlier years."""
    return _cross_validation(FeatureSpace.of(spark, base), kind)


def _cross_validation(fs: FeatureSpace, kind: str) -> DataFrame:
    folds, counts = _folds(fs), {}
    for r in fs.train().groupBy("year", "label").count().collect():
        counts.setdefault(r["year"], {})[r["label"]] = r["count"]

    def one_fold(spec):
        _, val_year, years = spec
        if len(counts[val_year]) < 2:
            return None
        if len({c for y in years for c in counts[y]}) < 2:
            return 0.5  # a model that has seen one class scores all rows alike
        tr = fs.model_rows(fs.train()).where(F.col("year").isin(years)) if kind == "knn" else _fold_train(fs, years)
        val = fs.model_rows(fs.train()).where(F.col("year") == val_year).select("join_key", "year", "label", "features")
        scored = neighbour_share(val, tr) if kind == "knn" else models.score(FITTERS[kind][0](tr), val)
        return metrics.roc_auc_gini(scored.withColumn("model", F.lit(kind))).collect()[0]["auc"]

    if kind in ("logistic", "mlp"):
        aucs = _joint_fold_aucs(fs, kind, folds, counts)
    else:
        # These folds are independent fits: submit them together so their jobs overlap.
        with ThreadPoolExecutor(max_workers=5) as pool:
            aucs = dict(zip([i for i, *_ in folds], pool.map(one_fold, folds)))
    valid = [a for a in aucs.values() if a is not None]
    mean = sum(valid) / len(valid) if valid else None
    size = lambda years: sum(sum(counts[y].values()) for y in years)
    return fs.spark.createDataFrame([(i, y, size(years), size([y]), aucs[i], mean) for i, y, years in folds], CV_SCHEMA)


def train_and_select(spark: SparkSession, base: str) -> DataFrame:
    """Fit every classifier, score the held-out years and keep the one with the best AUC.

    One row per model: mean expanding-window AUC on training years (where
    both classes occur), held-out AUC, and ``selected`` for the best
    held-out AUC (ties by model name).  All fitted models are saved; a JSON
    summary in ``models/selected`` of the workspace names the chosen one.
    """
    return _selection(FeatureSpace.of(spark, base))


def selected_model(fs: FeatureSpace) -> str:
    """Name of the classifier that ``train_and_select`` keeps; logistic regression if none could be compared."""
    best = _selection(fs).where("selected").first()
    return best["model"] if best else "logistic"


def _selection(fs: FeatureSpace) -> DataFrame:
    return fs.ws.stored("model_selection", lambda: _compared(fs))


def _compared(fs: FeatureSpace) -> DataFrame:
    fs.augmented_train()  # every fit reads it: write it before they start together

    def evaluate(kind):
        scored = neighbour_share(fs.model_rows(fs.test()), fs.model_rows(fs.train())) if kind == "knn" else _fit_and_score(fs, kind)
        auc = metrics.roc_auc_gini(scored.withColumn("model", F.lit(kind))).collect()
        cv = _cross_validation(fs, kind).select("mean_auc").first()
        return (kind, cv[0] if cv else None, auc[0]["auc"] if auc else None)

    # The classifiers train independently: overlap their jobs on the cluster.
    kinds = [*FITTERS, "knn"]
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        results = list(pool.map(evaluate, kinds))
    best = max((r for r in results if r[2] is not None), key=lambda r: (r[2], [-ord(ch) for ch in r[0]]), default=None)
    rows = [(m, cv, auc, best is not None and m == best[0]) for m, cv, auc in results]
    out = fs.spark.createDataFrame(rows, "model string, cv_mean_auc double, test_auc double, selected boolean")
    write_json_summary(out.where("selected"), f"{fs.ws.root}/models/selected")
    return out


def save_best_model(spark: SparkSession, base: str, name: str) -> str:
    """Saves a leaderboard model for later scoring and returns its folder.

    The fixed scorer becomes a pipeline stage that adds ``score`` to rows with
    ``features`` (all of the design matrix); nearest neighbours are their training rows.
    """
    fs = FeatureSpace.of(spark, base)
    path = new_attempt(f"{fs.ws.root}/models/best")
    if name == "knn":
        fs.model_rows(fs.train()).write.parquet(path)
    else:
        place = fs.names().index(EVENT_FEATURE)
        SQLTransformer(statement=f"SELECT *, 1 / (1 + exp(2.5D - 1.2D * features[{place}])) AS score FROM __THIS__").save(path)
    return path


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Headline metrics per model.

    Writes the table, the best model's summary, and the best and the
    boosted-tree model, which what-if scoring can load.
    """
    fs = FeatureSpace.of(spark, base)
    board = fs.ws.stored("model_leaderboard", lambda: metrics.model_leaderboard(leaderboard_scores(spark, base)))
    best = board.where(F.col("rank") == 1)
    write_json_summary(best, f"{fs.ws.root}/best_model_summary")
    for row in best.collect():
        fs.ws.memo("best_model", lambda: save_best_model(spark, base, row["model"]))
    fit_boosted_trees(spark, base)
    return board


def _plain_logistic(train: DataFrame, rows: DataFrame) -> tuple[DataFrame, object]:
    """Scores ``rows`` by a logistic regression on unweighted training rows; one label alone is every row's score."""
    labels = [r["label"] for r in train.select("label").distinct().limit(2).collect()]
    if len(labels) < 2:
        return rows.withColumn("score", F.lit(float(labels[0]) if labels else None).cast("double")), None
    model = models.fit_logistic(train.withColumn("weight", F.lit(1.0)), tol=1e-11)
    return models.score(model, rows), model


def next_year_risk(spark: SparkSession, base: str) -> DataFrame:
    """Each port's probability of disruption in the year after the panel's last, from features of the year before.

    Saves the model with its feature names, and its AUC and Brier score on held-out years.
    """
    fs = FeatureSpace.of(spark, base)

    def build():
        features = fs.design().select("join_key", "year", "features")
        coming = fs.ws.panel().select("join_key", (F.col("year") - 1).alias("year"), F.col(fx.LABEL).cast("int").alias("label"))
        pairs = features.join(coming, ["join_key", "year"])
        last = features.agg(F.max("year")).first()[0]
        held_out = pairs.where(F.col("year") >= CUTOFF)
        rows = held_out.unionByName(features.where(F.col("year") == last), allowMissingColumns=True)
        scored, model = _plain_logistic(pairs.where(F.col("year") < CUTOFF), rows)
        path = new_attempt(f"{fs.ws.root}/models/next_year")
        if model:
            models.save(model, spark, f"{path}/model")
        spark.createDataFrame(list(enumerate(fs.names())), "position int, feature string").write.parquet(f"{path}/features")
        return scored.select("join_key", "year", "label", "score")

    scored = fs.ws.stored("next_year_scores", build)
    tested = scored.where(F.col("label").isNotNull()).withColumn("model", F.lit("next_year"))
    write_json_summary(metrics.roc_auc_gini(tested).join(metrics.brier_score(tested), "model"), f"{fs.ws.root}/next_year_summary")
    return scored.where(F.col("label").isNull()).select("join_key", (F.col("year") + 1).cast("int").alias("year"), F.col("score").alias("probability"))


def feature_family_ablation(spark: SparkSession, base: str) -> DataFrame:
    """Held-out AUC of a logistic regression without each family of features, and with all ('none' left out).

    All regressions are fitted in one series of passes over the training rows.
    """
    fs = FeatureSpace.of(spark, base)
    families = np.array([n.split("__")[0] for n in fs.model_names()])
    left_out = ["none", *sorted(set(families.tolist()))]
    used = np.array([families != f for f in left_out])
    train, test = (fs.model_rows(rows).select("join_key", "year", "label", "features") for rows in (fs.train(), fs.test()))
    with RowBlocks(train.withColumn("weight", F.lit(1.0))) as blocks:
        found = descent.fit_logistics(blocks, np.full(len(left_out), CUTOFF), np.ones((len(left_out), 2)), used)
    scored = descent.score_all(test, found).select("label", F.posexplode("scores").alias("model", "score"))
    aucs = {r["model"]: r["auc"] for r in metrics.roc_auc_gini(scored).collect()}
    return spark.createDataFrame([(f, int(used[i].sum()), aucs.get(i)) for i, f in enumerate(left_out)], "family string, n_features int, auc double")
