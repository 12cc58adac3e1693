"""Classifier evaluation over a long score table (model, join_key, year, label, score).

Every metric groups by ``model``.  Threshold curves aggregate to one row
per distinct score first, then take running sums with
:func:`prefix_totals`, so no model's rows need to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harborcast.operators.ordering import exact_quantiles, prefix_totals

BETA = 0.5
EPS = 1e-12
EDGES = [i * 0.1 for i in range(11)]  # bin edges as the doubles i * 0.1


def class_totals(scores: DataFrame) -> DataFrame:
    return scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") != 1).alias("n_neg")
    )


def score_curve(scores: DataFrame) -> DataFrame:
    """Per model and distinct score t: pos/neg at t, and tp/fp counting rows with score >= t."""
    distinct = scores.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )
    cum = prefix_totals(
        distinct, ["model"], [F.col("score").desc()], {"tp": F.col("pos"), "fp": F.col("neg")}
    )
    return cum.join(class_totals(scores), "model")


def roc_auc_gini(scores: DataFrame) -> DataFrame:
    """Exact AUC (ties count one half) and Gini; null with one class."""
    c = score_curve(scores)
    below = F.col("n_neg") - F.col("fp")
    agg = c.groupBy("model", "n_pos", "n_neg").agg(F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("s"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("s") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select("model", auc.alias("auc"), (2 * auc - 1).alias("gini"))


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Precision and recall at each distinct score, with step-wise average precision per model."""
    c = score_curve(scores)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos")).otherwise(1.0)
    pts = c.select("model", "score", "pos", "n_pos", precision.alias("precision"), recall.alias("recall"))
    ap = pts.groupBy("model").agg(
        F.when(F.first("n_pos") > 0, F.sum(F.col("pos") * F.col("precision")) / F.first("n_pos")).otherwise(0.0).alias("average_precision")
    )
    return pts.join(ap, "model").select("model", F.col("score").alias("threshold"), "precision", "recall", "average_precision")


def best_fbeta_threshold(scores: DataFrame, beta: float = BETA) -> DataFrame:
    """Threshold maximising F-beta (lowest on ties), with F-beta, F1 and accuracy there."""
    c = score_curve(scores)
    p = F.col("tp") / (F.col("tp") + F.col("fp"))
    r = F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos")).otherwise(1.0)
    b2 = beta * beta
    f = (1 + b2) * p * r / (b2 * p + r + EPS)
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
    acc = (F.col("tp") + F.col("n_neg") - F.col("fp")) / F.col("n_all")
    pts = c.select("model", "score", f.alias("f"), f1.alias("f1"), acc.alias("accuracy"))
    best = pts.groupBy("model").agg(F.min(F.struct(-F.col("f"), F.col("score"), F.col("f"), F.col("f1"), F.col("accuracy"))).alias("b"))
    return best.select(
        "model", F.col("b.score").alias("threshold"), F.col("b.f").alias("f_beta"), F.col("b.f1").alias("f1"), F.col("b.accuracy").alias("accuracy")
    )


def confusion_report(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and per-class precision, recall and F1 at ``score >= threshold``."""
    pred = F.col("score") >= threshold
    y = F.col("label") == 1
    m = scores.groupBy("model").agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"),
    )

    def div(a, b):
        return F.when(b > 0, a / b).otherwise(0.0)

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    f1_1 = div(2 * p1 * r1, p1 + r1)
    f1_0 = div(2 * p0 * r0, p0 + r0)
    n = tp + fp + fn + tn
    return m.select(
        "model", "tp", "fp", "fn", "tn", div(tp + tn, n).alias("accuracy"),
        p1.alias("precision_1"), r1.alias("recall_1"), f1_1.alias("f1_1"),
        p0.alias("precision_0"), r0.alias("recall_0"), f1_0.alias("f1_0"),
        ((f1_1 + f1_0) / 2).alias("macro_f1"),
        div(f1_1 * (tp + fn) + f1_0 * (tn + fp), n).alias("weighted_f1"),
    )


def fit_metrics(scores: DataFrame) -> DataFrame:
    """Accuracy (score > 0.5), AUC and log loss per (model, split), with the train-test AUC gap."""
    s = scores.withColumn("model_split", F.concat_ws("\u0001", "model", "split"))
    auc = roc_auc_gini(s.drop("model").withColumnRenamed("model_split", "model")).withColumnRenamed("model", "model_split")
    p = F.least(F.greatest(F.col("score"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("label").cast("double")
    base = s.groupBy("model", "split", "model_split").agg(
        F.avg(F.when((F.col("score") > 0.5) == (F.col("label") == 1), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    )
    joined = base.join(auc.select("model_split", "auc"), "model_split", "left")
    gap = joined.groupBy("model").agg(
        (F.max(F.when(F.col("split") == "train", F.col("auc"))) - F.max(F.when(F.col("split") == "test", F.col("auc")))).alias("auc_gap")
    )
    return joined.join(gap, "model").select("model", "split", "accuracy", "auc", "log_loss", "auc_gap")


def brier_score(scores: DataFrame) -> DataFrame:
    return scores.groupBy("model").agg(F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"))


def _bin_left_closed(score):
    b = F.lit(0)
    for i in range(1, 10):
        b = F.when(score >= F.lit(EDGES[i]), F.lit(i)).otherwise(b)
    return b


def _bin_right_closed(score):
    b = F.lit(9)
    for i in range(9, 0, -1):
        b = F.when(score <= F.lit(EDGES[i]), F.lit(i - 1)).otherwise(b)
    return b


def calibration_error(scores: DataFrame) -> DataFrame:
    """Expected calibration error over ten left-closed bins (the last includes 1)."""
    binned = scores.withColumn("bin", _bin_left_closed(F.col("score")))
    per = binned.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("k"), F.avg("label").alias("acc"), F.avg("score").alias("conf")
    )
    n = F.sum("k").over(Window.partitionBy("model"))
    return per.withColumn("n", n).groupBy("model").agg(F.sum(F.col("k") / F.col("n") * F.abs(F.col("acc") - F.col("conf"))).alias("ece"))


def reliability_table(scores: DataFrame) -> DataFrame:
    """Mean score and positive rate per non-empty right-closed bin."""
    binned = scores.withColumn("bin", _bin_right_closed(F.col("score")))
    return binned.groupBy("model", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg(F.col("label").cast("double")).alias("positive_rate")
    ).select("model", F.col("bin").cast("int"), "n", "mean_score", "positive_rate")


def _with_quantiles(scores: DataFrame, qs: list[float]) -> DataFrame:
    rates = scores.groupBy("model").agg(F.avg(F.col("label").cast("double")).alias("base_rate"))
    q = exact_quantiles(scores, "model", "score", qs).withColumnRenamed("quantiles", "q")
    return scores.join(rates, "model").join(q, "model")


def top_decile_lift(scores: DataFrame) -> DataFrame:
    """Positive rate at or above the interpolated 90th percentile over the base rate."""
    j = _with_quantiles(scores, [0.9])
    top = F.col("score") >= F.col("q")[0]
    agg = j.groupBy("model").agg(
        F.first(F.col("q")[0]).alias("threshold"), F.count_if(top).alias("n_top"),
        F.avg(F.when(top, F.col("label").cast("double"))).alias("top_rate"), F.first("base_rate").alias("base_rate"),
    )
    lift = F.when(F.col("n_top") > 0, F.col("top_rate") / (F.col("base_rate") + EPS)).otherwise(0.0)
    return agg.select("model", "threshold", "n_top", lift.alias("lift"))


def quantile_enrichment(scores: DataFrame) -> DataFrame:
    """Positive percentage in the top 1%, 5% and 10% of scores, and overall."""
    j = _with_quantiles(scores, [0.99, 0.95, 0.90])
    buckets = [("top_1", 0), ("top_5", 1), ("top_10", 2)]
    aggs = []
    for name, i in buckets:
        top = F.col("score") >= F.col("q")[i]
        aggs += [F.count_if(top).alias(f"n_{name}"), F.avg(F.when(top, F.col("label").cast("double"))).alias(f"r_{name}")]
    aggs += [F.count(F.lit(1)).alias("n_overall"), F.avg(F.col("label").cast("double")).alias("r_overall")]
    wide = j.groupBy("model").agg(*aggs)
    names = [b for b, _ in buckets] + ["overall"]
    rows = F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(f"n_{b}").alias("n_rows"), (100.0 * F.coalesce(F.col(f"r_{b}"), F.lit(0.0))).alias("rate_pct")) for b in names])
    return wide.select("model", F.inline(rows))


def decile_gains(scores: DataFrame) -> DataFrame:
    """Share of positives captured by score-ranked deciles (ties by join_key, year)."""
    ranked = prefix_totals(
        scores, ["model"], [F.col("score").desc(), F.col("join_key"), F.col("year")], {"r": F.lit(1)}
    )
    tot = class_totals(scores)
    j = ranked.join(tot, "model")
    dec = F.when(F.col("n_all") > 1, F.greatest(F.lit(0), F.ceil(10.0 * (F.col("r") - 1) / (F.col("n_all") - 1)) - 1)).otherwise(0)
    per = j.withColumn("decile", dec.cast("int")).groupBy("model", "decile", "n_all", "n_pos").agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("model").orderBy("decile").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cap = F.when(F.col("n_pos") > 0, F.sum("positives").over(w) / F.col("n_pos"))
    return per.select("model", "decile", "positives", "rows", cap.alias("capture_rate"), (F.col("rows") / F.col("n_all")).alias("bucket_pct"))


def model_leaderboard(scores: DataFrame) -> DataFrame:
    """One row of headline test metrics per model, ranked by ROC AUC (ties by model name)."""
    auc = roc_auc_gini(scores)
    pr = precision_recall_curve(scores).groupBy("model").agg(F.first("average_precision").alias("pr_auc"))
    out = (
        auc.join(pr, "model", "left")
        .join(brier_score(scores), "model", "left")
        .join(calibration_error(scores), "model", "left")
        .join(top_decile_lift(scores).select("model", F.col("lift").alias("top_decile_lift")), "model", "left")
        .join(best_fbeta_threshold(scores), "model", "left")
    )
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model"))
    return out.select(
        F.row_number().over(w).cast("int").alias("rank"), "model", F.col("auc").alias("roc_auc"), "pr_auc", "gini", "brier",
        "ece", "top_decile_lift", "threshold", "f_beta", "f1", "accuracy",
    )
