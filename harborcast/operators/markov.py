"""Two-state transition baseline over a (entity, period, state) panel.

Everything is grouped by entity or is a four-row table; no row-by-row
recursion is needed because a function on two states satisfies
g(g(g(s))) = g(s), so the rolled-forward forecast alternates between
g(s0) and g(g(s0)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborcast.operators.util import attach_row


def binary_state(c: str) -> F.Column:
    """Validate a label to 0/1: null is 0, any non-zero value is 1."""
    return F.when(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) != 0, 1).otherwise(0)


def states(panel: DataFrame, entity: str = "join_key", period: str = "year", target: str = "target_is_disrupted_in_year") -> DataFrame:
    return panel.select(F.col(entity).alias("entity"), F.col(period).cast("int").alias("period"), binary_state(target).alias("state"))


def _grid(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(0, 0), (0, 1), (1, 0), (1, 1)], "from_state int, to_state int")


def markov_transitions(train: DataFrame, laplace: float = 1.0, consecutive_only: bool = False) -> DataFrame:
    """Smoothed transition matrix: four rows (from_state, to_state, n, probability).

    Adjacent training rows of an entity form one transition, also across
    missing periods unless ``consecutive_only``.
    """
    w = Window.partitionBy("entity").orderBy("period")
    pairs = train.select(
        F.lag("state").over(w).alias("from_state"),
        F.col("state").alias("to_state"),
        (F.col("period") - F.lag("period").over(w)).alias("gap"),
    ).where(F.col("from_state").isNotNull())
    if consecutive_only:
        pairs = pairs.where(F.col("gap") == 1)
    counts = pairs.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    grid = _grid(train.sparkSession).join(counts, ["from_state", "to_state"], "left").select(
        "from_state", "to_state", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    row_total = F.sum("n").over(Window.partitionBy("from_state"))
    return grid.select(
        "from_state", "to_state", "n", ((F.col("n") + laplace) / (row_total + 2.0 * laplace)).alias("probability")
    )


def markov_last_state(train: DataFrame) -> DataFrame:
    """Latest training period and its state per entity."""
    return train.groupBy("entity").agg(
        F.max("period").alias("last_year"), F.max_by("state", "period").alias("last_state")
    )


def _policy(trans: DataFrame) -> DataFrame:
    """One row: g0 = g(0), g1 = g(1), the likelier next state (0 on ties), and p01, p11."""
    p = trans.groupBy().agg(
        F.max(F.when((F.col("from_state") == 0) & (F.col("to_state") == 1), F.col("probability"))).alias("p01"),
        F.max(F.when((F.col("from_state") == 0) & (F.col("to_state") == 0), F.col("probability"))).alias("p00"),
        F.max(F.when((F.col("from_state") == 1) & (F.col("to_state") == 1), F.col("probability"))).alias("p11"),
        F.max(F.when((F.col("from_state") == 1) & (F.col("to_state") == 0), F.col("probability"))).alias("p10"),
    )
    return p.select(
        F.when(F.col("p01") > F.col("p00"), 1).otherwise(0).alias("g0"),
        F.when(F.col("p11") > F.col("p10"), 1).otherwise(0).alias("g1"),
        "p01",
        "p11",
    )


def markov_forecast(trans: DataFrame, test: DataFrame, last: DataFrame, use_observed_prev: bool = False) -> DataFrame:
    """Predicted state for every test row: (entity, period, actual, predicted).

    Rolled forward (default): the r-th test row of an entity gets g(s0) for
    odd r and g(g(s0)) for even r, s0 being the last training state (0 when
    unseen).  Observed mode predicts g of the previous observed state.
    """
    pol = _policy(trans)
    w = Window.partitionBy("entity").orderBy("period")
    t = test.join(last.select("entity", "last_state"), "entity", "left").withColumn(
        "s0", F.coalesce("last_state", F.lit(0))
    )
    t = attach_row(t, pol.select("g0", "g1"))

    def g(s):
        return F.when(s == 1, F.col("g1")).otherwise(F.col("g0"))

    if use_observed_prev:
        prev = F.coalesce(F.lag("state").over(w), F.col("s0"))
        pred = g(prev)
    else:
        r = F.row_number().over(w)
        pred = F.when(r % 2 == 1, g(F.col("s0"))).otherwise(g(g(F.col("s0"))))
    return t.select("entity", "period", F.col("state").alias("actual"), pred.alias("predicted"))


def markov_benchmark(trans: DataFrame, forecast: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, F1 and the two headline transition probabilities."""
    pol = _policy(trans).select("p01", "p11")
    a, p = F.col("actual"), F.col("predicted")
    m = forecast.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )
    m = attach_row(m, pol)
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return m.select(
        "n_test", "tp", "fp", "fn", "tn",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n_test")).alias("accuracy"),
        F.when(denom > 0, 2.0 * F.col("tp") / denom).otherwise(0.0).alias("f1"),
        "p01", "p11",
    )


def markov_single_series(train: DataFrame, test: DataFrame, laplace: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Transition matrix and benchmark for one ordered series of (position, state) rows.

    Adjacent positions are paired by a self-join on ``position - 1`` rather
    than a window over the whole series, which would run in one task.
    Predictions use the observed previous state; the first test row follows
    the last training state, and an empty training series starts from 0.
    """

    def pairs(df: DataFrame) -> DataFrame:
        prev = df.select((F.col("position") + 1).alias("position"), F.col("state").alias("prev"))
        return df.join(prev, "position")

    tr = train.select(F.col("position").cast("long"), binary_state("state").alias("state"))
    counts = pairs(tr).groupBy(F.col("prev").alias("from_state"), F.col("state").alias("to_state")).agg(F.count(F.lit(1)).alias("n"))
    grid = _grid(train.sparkSession).join(counts, ["from_state", "to_state"], "left").select(
        "from_state", "to_state", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    row_total = F.sum("n").over(Window.partitionBy("from_state"))
    trans = grid.select("from_state", "to_state", "n", ((F.col("n") + laplace) / (row_total + 2.0 * laplace)).alias("probability"))
    last = tr.agg(F.max_by("state", "position").alias("s0"))
    te = test.select(F.col("position").cast("long"), binary_state("state").alias("state"))
    first_pos = te.agg(F.min("position").alias("p0"))
    prev = te.select((F.col("position") + 1).alias("position"), F.col("state").alias("prev"))
    joined = attach_row(attach_row(te.join(prev, "position", "left"), first_pos), last)
    start = F.coalesce(F.col("s0"), F.lit(0))
    observed_prev = F.when(F.col("position") == F.col("p0"), start).otherwise(F.coalesce(F.col("prev"), start))
    pol = _policy(trans).select("g0", "g1")
    fc = attach_row(joined.withColumn("obs_prev", observed_prev), pol).select(
        F.lit("series").alias("entity"), F.col("position").alias("period"), F.col("state").alias("actual"),
        F.when(F.col("obs_prev") == 1, F.col("g1")).otherwise(F.col("g0")).alias("predicted"),
    )
    return trans, markov_benchmark(trans, fc)
