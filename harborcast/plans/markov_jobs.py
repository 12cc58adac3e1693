"""Two-state transition baseline and the exposure forecast built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import markov
from harborcast.operators.util import attach_row
from harborcast.plans.workspace import Workspace

CUTOFF = 2020


def _split(spark: SparkSession, base: str, require_both: bool = False) -> tuple[DataFrame, DataFrame]:
    ws = Workspace.of(spark, base)

    def make():
        st = markov.states(ws.panel())
        return st.where(F.col("period") <= CUTOFF), st.where(F.col("period") > CUTOFF)

    train, test = ws.memo("markov_split", make)
    if require_both:
        if train.limit(1).count() == 0:
            raise ValueError(f"empty training split (no year <= {CUTOFF})")
        if test.limit(1).count() == 0:
            raise ValueError(f"empty test split (no year > {CUTOFF})")
    return train, test


def markov_transitions(spark: SparkSession, base: str) -> DataFrame:
    train, _ = _split(spark, base)
    return markov.markov_transitions(train)


def markov_last_state(spark: SparkSession, base: str) -> DataFrame:
    train, _ = _split(spark, base)
    return markov.markov_last_state(train).select(
        F.col("entity").alias("join_key"), F.col("last_year").cast("int"), F.col("last_state").cast("int")
    )


def markov_forecast(spark: SparkSession, base: str) -> DataFrame:
    train, test = _split(spark, base)
    trans = markov.markov_transitions(train)
    fc = markov.markov_forecast(trans, test, markov.markov_last_state(train))
    return fc.select(F.col("entity").alias("join_key"), F.col("period").cast("int").alias("year"), "actual", "predicted")


def markov_baseline(spark: SparkSession, base: str) -> DataFrame:
    train, test = _split(spark, base, require_both=True)
    trans = markov.markov_transitions(train)
    fc = markov.markov_forecast(trans, test, markov.markov_last_state(train))
    return markov.markov_benchmark(trans, fc)


def disruption_exposure_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each port's chance of disruption next year and the trade volume exposed to it.

    p_next = P(last training state -> 1); volume = the port's total trade
    tonnes in the last training year (0 without activity that year);
    exposure = p_next x volume.
    """
    ws = Workspace.of(spark, base)
    train, _ = _split(spark, base)
    trans = markov.markov_transitions(train)
    p = trans.groupBy().agg(
        F.max(F.when((F.col("from_state") == 0) & (F.col("to_state") == 1), F.col("probability"))).alias("p0"),
        F.max(F.when((F.col("from_state") == 1) & (F.col("to_state") == 1), F.col("probability"))).alias("p1"),
    )
    last = markov.markov_last_state(train).select(F.col("entity").alias("join_key"), "last_state")
    activity = ws.activity_yearly()
    if activity is not None:
        vol = activity.where(F.col("year") == CUTOFF).select(
            "join_key", F.col("activity__total_trade_volume_tonnes__sum").alias("volume")
        )
        last = last.join(vol, "join_key", "left")
    else:
        last = last.withColumn("volume", F.lit(None).cast("double"))
    out = attach_row(last, p).select(
        "join_key",
        F.col("last_state").cast("int"),
        F.when(F.col("last_state") == 1, F.col("p1")).otherwise(F.col("p0")).alias("p_next"),
        F.coalesce(F.col("volume"), F.lit(0.0)).cast("double").alias("volume"),
    )
    return out.withColumn("exposure", F.col("p_next") * F.col("volume"))
