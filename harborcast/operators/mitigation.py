"""Mitigation ranking over tables of shock-reduction options.

Reduction levels, escalation candidates, portfolios and trials are rows
of small parameter tables joined to the scenario and neighbour tables, so
one distributed job evaluates every option; only a chosen row reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborcast.operators.util import attach_row

LEVELS = 10
MIN_FRACTION, MAX_FRACTION = 0.01, 0.30
ELBOW_RATIO = 0.25
BEST_SHARE = 0.8
SCALE = 1.0
CAP = 0.999999
TOL = 1e-12


def level_fraction(i: Column) -> Column:
    return F.lit(MIN_FRACTION) + i.cast("double") * F.lit((MAX_FRACTION - MIN_FRACTION) / (LEVELS - 1))


def sweep_shocks(resolved: DataFrame) -> DataFrame:
    """(scenario_id, level, fraction, shock): level -1 is the unreduced shock, 0..9 the reductions."""
    lv = resolved.select("scenario_id", "shock", F.explode(F.sequence(F.lit(-1), F.lit(LEVELS - 1))).alias("level"))
    frac = F.when(F.col("level") >= 0, level_fraction(F.col("level"))).otherwise(0.0)
    return lv.select("scenario_id", "level", frac.alias("fraction"), (F.col("shock") * (1 - frac)).alias("shock"))


def mitigation_sweep(ip: DataFrame, shocks: DataFrame) -> DataFrame:
    """Benefit of each reduction level against the unreduced intensity, and its step over the previous level."""
    base = ip.where(F.col("level") == -1).select("scenario_id", F.col("ip").alias("ip_base"))
    lv = ip.where(F.col("level") >= 0).join(shocks.select("scenario_id", "level", "fraction", F.col("shock").alias("reduced_shock")), ["scenario_id", "level"])
    lv = lv.join(base, "scenario_id")
    benefit = F.col("ip_base") - F.col("ip")
    w = Window.partitionBy("scenario_id").orderBy("level")
    out = lv.select("scenario_id", F.col("level").cast("int"), "fraction", "reduced_shock", F.col("ip").alias("ip_reduced"), benefit.alias("benefit"))
    return out.withColumn("step", F.col("benefit") - F.lag("benefit", 1, 0.0).over(w))


def elbow_selection(sweep: DataFrame) -> DataFrame:
    """First level >= 1 whose step falls to a quarter of step 1; else 80% of the best benefit; else the last level."""
    per = sweep.groupBy("scenario_id").agg(
        F.max(F.when(F.col("level") == 1, F.col("step"))).alias("step1"), F.max("benefit").alias("best")
    )
    j = sweep.join(per, "scenario_id")
    elbow = F.min(F.when((F.col("level") >= 1) & (F.col("step") <= ELBOW_RATIO * F.greatest(F.col("step1"), F.lit(TOL))), F.col("level")))
    good = F.min(F.when(F.col("benefit") >= BEST_SHARE * F.col("best"), F.col("level")))
    sel = j.groupBy("scenario_id").agg(F.coalesce(elbow, good, F.lit(LEVELS - 1)).cast("int").alias("selected_level"))
    return sel.select("scenario_id", "selected_level", level_fraction(F.col("selected_level")).alias("selected_fraction"))


def reduction_cost(r: Column, scale: float = SCALE, m: float = MAX_FRACTION) -> Column:
    """Amount that buys reduction r: -s ln(1 - r/m), r capped at 0.999999 m; 0 when r <= 0."""
    rc = F.least(r, F.lit(CAP * m))
    return F.when(r > 0, -scale * F.log(1 - rc / m)).otherwise(0.0)


def reduction_bought(amount: Column, scale: float = SCALE, m: float = MAX_FRACTION) -> Column:
    return F.when(amount > 0, m * (1 - F.exp(-amount / scale))).otherwise(0.0)


def allocate_budget(selection: DataFrame, budget: float | None = None) -> DataFrame:
    """Price each selected reduction; with a budget, rescale all amounts to sum to it."""
    priced = selection.select("scenario_id", reduction_cost(F.col("selected_fraction")).alias("amount"))
    if budget is not None:
        total = priced.agg(F.sum("amount").alias("_tot"))
        priced = attach_row(priced, total).select(
            "scenario_id", F.when(F.col("_tot") > 0, F.col("amount") * budget / F.col("_tot")).otherwise(F.col("amount")).alias("amount")
        )
    return priced.select("scenario_id", "amount", reduction_bought(F.col("amount")).alias("fraction"))


def escalation_shocks(alloc: DataFrame, resolved: DataFrame) -> DataFrame:
    """Shocks to evaluate for escalation: tag -1 base, 0 the chosen fraction, 1..10 the candidate grid."""
    j = alloc.join(resolved.select("scenario_id", "shock"), "scenario_id")
    lo = F.greatest(F.lit(0.001), F.col("fraction"))
    cand = j.select("scenario_id", "shock", "fraction", "amount", lo.alias("lo"), F.explode(F.sequence(F.lit(-1), F.lit(10))).alias("tag"))
    f = F.when(F.col("tag") == -1, 0.0).when(F.col("tag") == 0, F.col("fraction")).otherwise(
        F.col("lo") + (F.col("tag") - 1).cast("double") * (F.lit(MAX_FRACTION) - F.col("lo")) / 9.0
    )
    return cand.select("scenario_id", "tag", f.alias("f"), (F.col("shock") * (1 - f)).alias("shock"), "amount")


def escalate_zero_benefit(grid: DataFrame, ip: DataFrame, over_budget: bool = False) -> DataFrame:
    """Keep a chosen reduction with benefit; otherwise take the first costlier grid fraction that has one."""
    base = ip.where(F.col("tag") == -1).select("scenario_id", F.col("ip").alias("ip_base"))
    g = grid.join(ip, ["scenario_id", "tag"]).join(base, "scenario_id").withColumn("benefit", F.col("ip_base") - F.col("ip"))
    g = g.withColumn("cost", reduction_cost(F.col("f")))
    chosen = g.where(F.col("tag") == 0).select("scenario_id", F.col("f").alias("fraction"), "amount", F.col("benefit").alias("benefit0"))
    ok = (F.col("tag") >= 1) & (F.col("cost") > F.col("amount") + TOL) & (F.col("benefit") > TOL)
    first = g.where(ok).groupBy("scenario_id").agg(F.min(F.struct("tag", "f", "cost", "benefit")).alias("e"))
    j = chosen.join(first, "scenario_id", "left")
    zero = F.abs(F.col("benefit0")) <= TOL
    esc = zero & F.col("e").isNotNull()
    return j.select(
        "scenario_id",
        F.when(esc, F.col("e.f")).otherwise(F.col("fraction")).alias("fraction"),
        F.when(esc, F.col("e.cost")).otherwise(F.col("amount")).alias("amount"),
        F.when(esc, F.col("e.benefit")).otherwise(F.col("benefit0")).alias("benefit"),
        esc.alias("escalated"),
        F.lit(over_budget).alias("over_budget"),
    )


def investment_ranking(decisions: DataFrame, ip_before_after: DataFrame, resolved: DataFrame) -> DataFrame:
    """Benefit, amount and return per scenario, ranked by benefit (descending, ties by scenario id)."""
    j = decisions.select("scenario_id", "amount", "fraction").join(ip_before_after, "scenario_id").join(resolved.select("scenario_id", "source"), "scenario_id")
    benefit = F.col("ip_before") - F.col("ip_after")
    out = j.select("scenario_id", "source", "amount", "fraction", "ip_before", "ip_after", benefit.alias("benefit"))
    out = out.withColumn("roi", F.when(F.col("amount") != 0, F.col("benefit") / F.col("amount")))
    w = Window.orderBy(F.col("benefit").desc(), "scenario_id")
    return out.select(F.row_number().over(w).cast("int").alias("rank"), "scenario_id", "source", "amount", "fraction", "ip_before", "ip_after", "benefit", "roi")


def pareto_frontier(options: DataFrame, cost: str = "amount", value: str = "benefit") -> DataFrame:
    """Flag rows not dominated on lower cost and higher value; exact duplicates both stay.

    A row is dominated when a cheaper row is at least as good, or an
    equally cheap row is strictly better: a running maximum over distinct
    costs replaces the all-pairs comparison.
    """
    per_cost = options.groupBy(cost).agg(F.max(value).alias("best_here"))
    w = Window.orderBy(cost).rowsBetween(Window.unboundedPreceding, -1)
    per_cost = per_cost.withColumn("best_cheaper", F.max("best_here").over(w))
    j = options.join(per_cost, cost)
    dominated = (F.coalesce(F.col("best_cheaper") >= F.col(value), F.lit(False))) | (F.col("best_here") > F.col(value))
    return j.select("scenario_id", cost, value, (~dominated).alias("on_frontier"))


def minmax(c: Column, lo: Column, hi: Column) -> Column:
    return F.when(hi > lo, (c - lo) / (hi - lo)).otherwise(0.0)


def candidate_prescore(cands: DataFrame, keep: int = 6) -> DataFrame:
    """0.6 x scaled network rank + 0.4 x scaled event load; best max(6, keep) kept (ties by key)."""
    st = cands.agg(F.min("pr").alias("pr_lo"), F.max("pr").alias("pr_hi"), F.min("ev").alias("ev_lo"), F.max("ev").alias("ev_hi"))
    j = attach_row(cands, st)
    score = 0.6 * minmax(F.col("pr"), F.col("pr_lo"), F.col("pr_hi")) + 0.4 * minmax(F.col("ev"), F.col("ev_lo"), F.col("ev_hi"))
    w = Window.orderBy(F.col("prescore").desc(), "join_key")
    ranked = j.select("join_key", score.alias("prescore")).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= max(6, keep))


def best_next_investment(risks: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Largest gain over the unfunded portfolio 0 among the shortlist (>= 25% of the best gain)."""
    cur = risks.where(F.col("portfolio_id") == 0).select(F.col("mean_risk").alias("current"))
    others = attach_row(risks.where(F.col("portfolio_id") != 0), cur, "inner").withColumn("gain", F.col("current") - F.col("mean_risk"))
    best = others.agg(F.max("gain").alias("best_gain"))
    j = attach_row(others, best)
    keep = F.when(F.col("best_gain") > 0, F.col("gain") >= 0.25 * F.col("best_gain")).otherwise(F.col("gain") >= 0)
    pick = j.where(keep).agg(F.min(F.struct(-F.col("gain"), F.col("portfolio_id"), F.col("gain"), F.col("std_risk"))).alias("p"))
    chosen = pick.where(F.col("p").isNotNull()).select(
        F.col("p.portfolio_id").alias("portfolio_id"), F.col("p.gain").alias("gain"), F.col("p.std_risk").alias("sigma")
    )
    funded = portfolios.groupBy("portfolio_id").agg(F.max("marginal_key").alias("join_key"))
    conf = F.when(F.col("gain") <= 0, 0.0).when(F.col("sigma") == 0, 100.0 * F.col("gain")).otherwise(F.col("gain") / F.col("sigma"))
    return chosen.join(funded, "portfolio_id", "left").select("portfolio_id", "join_key", "gain", "sigma", conf.alias("confidence"))


def scale_funded(features: Column, positions: list[int], factor: Column) -> Column:
    idx = F.array(*[F.lit(p) for p in positions]) if positions else F.array().cast("array<int>")
    return F.transform(features, lambda x, i: F.when(F.array_contains(idx, i) & factor.isNotNull(), x * factor).otherwise(x))
