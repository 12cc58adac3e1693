"""What-if stress testing, fragility and mitigation jobs.

The scorer that turns a snapshot row into a disruption risk is the fixed
reference logistic scorer over the ``events__n_events`` feature, and the
second (confidence) scorer adds ``activity__vessel_calls_total__sum``; any
``features -> probability`` column function can stand in for them.
``trained_stress_test`` scores with saved models instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harborcast.operators import mitigation as mg
from harborcast.operators import neighbors
from harborcast.operators import whatif as wi
from harborcast.operators.features import select_positions
from harborcast.plans import model_jobs
from harborcast.plans.feature_jobs import FeatureSpace
from harborcast.plans.workspace import LaggedWorkspace
from harborcast.sources.tables import write_attempt, write_json_summary

SNAPSHOT_FROM = 2021
NEIGHBOURS = 50
FUND_FRACTION = 0.30
TRIAL_FACTORS = (0.95, 1.05)
PLAN_ROUNDS = 5
SPREADS = [0.2, 0.4, 0.6, 0.8, 1.0]
NEIGHBOUR_COUNTS = [10, 25, 50, 100, 200]


class WhatIf:
    """Snapshot, scenarios, neighbours and scorers of one workspace."""

    def __init__(self, fs: FeatureSpace):
        self.fs = fs
        self.ws = fs.ws
        self.spark = fs.spark

    @classmethod
    def of(cls, spark: SparkSession, base: str) -> "WhatIf":
        fs = FeatureSpace.of(spark, base)
        return fs.ws.memo("whatif", lambda: cls(fs))

    @property
    def names(self) -> list[str]:
        return self.fs.names()

    @property
    def event_positions(self) -> list[int]:
        return [i for i, n in enumerate(self.names) if "events__n_events" in n]

    def scorer(self) -> wi.Scorer:
        return wi.logistic(-2.5, {self.names.index("events__n_events"): 1.2})

    def second_scorer(self) -> wi.Scorer:
        return wi.logistic(-3.0, {self.names.index("events__n_events"): 0.8, self.names.index("activity__vessel_calls_total__sum"): 0.4})

    def snapshot(self) -> DataFrame:
        def build():
            recent = self.ws.panel().where(F.col("year") >= SNAPSHOT_FROM)
            return wi.entity_snapshot(recent, self.fs.encoder().encode())

        return self.ws.stored("entity_snapshot", build)

    def resolved(self) -> DataFrame:
        def build():
            scen = wi.top_entity_scenarios(self.snapshot(), self.ws.master())
            return wi.resolve_scenarios(scen, self.snapshot())

        return self.ws.stored("resolved_scenarios", build)

    def neighbors(self) -> DataFrame:
        return self.ws.stored("scenario_neighbors", lambda: wi.scenario_neighbors(self.resolved(), self.snapshot(), NEIGHBOURS))

    def weights(self) -> DataFrame:
        return wi.decay_weights(self.neighbors())

    def shocked(self) -> DataFrame:
        return wi.apply_shocks(self.resolved(), self.weights(), self.snapshot(), self.event_positions)

    def impacts(self) -> DataFrame:
        return self.ws.stored("scenario_impacts", lambda: wi.scenario_impacts(self.snapshot(), self.shocked(), self.resolved(), self.scorer()))

    def tiers(self) -> DataFrame:
        return wi.confidence_tiers(self.impacts(), self.snapshot(), self.second_scorer())

    def report(self) -> DataFrame:
        def build():
            return wi.stress_report(self.tiers())

        rep = self.ws.stored("stress_test_report", build)
        self.ws.stored(
            "stress_test_tier_counts",
            lambda: rep.groupBy("tier").agg(F.count(F.lit(1)).alias("rows")),
        )
        return rep

    def fragility(self) -> DataFrame:
        return wi.fragility_metrics(self.impacts(), self.resolved())

    def intensities(self, shocks: DataFrame, tag: str) -> DataFrame:
        return wi.intensity_at(shocks, self.weights(), self.snapshot(), self.resolved(), self.event_positions, self.scorer(), tag)

    def sweep(self) -> DataFrame:
        def build():
            shocks = mg.sweep_shocks(self.resolved())
            return mg.mitigation_sweep(self.intensities(shocks, "level"), shocks)

        return self.ws.stored("mitigation_sweep", build)

    def allocation(self, budget: float | None = None) -> DataFrame:
        return mg.allocate_budget(mg.elbow_selection(self.sweep()), budget)

    def decisions(self) -> DataFrame:
        def build():
            grid = mg.escalation_shocks(self.allocation(), self.resolved())
            ip = self.intensities(grid.select("scenario_id", "tag", "shock"), "tag")
            return mg.escalate_zero_benefit(grid, ip)

        return self.ws.stored("escalated_allocation", build)

    def investments(self) -> DataFrame:
        def build():
            dec = self.decisions()
            res = self.resolved()
            shocks = dec.join(res.select("scenario_id", "shock"), "scenario_id").select(
                "scenario_id", F.explode(F.array(F.struct(F.lit(0).alias("t"), F.col("shock").alias("s")),
                                                 F.struct(F.lit(1).alias("t"), (F.col("shock") * (1 - F.col("fraction"))).alias("s")))).alias("x")
            ).select("scenario_id", F.col("x.t").alias("t"), F.col("x.s").alias("shock"))
            ip = self.intensities(shocks, "t")
            wide = ip.groupBy("scenario_id").agg(
                F.max(F.when(F.col("t") == 0, F.col("ip"))).alias("ip_before"), F.max(F.when(F.col("t") == 1, F.col("ip"))).alias("ip_after")
            )
            return mg.investment_ranking(dec, wide, res)

        ranking = self.ws.stored("investment_ranking", build)
        self.ws.stored("cost_benefit_frontier", lambda: mg.pareto_frontier(ranking))
        return ranking

    # Portfolio risk -----------------------------------------------------------------
    def fundable(self, funded: list[str], factors: list[float]) -> tuple[DataFrame, DataFrame]:
        """What any portfolio of ``funded`` ports needs of the snapshot; stored once.

        First every source and funded port with its event features times each factor.
        Then the other ports nearest to each scenario's source, for each factor of the source.
        """
        content = hashlib.sha256(repr((funded, factors)).encode()).hexdigest()[:24]
        snap = self.snapshot().select("join_key", "features")

        def scaled():
            keys = self.resolved().select(F.col("source_key").alias("join_key"))
            keys = keys.unionByName(self.spark.createDataFrame([(k,) for k in funded], "join_key string")).distinct()
            rows = snap.join(F.broadcast(keys), "join_key").withColumn("factor", F.explode(F.array(*[F.lit(f) for f in factors])))
            return rows.withColumn("features", mg.scale_funded(F.col("features"), self.event_positions, F.col("factor")))

        states = self.ws.stored(f"fundable_ports_{content}", scaled)

        def nearest():
            rest = snap.join(F.broadcast(states.select("join_key").distinct()), "join_key", "left_anti")
            sources = self.resolved().select("scenario_id", F.col("source_key").alias("join_key")).join(states, "join_key")
            found = neighbors.knn(sources, rest, NEIGHBOURS, ["scenario_id", "factor"], ["join_key"])
            found = found.select("scenario_id", "factor", F.col("nb_join_key").alias("join_key"), "distance")
            return snap.join(F.broadcast(found), "join_key")

        return states, self.ws.stored(f"nearest_other_ports_{content}", nearest)

    def portfolio_risk(self, portfolios: DataFrame, factors=TRIAL_FACTORS) -> DataFrame:
        """Mean and population deviation over trials of the summed shocked risk, per portfolio.

        ``portfolios``: (portfolio_id, join_key, fraction, marginal_key); a
        portfolio with no funded port has a null join_key.  Each portfolio
        scales its funded ports' event features by max(0, 1 - fraction) and
        has the neighbours, weights and impacts of that snapshot.  Few ports differ
        between portfolios, so all others are searched once for all of them.
        """
        given = portfolios.select("portfolio_id", "join_key", "fraction").distinct().collect()
        ids = sorted({r["portfolio_id"] for r in given})
        scale = {}
        for r in given:
            if r["join_key"] is not None:
                place = (r["portfolio_id"], r["join_key"])
                scale[place] = max(0.0, 1 - r["fraction"], scale.get(place, 0.0))
        ev, scorer = self.event_positions, self.scorer()
        states, nearest = self.fundable(sorted({k for _, k in scale}), sorted({1.0, *scale.values()}))
        every = self.spark.createDataFrame([(i,) for i in ids], "portfolio_id bigint")
        funded = self.spark.createDataFrame([(*place, f) for place, f in sorted(scale.items())], "portfolio_id bigint, join_key string, factor double")
        own = every.crossJoin(states.select("join_key").distinct()).join(funded, ["portfolio_id", "join_key"], "left")
        own = own.fillna(1.0, ["factor"]).join(states, ["join_key", "factor"])
        res = self.resolved().select("scenario_id", "shock", "source_key")
        sources = res.join(own.withColumnRenamed("join_key", "source_key"), "source_key")
        within = neighbors.knn(sources, own, NEIGHBOURS, ["scenario_id"], ["join_key"], groups=["portfolio_id"], exclude=("source_key", "join_key"))
        within = within.withColumnRenamed("nb_join_key", "join_key").join(own, ["portfolio_id", "join_key"])
        columns = ["portfolio_id", "scenario_id", "join_key", "distance", "features"]
        outside = sources.select("portfolio_id", "scenario_id", "factor").join(nearest, ["scenario_id", "factor"])
        order = Window.partitionBy("portfolio_id", "scenario_id").orderBy("distance", "join_key")
        near = within.select(*columns).unionByName(outside.select(*columns)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS)
        rows = near.withColumn("weight", wi.decay_weight(["portfolio_id", "scenario_id"])).join(res, "scenario_id")
        trials = F.explode(F.array(*[F.struct(F.lit(t + 1).alias("trial"), F.lit(f).alias("factor")) for t, f in enumerate(factors)]))
        rows = rows.select("*", trials.alias("tr")).select("portfolio_id", "features", "weight", F.col("tr.trial").alias("trial"), (F.col("shock") * F.col("tr.factor")).alias("shock"))
        bumped = wi._add_positions(F.col("features"), ev, F.col("shock") * wi.SPREAD * F.col("weight"))
        scored = rows.select("portfolio_id", "trial", scorer(bumped).alias("shocked"), scorer(F.col("features")).alias("base"))
        hit = scored.where(F.col("shocked") - F.col("base") >= wi.MIN_INCREASE)
        per_trial = hit.groupBy("portfolio_id", "trial").agg(F.sum("shocked").alias("risk"))
        grid = self.spark.createDataFrame([(i, t + 1) for i in ids for t in range(len(factors))], "portfolio_id bigint, trial int")
        full = grid.join(per_trial, ["portfolio_id", "trial"], "left").fillna(0.0, ["risk"])
        return full.groupBy("portfolio_id").agg(F.avg("risk").alias("mean_risk"), F.stddev_pop("risk").alias("std_risk"))

    def source_keys(self) -> list[str]:
        return [r[0] for r in self.resolved().select("source_key").distinct().orderBy("source_key").collect()]

    def portfolios(self, funded: list[str], candidates: list[str], fraction: float = FUND_FRACTION) -> DataFrame:
        rows = [(0, k, fraction, None) for k in funded] or [(0, None, fraction, None)]
        for j, c in enumerate(candidates, start=1):
            rows += [(j, k, fraction, c) for k in funded + [c]]
        return self.spark.createDataFrame(rows, "portfolio_id bigint, join_key string, fraction double, marginal_key string")


def _ws(spark, base) -> WhatIf:
    return WhatIf.of(spark, base)


def entity_snapshot(spark, base):
    return _ws(spark, base).snapshot()


def align_features(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot rows fitted by name to the model's stored feature list (0 for absent names)."""
    w = _ws(spark, base)
    snap_names = w.names
    idx = {n: i for i, n in enumerate(snap_names)}
    cols = [F.col("features")[idx[n]] if n in idx else F.lit(0.0) for n in w.fs.model_names()]
    return w.snapshot().select("join_key", F.array(*cols).alias("features") if cols else F.array().cast("array<double>").alias("features"))


def resolve_scenarios(spark, base):
    return _ws(spark, base).resolved()


def scenario_neighbors(spark, base):
    return _ws(spark, base).neighbors()


def decay_weights(spark, base):
    return _ws(spark, base).weights()


def apply_shocks(spark, base):
    return _ws(spark, base).shocked()


def scenario_impacts(spark, base):
    return _ws(spark, base).impacts()


def confidence_tiers(spark, base):
    return _ws(spark, base).tiers()


def stress_test_report(spark, base):
    return _ws(spark, base).report()


def trained_stress_test(spark: SparkSession, base: str) -> DataFrame:
    """The stress test scored by the selected classifier and screened by the boosted trees, both read back from storage.

    Models learn from the events of the year before, which tell less of the
    label than those of the same year, and always see the number of events:
    it is what shocks change.
    """
    plain = _ws(spark, base).ws
    w = plain.memo("lagged_whatif", lambda: WhatIf(FeatureSpace(LaggedWorkspace(plain), kept=("events__n_events",))))

    def build():
        ports = w.snapshot().select("join_key", "country", "features")
        neighbours = w.shocked().where(F.col("role") == "neighbour").select("scenario_id", "join_key", "features")
        best = model_jobs.selected_model(w.fs)
        score = lambda kind, rows, keys, name: model_jobs.score_rows(w.fs, kind, rows, keys).withColumnRenamed("score", name)
        risks = score(best, ports, ["join_key"], "base_risk")
        impacts = wi.impacts_of_risks(risks, score(best, neighbours, ["scenario_id", "join_key"], "shocked_risk"), w.resolved())
        second = score("boosted_trees", ports, ["join_key"], "second_risk").select("join_key", "second_risk")
        return wi.stress_report(wi.confidence_tiers(impacts, w.snapshot(), second))

    report = w.ws.stored("trained_stress_test", build)
    w.ws.stored("trained_stress_test_tier_counts", lambda: report.groupBy("tier").agg(F.count(F.lit(1)).alias("rows")))
    return report


def scenario_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """How far the scenarios' ranking depends on the spread factor and the number of neighbours."""
    w = _ws(spark, base)
    nearest = wi.scenario_neighbors(w.resolved(), w.snapshot(), max(NEIGHBOUR_COUNTS))
    return wi.scenario_sensitivity(w.resolved(), nearest, w.snapshot(), w.event_positions, w.scorer(), SPREADS, NEIGHBOUR_COUNTS)


def risk_capture_curve(spark, base):
    return wi.risk_capture_curve(_ws(spark, base).report())


def fragility_metrics(spark, base):
    return _ws(spark, base).fragility()


def fragility_ranking(spark, base):
    w = _ws(spark, base)
    return w.ws.stored("fragility_ranking", lambda: wi.fragility_ranking(w.fragility()))


def fragility_quadrants(spark, base):
    return wi.fragility_quadrants(_ws(spark, base).fragility())


def mitigation_sweep(spark, base):
    return _ws(spark, base).sweep()


def elbow_selection(spark, base):
    return mg.elbow_selection(_ws(spark, base).sweep())


def allocate_budget(spark, base):
    return _ws(spark, base).allocation()


def escalate_zero_benefit(spark, base):
    return _ws(spark, base).decisions()


def investment_ranking(spark, base):
    return _ws(spark, base).investments()


def pareto_frontier(spark, base):
    return mg.pareto_frontier(_ws(spark, base).investments())


def candidate_prescore(spark: SparkSession, base: str) -> DataFrame:
    w = _ws(spark, base)
    ev = w.event_positions
    keys = w.resolved().select(F.col("source_key").alias("join_key")).distinct()
    pr = w.ws.graph_features().select("join_key", F.col("network__pagerank").alias("pr"))
    load = w.snapshot().select("join_key", F.aggregate(select_positions(F.col("features"), ev), F.lit(0.0), lambda a, x: a + x).alias("ev"))
    cands = keys.join(pr, "join_key", "left").join(load, "join_key", "left").select(
        "join_key", F.coalesce("pr", F.lit(0.0)).alias("pr"), F.coalesce("ev", F.lit(0.0)).alias("ev")
    )
    return mg.candidate_prescore(cands)


def portfolio_risk(spark: SparkSession, base: str) -> DataFrame:
    """Portfolio 0 funds nothing; portfolio i funds scenario i's source at 0.30; two trials (x0.95, x1.05)."""
    w = _ws(spark, base)
    res = w.resolved().orderBy("scenario_id").select("scenario_id", "source_key").collect()
    rows = [(0, None, FUND_FRACTION, None)] + [(int(r[0]), r[1], FUND_FRACTION, r[1]) for r in res]
    ports = spark.createDataFrame(rows, "portfolio_id bigint, join_key string, fraction double, marginal_key string")
    return w.ws.stored("portfolio_risk", lambda: w.portfolio_risk(ports))


def best_next_investment(spark: SparkSession, base: str) -> DataFrame:
    w = _ws(spark, base)
    res = w.resolved().orderBy("scenario_id").select("scenario_id", "source_key").collect()
    rows = [(0, None, FUND_FRACTION, None)] + [(int(r[0]), r[1], FUND_FRACTION, r[1]) for r in res]
    ports = spark.createDataFrame(rows, "portfolio_id bigint, join_key string, fraction double, marginal_key string")
    return mg.best_next_investment(portfolio_risk(spark, base), ports)


def greedy_mitigation_plan(spark: SparkSession, base: str, rounds: int = PLAN_ROUNDS) -> DataFrame:
    """Sequential funding plan: each round funds the hub that most lowers expected network risk.

    One distributed job per round evaluates every candidate portfolio; only
    the winning row comes back to the driver.  The plan table and a JSON
    summary with the starting risk are written under the workspace.
    """
    w = _ws(spark, base)
    fraction = min(0.99, FUND_FRACTION)
    funded: list[str] = []
    steps = []
    start_risk = None
    for step in range(1, rounds + 1):
        cands = [k for k in w.source_keys() if k not in funded]
        if not cands:
            break
        ports = w.portfolios(funded, cands, fraction)
        risks = w.portfolio_risk(ports).persist()
        current = risks.where(F.col("portfolio_id") == 0).select("mean_risk").collect()[0][0]
        if start_risk is None:
            start_risk = current
        if current is None or current <= 0:
            break
        pick = mg.best_next_investment(risks, ports).collect()
        if not pick or pick[0]["gain"] <= 0:
            break
        p = pick[0]
        remaining = risks.where(F.col("portfolio_id") == p["portfolio_id"]).select("mean_risk").collect()[0][0]
        steps.append((step, p["join_key"], float(p["gain"]), float(remaining), fraction, float(p["confidence"])))
        funded.append(p["join_key"])
    plan = spark.createDataFrame(steps, "step int, join_key string, marginal_reduction double, remaining_risk double, fraction double, confidence double")
    path = write_attempt(plan, f"{w.ws.root}/greedy_plan")
    summary = spark.createDataFrame([(start_risk, steps_struct(steps))], "starting_risk double, steps array<struct<step:int,join_key:string,marginal_reduction:double,remaining_risk:double,fraction:double,confidence:double>>")
    write_json_summary(summary, f"{w.ws.root}/greedy_plan_summary")
    return spark.read.parquet(path)


def steps_struct(steps: list[tuple]) -> list[tuple]:
    return [tuple(s) for s in steps]
