"""What-if scoring of shock scenarios over an encoded entity snapshot.

A scenario shocks one source port's event features and spreads a decayed
share of the shock to its nearest ports in encoded feature space (one hop,
not along the trade graph).  Only the shocked rows are re-scored: every
other port's risk is unchanged, so its increase is exactly zero.  All
scenarios run in one plan keyed by ``scenario_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborcast.functions.text import name_key
from harborcast.operators import neighbors
from harborcast.operators.entities import containment_pairs
from harborcast.operators.ordering import prefix_totals
from harborcast.operators.util import attach_row

Scorer = Callable[[Column], Column]

DYNAMIC_PREFIXES = ("activity__", "chokepoints__", "plsci__", "piracy__", "events__", "network__", "country__")
EARLIEST_STATIC = ("meta__lat", "meta__lon", "meta__vessel_count_total", "meta__vessel_count_container")
SPREAD = 0.6
MIN_INCREASE = 1e-4
REACH_THRESHOLD = 1e-3
DEFAULT_SHOCK = 5.0
# Shock sizes of well-known hubs, matched by name in this order (first match wins).
HUB_SHOCKS = [
    ("shanghai", 8.0), ("singapore", 6.0), ("rotterdam", 5.5), ("suez", 7.0), ("durban", 6.5),
    ("ningbo", 7.5), ("hong kong", 6.5), ("busan", 6.0), ("los angeles", 6.5), ("long beach", 6.0),
    ("antwerp", 5.5), ("hamburg", 5.5), ("port said", 6.5), ("jebel ali", 6.0), ("kaohsiung", 5.5),
]
TIERS = [(0.15, "High_Confidence"), (0.08, "Moderate_Confidence"), (0.03, "Low_Confidence")]


def logistic(intercept: float, coefs: dict[int, float]) -> Scorer:
    """A linear-logistic scorer over positions of the feature array."""

    def score(features: Column) -> Column:
        z = F.lit(intercept)
        for pos, c in coefs.items():
            z = z + F.lit(c) * features[pos]
        return 1.0 / (1.0 + F.exp(-z))

    return score


def entity_snapshot(recent: DataFrame, encode: Column) -> DataFrame:
    """One encoded row per port summarising recent panel rows.

    Dynamic columns take their mean, four static measures the value of the
    earliest year, text columns their most frequent value (smallest on
    ties); numeric features not summarised stay null and are imputed with
    the training median by ``encode``.
    """
    aggs = []
    for f in recent.schema.fields:
        c = f.name
        if c in ("join_key", "year"):
            continue
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.mode(c, True).alias(c))
        elif c.startswith(DYNAMIC_PREFIXES) and "disrupted_flag" not in c and "target_" not in c:
            aggs.append(F.avg(c).alias(c))
        elif c in EARLIEST_STATIC:
            aggs.append(F.min_by(c, "year").alias(c))
    summary = recent.groupBy("join_key").agg(*aggs)
    return summary.select("join_key", F.col("meta__country").alias("country"), encode)


def top_entity_scenarios(snapshot: DataFrame, master: DataFrame, n: int = 6) -> DataFrame:
    """The n snapshot ports with the largest vessel count as scenarios 1..n.

    source = the port's name upper-cased; shock = 4 + id, null for the last
    (to be filled from the hub table).
    """
    ports = snapshot.select("join_key").join(master.select("join_key", "port_name", "vessel_count_total"), "join_key", "left")
    top = ports.orderBy(F.col("vessel_count_total").desc_nulls_last(), "join_key").limit(n)
    w = Window.orderBy(F.col("vessel_count_total").desc_nulls_last(), "join_key")
    sid = F.row_number().over(w).cast("bigint")
    return top.select(
        sid.alias("scenario_id"),
        F.upper(F.col("port_name")).alias("source"),
        F.when(sid < n, (4 + sid).cast("double")).alias("shock"),
    )


def hub_shock(source: Column) -> Column:
    s = F.lower(source)
    out = F.lit(DEFAULT_SHOCK)
    for name, shock in reversed(HUB_SHOCKS):
        out = F.when(s.contains(name), F.lit(shock)).otherwise(out)
    return out


def resolve_scenarios(scenarios: DataFrame, keys: DataFrame) -> DataFrame:
    """Resolve each scenario's source text to a port key and fill a missing shock.

    source_key = the key equal to the trimmed lower-cased source, else the
    smallest key containing it.  Unresolved scenarios are dropped.
    """
    s = scenarios.withColumn("_src", name_key("source"))
    k = keys.select(F.col("join_key").alias("_key")).distinct()
    exact = s.join(k, F.col("_src") == F.col("_key")).select("scenario_id", F.lit(0).alias("rk"), "_key")
    pairs = containment_pairs(k, "_key", s, "_src", either=False)
    loose = s.join(pairs, F.col("_src") == F.col("r")).select("scenario_id", F.lit(1).alias("rk"), F.col("l").alias("_key"))
    best = exact.unionByName(loose).groupBy("scenario_id").agg(F.min(F.struct("rk", "_key")).alias("b"))
    out = s.join(best, "scenario_id")
    return out.select(
        F.col("scenario_id").cast("bigint"), "source", F.col("b._key").alias("source_key"),
        F.coalesce(F.col("shock").cast("double"), hub_shock(F.col("source"))).alias("shock"),
    )


def scenario_neighbors(resolved: DataFrame, snapshot: DataFrame, k: int = 50, groups: list[str] | None = None) -> DataFrame:
    """The min(k, n-1) ports nearest each scenario's source (source excluded; ties by key)."""
    groups = groups or []
    n = snapshot.select("join_key").distinct().count()
    kk = min(k, n - 1)
    if kk <= 0:
        return snapshot.sparkSession.createDataFrame([], "scenario_id bigint, join_key string, distance double, rank int")
    src = resolved.join(
        snapshot.select(*groups, F.col("join_key").alias("source_key"), "features"), [*groups, "source_key"]
    ).select(*groups, "scenario_id", "source_key", "features")
    nb = neighbors.knn(src, snapshot, kk, ["scenario_id"], ["join_key"], groups=groups, exclude=("source_key", "join_key"))
    return nb.select(*groups, "scenario_id", F.col("nb_join_key").alias("join_key"), "distance", F.col("rank").cast("int"))


def decay_weight(scenario: list[str]) -> Column:
    """exp(-(d - d_min) / (sigma + 1e-12)); sigma = population deviation, else mean, else 1."""
    w = Window.partitionBy(*scenario)
    sd = F.stddev_pop("distance").over(w)
    mean = F.avg("distance").over(w)
    sigma = F.when(sd > 0, sd).when(mean > 0, mean).otherwise(1.0)
    return F.exp(-(F.col("distance") - F.min("distance").over(w)) / (sigma + 1e-12))


def decay_weights(nb: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """The :func:`decay_weight` of every neighbour."""
    groups = groups or []
    return nb.select(*groups, "scenario_id", "join_key", "distance", decay_weight([*groups, "scenario_id"]).alias("weight"))


def _set_positions(features: Column, positions: list[int], value: Column) -> Column:
    idx = F.array(*[F.lit(p) for p in positions]) if positions else F.array().cast("array<int>")
    return F.transform(features, lambda x, i: F.when(F.array_contains(idx, i), value).otherwise(x))


def _add_positions(features: Column, positions: list[int], delta: Column) -> Column:
    idx = F.array(*[F.lit(p) for p in positions]) if positions else F.array().cast("array<int>")
    return F.transform(features, lambda x, i: F.when(F.array_contains(idx, i), x + delta).otherwise(x))


def apply_shocks(resolved: DataFrame, weights: DataFrame, snapshot: DataFrame, event_positions: list[int], groups: list[str] | None = None) -> DataFrame:
    """Source rows with event features set to the shock; neighbour rows with shock x 0.6 x weight added."""
    groups = groups or []
    snap = snapshot.select(*groups, "join_key", "features")
    src = resolved.join(snap.withColumnRenamed("join_key", "source_key"), [*groups, "source_key"]).select(
        *groups, "scenario_id", F.col("source_key").alias("join_key"), F.lit("source").alias("role"),
        _set_positions(F.col("features"), event_positions, F.col("shock")).alias("features"),
    )
    nbr = weights.join(resolved.select(*groups, "scenario_id", "shock"), [*groups, "scenario_id"]).join(snap, [*groups, "join_key"]).select(
        *groups, "scenario_id", "join_key", F.lit("neighbour").alias("role"),
        _add_positions(F.col("features"), event_positions, F.col("shock") * SPREAD * F.col("weight")).alias("features"),
    )
    return src.unionByName(nbr)


def scenario_impacts(snapshot: DataFrame, shocked: DataFrame, resolved: DataFrame, scorer: Scorer, groups: list[str] | None = None) -> DataFrame:
    """Risk increase of every shocked non-source port with an increase of at least 1e-4."""
    groups = groups or []
    base = snapshot.select(*groups, "join_key", "country", scorer(F.col("features")).alias("base_risk"))
    nb = shocked.where(F.col("role") == "neighbour").select(
        *groups, "scenario_id", "join_key", scorer(F.col("features")).alias("shocked_risk")
    )
    return impacts_of_risks(base, nb, resolved, groups)


def impacts_of_risks(base: DataFrame, shocked: DataFrame, resolved: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Impacts from ready risks: (join_key, country, base_risk) of all ports, (scenario_id, join_key, shocked_risk) of neighbours."""
    groups = groups or []
    j = shocked.join(base, [*groups, "join_key"]).join(resolved.select(*groups, "scenario_id", "source", "source_key"), [*groups, "scenario_id"])
    j = j.where(F.col("join_key") != F.col("source_key")).withColumn("risk_increase", F.col("shocked_risk") - F.col("base_risk"))
    return j.where(F.col("risk_increase") >= MIN_INCREASE).select(
        *groups, "scenario_id", "source", "join_key", "country", "base_risk", "shocked_risk", "risk_increase"
    )


def confidence_tiers(impacts: DataFrame, snapshot: DataFrame, second: Scorer | DataFrame | None) -> DataFrame:
    """Second-model risk on the unshocked port, a tier and two flags; rows are never removed.

    ``second`` is a column scorer, or a table (join_key, second_risk) that a model has scored.
    """
    if second is None:
        risk = impacts.withColumn("second_risk", F.lit(0.0))
        tier = F.lit("N/A")
        high = F.lit(False)
        act = F.lit(False)
    else:
        sr = second if isinstance(second, DataFrame) else snapshot.select("join_key", second(F.col("features")).alias("second_risk"))
        risk = impacts.join(sr, "join_key", "left")
        tier = F.lit("Very_Low_Confidence")
        for cut, name in reversed(TIERS):
            tier = F.when(F.col("second_risk") >= cut, F.lit(name)).otherwise(tier)
        high = tier == TIERS[0][1]
        act = F.col("risk_increase") >= 0.02
    return risk.select(
        "scenario_id", "source", "join_key", "country", "base_risk", "shocked_risk", "risk_increase", "second_risk",
        tier.alias("tier"), high.alias("is_high_confidence"), act.alias("is_actionable"),
    )


def stress_report(tiers: DataFrame) -> DataFrame:
    """All impacts ranked by increase, then second-model risk (desc), then scenario and port."""
    ranked = prefix_totals(
        tiers, [],
        [F.col("risk_increase").desc(), F.col("second_risk").desc(), F.col("scenario_id"), F.col("join_key")],
        {"rank": F.lit(1)},
    )
    cols = [c for c in tiers.columns]
    return ranked.select(F.col("rank").cast("int"), *cols)


def risk_capture_curve(report: DataFrame) -> DataFrame:
    """Cumulative share of total increase by rank; half_rank is the first rank reaching 50%."""
    cum = prefix_totals(report, [], [F.col("rank")], {"cum": F.col("risk_increase")})
    totals = report.agg(F.sum("risk_increase").alias("T"), F.count(F.lit(1)).alias("n_rows"))
    j = attach_row(cum, totals, "inner").where(F.col("T") > 0)
    j = j.select("rank", (F.col("cum") / F.col("T")).alias("cum_share"), (F.col("rank") / F.col("n_rows")).alias("row_share"))
    half = j.agg(F.min(F.when(F.col("cum_share") >= 0.5, F.col("rank"))).cast("int").alias("half_rank"))
    return attach_row(j, half)


def fragility_metrics(impacts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Intensity (sum of increases), reach (increases >= 0.001), fragility index and affected count per scenario."""
    per = impacts.groupBy("scenario_id").agg(
        F.sum("risk_increase").alias("intensity"),
        F.count_if(F.col("risk_increase") >= REACH_THRESHOLD).alias("reach"),
        F.count(F.lit(1)).alias("affected"),
    )
    return per.join(resolved.select("scenario_id", "source", "shock"), "scenario_id").select(
        "scenario_id", "source", "intensity", "reach", (F.col("intensity") / (F.col("reach") + 1e-6)).alias("fragility_index"),
        "shock", "affected",
    )


def scenario_sensitivity(resolved: DataFrame, nearest: DataFrame, snapshot: DataFrame, event_positions: list[int], scorer: Scorer, spreads: list[float], counts: list[int]) -> DataFrame:
    """Intensity, reach and fragility rank of every scenario per spread factor and number of neighbours.

    ``nearest`` is :func:`scenario_neighbors` for the largest count; smaller
    counts are its first ranks, so one search serves the whole grid.
    """
    cells = nearest.select("*", F.explode(F.array(*[F.lit(n) for n in counts])).alias("neighbours")).where(F.col("rank") <= F.col("neighbours"))
    rows = decay_weights(cells, ["neighbours"]).join(snapshot.select("join_key", "features"), "join_key").join(resolved.select("scenario_id", "shock"), "scenario_id")
    rows = rows.withColumn("spread", F.explode(F.array(*[F.lit(s) for s in spreads])))
    bumped = _add_positions(F.col("features"), event_positions, F.col("shock") * F.col("spread") * F.col("weight"))
    rows = rows.select("scenario_id", "spread", "neighbours", (scorer(bumped) - scorer(F.col("features"))).alias("inc"))
    found = rows.where(F.col("inc") >= MIN_INCREASE).groupBy("scenario_id", "spread", "neighbours").agg(
        F.sum("inc").alias("intensity"), F.count_if(F.col("inc") >= REACH_THRESHOLD).alias("reach")
    )
    grid = resolved.select("scenario_id", "source", F.explode(F.array(*[F.lit(s) for s in spreads])).alias("spread"))
    grid = grid.select("*", F.explode(F.array(*[F.lit(n) for n in counts])).alias("neighbours"))
    full = grid.join(found, ["scenario_id", "spread", "neighbours"], "left").fillna(0, ["intensity", "reach"])
    full = full.withColumn("fragility_index", F.col("intensity") / (F.col("reach") + 1e-6))
    w = Window.partitionBy("spread", "neighbours").orderBy(F.round("fragility_index", 9).desc(), "scenario_id")
    columns = ("scenario_id", "source", "spread", "neighbours", "intensity", "reach", "fragility_index")
    return full.select(*columns, F.row_number().over(w).cast("int").alias("rank_fragility"))


def fragility_ranking(frag: DataFrame) -> DataFrame:
    """Ranks by fragility index and by intensity (descending, ties by scenario id).

    The input has one row per scenario (a small table), so a plain window
    is used.
    """
    w1 = Window.orderBy(F.col("fragility_index").desc(), "scenario_id")
    w2 = Window.orderBy(F.col("intensity").desc(), "scenario_id")
    return frag.select(*frag.columns, F.row_number().over(w1).cast("int").alias("rank_fragility"), F.row_number().over(w2).cast("int").alias("rank_intensity"))


def fragility_quadrants(frag: DataFrame) -> DataFrame:
    """Quadrants split at the median intensity and the median reach (>= median counts as high)."""
    med = frag.agg(F.median("intensity").alias("mi"), F.median(F.col("reach").cast("double")).alias("mr"))
    j = attach_row(frag, med)
    hi = F.col("intensity") >= F.col("mi")
    hr = F.col("reach") >= F.col("mr")
    quad = F.when(hi & hr, "contagion").when(hi, "bottleneck").otherwise("low_intensity")
    return j.select("scenario_id", hi.alias("high_intensity"), hr.alias("high_reach"), quad.alias("quadrant"))


def intensity_at(shocks: DataFrame, weights: DataFrame, snapshot: DataFrame, resolved: DataFrame, event_positions: list[int], scorer: Scorer, tag: str = "level") -> DataFrame:
    """Ip per (scenario_id, tag) for the shock given on each row: sum of increases >= 1e-4.

    Neighbours and weights do not depend on the shock, so one neighbour
    table serves every shock level.
    """
    snap = snapshot.select("join_key", "features", scorer(F.col("features")).alias("base_risk"))
    rows = shocks.select("scenario_id", tag, "shock").join(weights, "scenario_id").join(snap, "join_key")
    rows = rows.join(resolved.select("scenario_id", "source_key"), "scenario_id").where(F.col("join_key") != F.col("source_key"))
    bumped = _add_positions(F.col("features"), event_positions, F.col("shock") * SPREAD * F.col("weight"))
    inc = scorer(bumped) - F.col("base_risk")
    per = rows.select("scenario_id", tag, inc.alias("inc")).where(F.col("inc") >= MIN_INCREASE)
    ip = per.groupBy("scenario_id", tag).agg(F.sum("inc").alias("ip"))
    return shocks.select("scenario_id", tag).join(ip, ["scenario_id", tag], "left").select(
        "scenario_id", tag, F.coalesce("ip", F.lit(0.0)).alias("ip")
    )
