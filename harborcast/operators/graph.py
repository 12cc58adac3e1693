"""Graph analytics on edge tables, as iterated DataFrame joins.

Every iterative algorithm keeps its state (labels, ranks, distances) as a
DataFrame, relaxes it with a join and an aggregate per round, cuts the
lineage with a reliable checkpoint every few rounds, and brings only a
convergence scalar to the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.functions.numeric import round_half_even
from harborcast.operators import components
from harborcast.operators.util import attach_row
from harborcast.session import fresh_path
from harborcast.sources.tables import materialize

COST_EPS = 1e-6


def _advance(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, dict]:
    """Write a round's state under the checkpoint folder and read it back.

    The read-back table has no lineage to earlier rounds, so plans do not
    grow with the round number; the convergence scalars are then one small
    aggregate over the written table.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    back = spark.read.parquet(path)
    values = back.agg(*[expr.alias(k) for k, expr in metrics.items()]).first().asDict() if metrics else {}
    return back, values


def directed_edges(bilateral: DataFrame) -> DataFrame:
    """Mean connectivity per ordered country pair over all periods, kept when > 0."""
    return (
        bilateral.groupBy(F.col("from_country").alias("src"), F.col("to_country").alias("dst"))
        .agg(F.avg("connectivity_index").alias("weight"))
        .where(F.col("weight") > 0)
    )


def undirected_edges(directed: DataFrame) -> DataFrame:
    """One row per unordered pair (a <= b): mean of the directed weights present, cost and direction count."""
    return (
        directed.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.avg("weight").alias("weight"), F.count(F.lit(1)).cast("int").alias("directed"))
        .withColumn("cost", 1.0 / (F.col("weight") + COST_EPS))
        .select("a", "b", "weight", "cost", "directed")
    )


def graph_nodes(directed: DataFrame) -> DataFrame:
    return directed.select(F.col("src").alias("node")).union(directed.select(F.col("dst").alias("node"))).distinct()


def adjacency(undirected: DataFrame) -> DataFrame:
    """Both directions of every non-self undirected edge: (u, v, weight, cost)."""
    e = undirected.where(F.col("a") != F.col("b"))
    fwd = e.select(F.col("a").alias("u"), F.col("b").alias("v"), "weight", "cost")
    back = e.select(F.col("b").alias("u"), F.col("a").alias("v"), "weight", "cost")
    return fwd.unionByName(back)


def weighted_degree(directed: DataFrame) -> DataFrame:
    """Total weight of edges leaving plus entering each node (a self pair counts twice)."""
    ends = directed.select(F.col("src").alias("node"), "weight").unionByName(
        directed.select(F.col("dst").alias("node"), "weight")
    )
    return ends.groupBy("node").agg(F.sum("weight").alias("degree"))


def connected_components(nodes: DataFrame, adj: DataFrame) -> DataFrame:
    """(node, component) for every node, also those without links; a component is labelled by its smallest node."""
    linked = components.connected_components(adj, "u", "v")
    return nodes.select("node").join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def largest_component(directed: DataFrame) -> DataFrame:
    """(node, component, size, in_largest); ties for largest go to the smallest label."""
    und = undirected_edges(directed)
    comps = connected_components(graph_nodes(directed), adjacency(und))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    best = sizes.agg(F.min(F.struct(-F.col("size"), F.col("component"))).alias("b")).select(F.col("b.component").alias("largest"))
    return (
        attach_row(comps.join(sizes, "component"), best)
        .select("node", "component", "size", (F.col("component") == F.col("largest")).alias("in_largest"))
    )


def pagerank(directed: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 100) -> DataFrame:
    """Weighted directed PageRank with uniform teleport and dangling mass spread evenly.

    Stops when the total absolute change is below ``N * tol`` or after
    ``max_rounds`` rounds.
    """
    nodes = graph_nodes(directed)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_w = directed.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_w"))
    share = directed.join(out_w.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", (F.col("weight") / F.col("out_w")).alias("p")
    )
    share, _ = _advance(share, "pagerank_share")
    dangling_nodes = nodes.join(out_w, "node", "left_anti").withColumn("dangling", F.lit(True))
    base = nodes.join(dangling_nodes, "node", "left").select("node", F.coalesce("dangling", F.lit(False)).alias("dangling"))
    ranks = base.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    for r in range(1, max_rounds + 1):
        flow = share.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        dmass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dm"))
        nxt = (
            attach_row(ranks.join(flow, "node", "left"), dmass)
            .select(
                "node",
                "dangling",
                (damping * (F.coalesce("inflow", F.lit(0.0)) + F.col("dm") / n) + (1.0 - damping) / n).alias("rank"),
                F.col("rank").alias("old"),
            )
        )
        nxt, m = _advance(nxt, "pagerank", err=F.sum(F.abs(F.col("rank") - F.col("old"))))
        ranks = nxt.select("node", "dangling", "rank")
        if m["err"] < n * tol:
            break
    return ranks.select("node", "rank")


def path_costs(sources: DataFrame, adj: DataFrame) -> DataFrame:
    """Smallest path cost (src, dst, dist) from every source ``node`` to each node it reaches, itself included.

    Multi-source Bellman-Ford: only pairs whose distance improved in the
    last round (the frontier) are relaxed in the next one.
    """
    links, _ = _advance(adj.select("u", "v", "cost"), "links")
    dist = sources.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("dist"))
    frontier = dist
    while True:
        cand = (
            frontier.join(links, frontier["dst"] == links["u"])
            .groupBy("src", F.col("v").alias("dst"))
            .agg(F.min(F.col("dist") + F.col("cost")).alias("cand"))
        )
        merged = dist.join(cand, ["src", "dst"], "full").select(
            "src",
            "dst",
            F.least(F.coalesce("dist", F.lit(float("inf"))), F.coalesce("cand", F.lit(float("inf")))).alias("dist"),
            (F.col("cand") < F.coalesce("dist", F.lit(float("inf")))).alias("improved"),
        )
        merged, m = _advance(merged, "paths", improved=F.count_if(F.col("improved")))
        frontier = merged.where("improved").select("src", "dst", "dist")
        dist = merged.select("src", "dst", "dist")
        if not m["improved"]:
            break
    return dist


def _component_distances(directed: DataFrame) -> tuple[DataFrame, DataFrame]:
    comps = largest_component(directed)
    members = comps.where("in_largest").select("node")
    dist = path_costs(members, adjacency(undirected_edges(directed)))
    return comps, dist


def closeness_and_eccentricity(directed: DataFrame) -> DataFrame:
    """(node, closeness, score) sharing one distance table of the largest component.

    closeness = (n-1) / sum of distances to the other component nodes;
    score = largest eccentricity / own eccentricity.  Both are 0 outside
    the component, and for a one-node component.
    """
    comps, dist = _component_distances(directed)
    per = dist.groupBy(F.col("src").alias("node")).agg(
        F.sum("dist").alias("total"), F.max("dist").alias("ecc"), F.count(F.lit(1)).alias("n")
    )
    top = per.agg(F.max("ecc").alias("max_ecc"))
    joined = attach_row(comps.select("node").join(per, "node", "left"), top)
    closeness = F.when((F.col("n") > 1) & (F.col("total") > 0), (F.col("n") - 1) / F.col("total")).otherwise(0.0)
    score = F.when(F.col("ecc") > 0, F.col("max_ecc") / F.col("ecc")).otherwise(0.0)
    return joined.select("node", closeness.alias("closeness"), score.alias("score"))


def closeness(directed: DataFrame) -> DataFrame:
    return closeness_and_eccentricity(directed).select("node", "closeness")


def inverse_eccentricity(directed: DataFrame) -> DataFrame:
    return closeness_and_eccentricity(directed).select("node", "score")


def sampled_closeness(directed: DataFrame, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Closeness estimated from shortest paths of a hashed sample of source nodes.

    For each node, the mean distance to the sampled sources (within the
    largest component) stands in for the mean distance to all nodes:
    closeness ~ (n-1) / ((n-1) * mean sampled distance).  Exact when the
    fraction is 1.
    """
    comps = largest_component(directed)
    members = comps.where("in_largest").select("node")
    u = (F.xxhash64(F.col("node"), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52))
    sources = members.where(u < fraction)
    dist = path_costs(sources, adjacency(undirected_edges(directed)))
    # Distances are symmetric: a node's distance to each sampled source.
    per = dist.where(F.col("src") != F.col("dst")).groupBy(F.col("dst").alias("node")).agg(F.avg("dist").alias("mean_d"))
    est = F.when(F.col("mean_d") > 0, 1.0 / F.col("mean_d")).otherwise(0.0)
    return comps.select("node").join(per, "node", "left").select("node", F.coalesce(est, F.lit(0.0)).alias("closeness"))


def weighted_clustering(undirected: DataFrame) -> DataFrame:
    """Weighted clustering coefficient (geometric mean of normalised triangle weights).

    Self pairs are ignored for neighbours and triangles; weights are
    normalised by the largest undirected weight.  Triangles are listed once
    by orienting each edge from the lower to the higher (degree, name) end,
    so the work is O(m^1.5) rather than all neighbour pairs.
    """
    max_w = undirected.agg(F.max("weight").alias("mw"))
    e = attach_row(undirected.where(F.col("a") != F.col("b")), max_w).select(
        "a", "b", (F.col("weight") / F.col("mw")).alias("w")
    )
    ends = e.select(F.col("a").alias("node")).union(e.select(F.col("b").alias("node")))
    deg = ends.groupBy("node").agg(F.count(F.lit(1)).alias("k"))
    allnodes = undirected.select(F.col("a").alias("node")).union(undirected.select(F.col("b").alias("node"))).distinct()
    ed = (
        e.join(deg.select(F.col("node").alias("a"), F.col("k").alias("ka")), "a")
        .join(deg.select(F.col("node").alias("b"), F.col("k").alias("kb")), "b")
    )
    a_first = F.struct("ka", "a") < F.struct("kb", "b")
    oriented = ed.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y"),
        "w",
    )
    rank = deg.select("node", "k")
    o = oriented.join(rank.select(F.col("node").alias("y"), F.col("k").alias("ky")), "y")
    o1 = o.select("x", F.col("y").alias("y1"), F.col("ky").alias("k1"), F.col("w").alias("w1"))
    o2 = o.select("x", F.col("y").alias("y2"), F.col("ky").alias("k2"), F.col("w").alias("w2"))
    wedges = o1.join(o2, "x").where(F.struct("k1", "y1") < F.struct("k2", "y2"))
    closing = oriented.select(F.col("x").alias("y1"), F.col("y").alias("y2"), F.col("w").alias("w3"))
    tri = wedges.join(closing, ["y1", "y2"]).select(
        "x", "y1", "y2", F.cbrt(F.col("w1") * F.col("w2") * F.col("w3")).alias("t")
    )
    credit = tri.select(F.col("x").alias("node"), "t").union(tri.select(F.col("y1").alias("node"), "t")).union(
        tri.select(F.col("y2").alias("node"), "t")
    )
    sums = credit.groupBy("node").agg(F.sum("t").alias("s"))
    coef = F.when(F.col("k") >= 2, 2.0 * F.coalesce("s", F.lit(0.0)) / (F.col("k") * (F.col("k") - 1))).otherwise(0.0)
    return allnodes.join(deg, "node", "left").join(sums, "node", "left").select("node", coef.alias("coefficient"))


def _modularity(adj: DataFrame, k: DataFrame, comm: DataFrame, two_m: float) -> float:
    """Q = sum_c [ in_c / 2m - (tot_c / 2m)^2 ] in one aggregate job."""
    c = comm.select("node", "community")
    inside = (
        adj.join(c.withColumnRenamed("node", "u").withColumnRenamed("community", "cu"), "u")
        .join(c.withColumnRenamed("node", "v").withColumnRenamed("community", "cv"), "v")
        .agg(F.coalesce(F.sum(F.when(F.col("cu") == F.col("cv"), F.col("weight"))), F.lit(0.0)).alias("inside"))
    )
    tot = k.join(c, "node").groupBy("community").agg(F.sum("k").alias("tot"))
    sq = tot.agg(F.coalesce(F.sum(F.col("tot") * F.col("tot")), F.lit(0.0)).alias("sq"))
    row = attach_row(inside, sq).collect()[0]
    return row["inside"] / two_m - row["sq"] / (two_m * two_m)


def louvain_communities(undirected: DataFrame, seed: int = 7) -> DataFrame:
    """Modularity communities by distributed local moving (first Louvain phase).

    Each round a hashed half of the nodes moves to the neighbouring
    community with the best modularity gain; the round is kept only if
    modularity rises, and the loop ends when two rounds in a row bring
    no rise.  Communities are labelled by their smallest node.
    """
    adj, _ = _advance(adjacency(undirected).select("u", "v", "weight"), "louvain_adj")
    nodes = undirected.select(F.col("a").alias("node")).union(undirected.select(F.col("b").alias("node"))).distinct()
    two_m_row = adj.agg(F.sum("weight")).collect()[0][0]
    comm, _ = _advance(nodes.select("node", F.col("node").alias("community")), "louvain_init")
    if not two_m_row:
        return comm
    two_m = float(two_m_row)
    k, _ = _advance(adj.groupBy(F.col("u").alias("node")).agg(F.sum("weight").alias("k")), "louvain_k")
    best_q = _modularity(adj, k, comm, two_m)
    stale = 0
    for r in count(1):
        ck = comm.join(k, "node", "left").fillna(0.0, ["k"])
        tot = ck.groupBy("community").agg(F.sum("k").alias("tot"))
        links = adj.join(comm.select(F.col("node").alias("v"), F.col("community").alias("cv")), "v")
        k_in = links.groupBy(F.col("u").alias("node"), F.col("cv").alias("target")).agg(F.sum("weight").alias("k_in"))
        me = ck.select("node", F.col("community").alias("own"), "k")
        opts = k_in.join(me, "node").join(tot.withColumnRenamed("community", "target"), "target")
        # Gain of joining target relative to staying: remove own k from own total.
        adj_tot = F.when(F.col("target") == F.col("own"), F.col("tot") - F.col("k")).otherwise(F.col("tot"))
        opts = opts.withColumn("gain", F.col("k_in") - adj_tot * F.col("k") / two_m)
        best = opts.groupBy("node").agg(F.min(F.struct((-F.col("gain")).alias("neg"), "target", "gain")).alias("b"))
        stay = opts.where(F.col("target") == F.col("own")).select("node", F.col("gain").alias("stay_gain"))
        movable = (F.xxhash64(F.col("node"), F.lit(seed), F.lit(r)) % 2) == 0
        new_comm = F.when(
            movable & F.col("b").isNotNull() & (F.col("b.gain") > F.coalesce("stay_gain", F.lit(0.0)) + 1e-12),
            F.col("b.target"),
        ).otherwise(F.col("community"))
        moved = comm.join(best, "node", "left").join(stay, "node", "left").select(
            "node", new_comm.alias("community"), (new_comm != F.col("community")).alias("moved")
        )
        moved, _ = _advance(moved, "louvain")
        q = _modularity(adj, k, moved, two_m)
        if q > best_q + 1e-12:
            best_q, comm, stale = q, moved.select("node", "community"), 0
        else:
            stale += 1
            if stale >= 2:
                break
    label = comm.groupBy("community").agg(F.min("node").alias("label"))
    return comm.join(label, "community").select("node", F.col("label").alias("community"))


GRAPH_PARTS = ("degree", "ce", "rank", "clustering", "community")


def graph_part(name: str, directed: DataFrame, undirected: DataFrame) -> DataFrame:
    """One per-node measure table: degree, ce (closeness and score), rank, clustering or community."""
    if name == "degree":
        return weighted_degree(directed)
    if name == "ce":
        return closeness_and_eccentricity(directed)
    if name == "rank":
        return pagerank(directed)
    if name == "clustering":
        return weighted_clustering(undirected).withColumnRenamed("coefficient", "clustering")
    if name == "community":
        return louvain_communities(undirected)
    raise ValueError(f"unknown graph measure {name!r}")


def compute_parts(directed: DataFrame, names: list[str], parallel: bool = True) -> dict[str, DataFrame]:
    """Materialise the named measures; with ``parallel`` their jobs are submitted from separate
    threads so the many small rounds of the iterative ones overlap on the cluster."""
    und = materialize(undirected_edges(directed), "undirected_edges")

    def run(name: str) -> DataFrame:
        return materialize(graph_part(name, directed, und), f"graph_{name}")

    if parallel and len(names) > 1:
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            return dict(zip(names, pool.map(run, names)))
    return {n: run(n) for n in names}


def assemble_features(nodes: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """Join the measure tables onto the node list: nulls become 0, measures round to 6 decimals."""
    out = nodes
    for k in GRAPH_PARTS:
        if k in parts:
            out = out.join(parts[k], "node", "left")
    if "community" not in parts:
        out = out.withColumn("community", F.lit(None).cast("string"))

    def r6(c):
        return round_half_even(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), 6)

    return out.select(
        F.col("node").alias("country_name"),
        r6("degree").alias("net_degree"),
        r6("closeness").alias("net_closeness"),
        r6("score").alias("net_eccentricity_inv"),
        r6("rank").alias("net_pagerank"),
        r6("clustering").alias("net_clustering"),
        F.coalesce(F.col("community"), F.lit("0")).alias("net_community"),
    )


def network_features(directed: DataFrame, with_communities: bool = True, parallel: bool = True) -> DataFrame:
    """Per-country measures: degree, closeness, inverse eccentricity, PageRank, clustering, community."""
    names = [n for n in GRAPH_PARTS if with_communities or n != "community"]
    return assemble_features(graph_nodes(directed), compute_parts(directed, names, parallel))
