"""Mutual information between continuous features and a discrete label.

The nearest-neighbour estimator for a continuous variable and a discrete
one (Ross, 2014):

    MI = max(0, psi(N) + mean psi(k_i) - mean psi(N_y(i)) - mean psi(m_i))

where, for row i of class y, d_i is the distance to its k-th nearest
neighbour within the class (k = min(3, class size - 1)) and m_i counts all
rows strictly closer than d_i, the row itself included.  Rows of a class
with a single member are left out.  In one dimension every step is
distributed: ranks within a class come from bucketed running counts, the
k nearest class neighbours from an equi-join on rank offsets, and m_i from
running counts at probe values placed at x_i - d_i and x_i + d_i.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborcast.operators.ordering import prefix_totals
from harborcast.sources.tables import materialize


def digamma(x: Column) -> Column:
    """psi(x) for x >= 1: shift by six with the recurrence, then the asymptotic series."""
    z = x + 6.0
    series = F.log(z) - 1.0 / (2.0 * z) - 1.0 / (12.0 * z**2) + 1.0 / (120.0 * z**4) - 1.0 / (252.0 * z**6) + 1.0 / (240.0 * z**8)
    shift = sum(1.0 / (x + float(j)) for j in range(6))
    return series - shift


def _hashed_normal(*parts: Column) -> Column:
    mask = (1 << 53) - 1

    def u(salt):
        h = F.xxhash64(*parts, F.lit(salt))
        return (h.bitwiseAND(F.lit(mask)).cast("double") + 0.5) / float(1 << 53)

    return F.sqrt(-2.0 * F.log(u(1))) * F.cos(6.283185307179586 * u(2))


def mutual_information(long: DataFrame, n_neighbors: int = 3, jitter: float = 1e-10) -> DataFrame:
    """MI per feature from long rows (feature, row_id, x, y); returns (feature, mi, n)."""
    scale = long.groupBy("feature").agg(F.greatest(F.lit(1.0), F.avg(F.abs("x"))).alias("_s"))
    base = long.join(scale, "feature").withColumn(
        "x", F.col("x") + jitter * F.col("_s") * _hashed_normal(F.col("feature"), F.col("row_id").cast("string"))
    ).drop("_s")
    counts = base.groupBy("feature", "y").agg(F.count(F.lit(1)).alias("n_y"))
    base = base.join(counts, ["feature", "y"]).where(F.col("n_y") > 1)
    base = base.withColumn("k", F.least(F.lit(n_neighbors), F.col("n_y") - 1))
    ranked = materialize(prefix_totals(base, ["feature", "y"], [F.col("x"), F.col("row_id")], {"r": F.lit(1)}), "class_ranks")
    offsets = [j for j in range(-n_neighbors, n_neighbors + 1) if j != 0]
    probe = ranked.select("feature", "y", "row_id", "x", "r", F.explode(F.array(*[F.lit(j) for j in offsets])).alias("j"))
    other = ranked.select("feature", "y", F.col("r").alias("r2"), F.col("x").alias("x2"))
    near = probe.join(other, (probe["feature"] == other["feature"]) & (probe["y"] == other["y"]) & (other["r2"] == probe["r"] + probe["j"]))
    dists = near.groupBy(probe["feature"], probe["y"], "row_id").agg(F.array_sort(F.collect_list(F.abs(F.col("x2") - F.col("x")))).alias("ds"))
    rows = ranked.join(dists, ["feature", "y", "row_id"]).withColumn("d", F.element_at("ds", F.col("k").cast("int")))
    rows = materialize(rows.select("feature", "y", "row_id", "x", "d", "k", "n_y"), "class_distances")
    # Probes: count(x <= x_i + r_i) minus count(x < x_i - r_i) over all rows of the feature, with
    # r_i just inside d_i so the k-th neighbour itself (at exactly d_i) is never counted.
    radius = F.col("d") * (1.0 - 1e-12)
    pts = rows.select("feature", F.col("x").alias("v"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("row_id"))
    hi = rows.select("feature", (F.col("x") + radius).alias("v"), F.lit(2).alias("kind"), "row_id")
    lo = rows.select("feature", (F.col("x") - radius).alias("v"), F.lit(0).alias("kind"), "row_id")
    allp = pts.unionByName(hi).unionByName(lo)
    cum = prefix_totals(allp, ["feature"], [F.col("v"), F.col("kind")], {"c": F.when(F.col("kind") == 1, 1).otherwise(0)})
    probes = cum.where(F.col("kind") != 1).groupBy("feature", "row_id").agg(
        (F.max(F.when(F.col("kind") == 2, F.col("c"))) - F.max(F.when(F.col("kind") == 0, F.col("c")))).alias("m")
    )
    full = rows.join(probes, ["feature", "row_id"])
    per = full.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(digamma(F.col("k").cast("double"))).alias("pk"),
        F.avg(digamma(F.col("n_y").cast("double"))).alias("py"),
        F.avg(digamma(F.col("m").cast("double"))).alias("pm"),
    )
    mi = F.greatest(F.lit(0.0), digamma(F.col("n").cast("double")) + F.col("pk") - F.col("py") - F.col("pm"))
    return per.select("feature", mi.alias("mi"), "n")


def top_features(mi: DataFrame, k: int = 40) -> DataFrame:
    """The k features with the largest MI (ties by name), ranked from 1."""
    top = mi.orderBy(F.col("mi").desc(), "feature").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("mi").desc(), "feature")).cast("int").alias("rank"), "feature", "mi")
