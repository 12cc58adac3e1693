"""Feature preparation: roles, time split, encoding, leak screens and augmentation.

Fitted statistics (medians, means, deviations, category lists) are small
per-column tables; the encoder applies them as one array expression per
row, so encoding is a single narrow projection over the panel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborcast.operators.ordering import exact_medians
from harborcast.operators.util import attach_row

LABEL = "target_is_disrupted_in_year"
EXCLUDE_PARTS = (LABEL, "join_key", "year", "port_name", "port_id", "disrupted")
WIDE_TEXT_PARTS = ("meta__industry_", "meta__country", "meta__iso3", "meta__region")
ALWAYS_CATEGORICAL = ("meta__country", "meta__industry_top1")
IDENTITY_PARTS = ("meta__", "country__", "iso3", "lat", "lon", "region", "un_locode")
UNKNOWN = "Unknown"


def feature_roles(panel: DataFrame, max_levels: int = 100) -> list[tuple[str, str]]:
    """(column, role) for every panel column: 'numeric', 'categorical' or 'excluded'.

    Distinct counts of the text columns come from one aggregate job.
    """
    text = [f.name for f in panel.schema.fields if isinstance(f.dataType, T.StringType)]
    text_cand = [c for c in text if not any(p in c for p in EXCLUDE_PARTS)]
    counts = {}
    if text_cand:
        row = panel.agg(*[F.countDistinct(c).alias(c) for c in text_cand]).collect()[0]
        counts = {c: row[c] for c in text_cand}
    roles = []
    for f in panel.schema.fields:
        c = f.name
        if any(p in c for p in EXCLUDE_PARTS):
            role = "excluded"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType):
            n = counts.get(c, 0)
            wide_ok = any(p in c for p in WIDE_TEXT_PARTS)
            if c in ALWAYS_CATEGORICAL or (n > 1 and (n < max_levels or wide_ok)):
                role = "categorical"
            else:
                role = "excluded"
        else:
            role = "excluded"
        roles.append((c, role))
    return roles


@dataclass
class Encoder:
    """Training statistics and the ordered feature list of the design matrix."""

    numeric: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    categories: dict[str, list[str]] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in sorted(self.categories):
            names += [f"{c}_{v}" for v in self.categories[c]]
        return names

    def value_exprs(self) -> list[Column]:
        out = []
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
            sd = self.stds[c] if self.stds[c] else 1.0
            out.append((x - F.lit(self.means[c])) / F.lit(sd))
        for c in sorted(self.categories):
            v = F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN))
            out += [F.when(v == F.lit(level), 1.0).otherwise(0.0) for level in self.categories[c]]
        return out

    def encode(self) -> Column:
        return F.array(*self.value_exprs()).alias("features")

    def stats_table(self, spark: SparkSession) -> DataFrame:
        rows = [("numeric", c, None, self.medians[c], self.means[c], self.stds[c]) for c in self.numeric]
        rows += [("categorical", c, v, None, None, None) for c in sorted(self.categories) for v in self.categories[c]]
        schema = "kind string, column string, level string, median double, mean double, std double"
        return spark.createDataFrame(rows, schema)

    def names_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(enumerate(self.feature_names)), "position int, feature string")

    @classmethod
    def from_stats(cls, stats: DataFrame) -> "Encoder":
        rows = stats.collect()
        numeric = [r["column"] for r in rows if r["kind"] == "numeric"]
        enc = cls(
            numeric=sorted(numeric),
            medians={r["column"]: r["median"] for r in rows if r["kind"] == "numeric"},
            means={r["column"]: r["mean"] for r in rows if r["kind"] == "numeric"},
            stds={r["column"]: r["std"] for r in rows if r["kind"] == "numeric"},
        )
        for r in rows:
            if r["kind"] == "categorical":
                enc.categories.setdefault(r["column"], []).append(r["level"])
        enc.categories = {k: sorted(v) for k, v in enc.categories.items()}
        return enc


def fit_encoder(train: DataFrame, numeric: list[str], categorical: list[str]) -> Encoder:
    """Training medians, then mean and population deviation of the imputed values; sorted categories."""
    numeric = sorted(numeric)
    medians = {c: m or 0.0 for c, m in exact_medians(train, numeric).items()}
    aggs = []
    for c in numeric:
        x = F.coalesce(F.col(c).cast("double"), F.lit(medians[c]))
        aggs += [F.avg(x).alias(f"m__{c}"), F.stddev_pop(x).alias(f"s__{c}")]
    st = train.agg(*aggs).collect()[0] if aggs else {}
    means = {c: float(st[f"m__{c}"] or 0.0) for c in numeric}
    stds = {c: float(st[f"s__{c}"] or 0.0) for c in numeric}
    cats: dict[str, list[str]] = {}
    if categorical:
        levels = train.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("c"), F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias("v")) for c in categorical])
            ).alias("cv")
        ).select("cv.c", "cv.v").distinct().collect()
        for r in levels:
            cats.setdefault(r["c"], []).append(r["v"])
        cats = {c: sorted(v) for c, v in cats.items()}
    return Encoder(numeric, medians, means, stds, cats)


def leak_flags(names: list[str]) -> list[bool]:
    """True (kept) unless the name marks the label: 'disrupted_flag', 'target_', or 'events__' with '_dis'."""
    out = []
    for n in names:
        leak = "disrupted_flag" in n or "target_" in n or ("events__" in n and "_dis" in n)
        out.append(not leak)
    return out


def label_correlations(design: DataFrame, positions: list[int]) -> DataFrame:
    """(position, correlation) of each feature with the label over the given rows.

    Pearson correlation from population moments; null when either side is
    constant.  Long form with partial aggregation per position.
    """
    pos_arr = F.array(*[F.lit(p) for p in positions]) if positions else F.array().cast("array<int>")
    long = design.select(F.col("label").cast("double").alias("y"), F.explode(pos_arr).alias("position"), "features").select(
        "position", "y", F.col("features")[F.col("position")].alias("x")
    )
    agg = long.groupBy("position").agg(
        F.covar_pop("x", "y").alias("cov"), F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy")
    )
    corr = F.when((F.col("sx") > 1e-12) & (F.col("sy") > 1e-12), F.col("cov") / (F.col("sx") * F.col("sy")))
    return agg.select(F.col("position").cast("int"), corr.alias("correlation"))


def class_weights(train: DataFrame, max_weight: float = 2.0, min_weight: float = 1.0) -> DataFrame:
    """(label, n, weight) with weight = n / (2 n_c) clipped to [min_weight, max_weight]."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    w = F.col("total") / (2.0 * F.col("n"))
    return attach_row(counts, train.agg(F.count(F.lit(1)).alias("total"))).select(
        F.col("label").cast("int"), "n", F.least(F.greatest(w, F.lit(min_weight)), F.lit(max_weight)).alias("weight")
    )


def hashed_uniform(*parts: Column) -> Column:
    """Uniform in [0, 1) from the first 8 hex digits of the MD5 of the '|'-joined parts."""
    text = F.concat_ws("|", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(2**32)


def select_positions(features: Column, positions: list[int]) -> Column:
    return F.array(*[features[p] for p in positions]) if positions else F.array().cast("array<double>")


def identity_dropout(train: DataFrame, model_names: list[str], rate: float = 0.5) -> DataFrame:
    """Zero identity-like features on the rows whose hashed uniform falls below ``rate``.

    Input rows carry ``join_key``, ``year`` and ``features`` already
    restricted to the model features.
    """
    identity = [any(p in n.lower() for p in IDENTITY_PARTS) for n in model_names]
    u = hashed_uniform(F.col("join_key"), F.col("year"), F.lit("dropout"))
    dropped = u < rate
    values = [F.lit(0.0) if hidden else F.col("features")[i] for i, hidden in enumerate(identity)]
    zeroed = F.array(*values) if values else F.array().cast("array<double>")
    return train.select(
        "join_key", "year", dropped.alias("dropped"), F.when(dropped, zeroed).otherwise(F.col("features")).alias("features"),
        *[c for c in train.columns if c not in ("join_key", "year", "features")],
    )


def feature_spreads(df: DataFrame, width: int) -> list[float]:
    """Population deviation of each array position (one row per position reaches the driver)."""
    if width == 0:
        return []
    found = df.select(F.posexplode("features").alias("position", "x")).groupBy("position").agg(F.stddev_pop("x").alias("s"))
    spreads = {r["position"]: r["s"] for r in found.collect()}
    # Twelve significant digits: the last bits of a distributed sum depend on partitioning.
    return [float(f"{float(spreads.get(i) or 0.0):.12g}") for i in range(width)]


def gaussian_jitter(df: DataFrame, width: int, level: float = 0.05, seed: int = 42, floor: float = 1e-4) -> DataFrame:
    """Add N(0, s_f) noise per value, s_f = level x deviation of f (``floor`` if that is 0).

    Normals come from Box-Muller on two uniforms hashed from (seed, key,
    year, position), so the result does not depend on partitioning.
    """
    spreads = feature_spreads(df, width)
    scale = F.array(*[F.lit(level * s if s > 0 else floor) for s in spreads]) if spreads else F.array().cast("array<double>")
    mask = (1 << 53) - 1

    def uniform(i, salt):
        h = F.xxhash64(F.lit(seed), F.col("join_key"), F.col("year"), i, F.lit(salt))
        return (h.bitwiseAND(F.lit(mask)).cast("double") + 0.5) / float(1 << 53)

    def noisy(x, i):
        z = F.sqrt(-2.0 * F.log(uniform(i, 1))) * F.cos(2.0 * math.pi * uniform(i, 2))
        return x + scale[i] * z

    return df.withColumn("features", F.transform("features", noisy))


def approx_medians(train: DataFrame, numeric: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median of each numeric column (rank error about n/accuracy), null when no values."""
    if not numeric:
        return train.sparkSession.createDataFrame([], "feature string, median double")
    row = train.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in numeric])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("median")) for c in numeric])
    return row.select(F.inline(pairs))
