"""Entity master and key resolution.

Ports are identified by ``join_key``: the trimmed, lower-cased port name.
Fact tables resolve to it by port id or by name through equi-joins against
small de-duplicated lookups; Spark broadcasts a lookup only when its
measured size is under the broadcast threshold and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborcast.functions.text import name_key, strip_ws

MASTER_COLUMNS = [
    ("port_name", "string"),
    ("port_id", "string"),
    ("country", "string"),
    ("iso3", "string"),
    ("lat", "double"),
    ("lon", "double"),
    ("vessel_count_total", "int"),
    ("vessel_count_container", "int"),
    ("industry_top1", "string"),
    ("industry_top2", "string"),
    ("industry_top3", "string"),
]


def _candidates(df: DataFrame, priority: int, mapping: dict[str, Column | None]) -> DataFrame:
    cols = [F.lit(priority).alias("priority")]
    for name, dtype in MASTER_COLUMNS:
        expr = mapping.get(name)
        cols.append((expr if expr is not None else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def port_master(registry: DataFrame | None, gazetteer: DataFrame | None, chokepoints: DataFrame | None) -> DataFrame:
    """One row per port name key from registry (1), gazetteer (2) and chokepoints (3).

    Inputs are the cleaned tables.  Per ``join_key`` the candidate with the
    smallest priority, then the smallest ``port_id``, wins and keeps its
    whole row; ports sharing a name collapse to one entity.  The choice is a
    ``min`` over a struct, so it aggregates partially before the shuffle.
    """
    parts = []
    if registry is not None:
        parts.append(_candidates(registry, 1, {
            "port_name": F.col("portname"), "port_id": F.col("portid"), "country": F.col("country"),
            "iso3": F.col("iso3"), "lat": F.col("lat"), "lon": F.col("lon"),
            "vessel_count_total": F.col("vessel_count_total"),
            "vessel_count_container": F.col("vessel_count_container"),
            "industry_top1": F.col("industry_top1"), "industry_top2": F.col("industry_top2"),
            "industry_top3": F.col("industry_top3"),
        }))
    if gazetteer is not None:
        parts.append(_candidates(gazetteer, 2, {
            "port_name": F.col("port_name"), "port_id": F.col("location_code"),
            "iso3": F.col("country_code"), "lat": F.col("lat"), "lon": F.col("lon"),
        }))
    if chokepoints is not None:
        parts.append(_candidates(chokepoints, 3, {
            "port_name": F.col("port_name"), "port_id": F.col("port_id"), "lat": F.col("lat"),
            "lon": F.col("lon"), "vessel_count_total": F.col("vessel_count_total"),
            "industry_top1": F.col("industry_top1"), "industry_top2": F.col("industry_top2"),
            "industry_top3": F.col("industry_top3"),
        }))
    if not parts:
        raise ValueError("port_master needs at least one of registry, gazetteer or chokepoints")
    cands = reduce(DataFrame.unionByName, parts).where(F.col("port_name").isNotNull())
    cands = cands.withColumn("join_key", name_key("port_name"))
    order = ["priority", "port_id"] + [n for n, _ in MASTER_COLUMNS if n != "port_id"]
    best = cands.groupBy("join_key").agg(F.min(F.struct(*order)).alias("b"))
    return best.select("join_key", *[F.col(f"b.{n}").alias(n) for n, _ in MASTER_COLUMNS])


def id_lookup(master: DataFrame) -> DataFrame:
    """``port_id -> join_key``; an id held by several entities maps to the smallest key."""
    return master.where(F.col("port_id").isNotNull()).groupBy("port_id").agg(F.min("join_key").alias("join_key"))


def resolve_by_id(facts: DataFrame, master: DataFrame, id_col: str = "port_id") -> DataFrame:
    """Inner-join facts to the master by trimmed, case-sensitive port id; adds ``join_key``."""
    ids = id_lookup(master).withColumnRenamed("port_id", "_pid")
    return facts.join(ids, strip_ws(F.col(id_col)) == F.col("_pid"), "inner").drop("_pid")


def resolve_by_name(facts: DataFrame, master: DataFrame, name_expr: Column) -> DataFrame:
    """Inner-join facts whose name expression equals a master ``join_key``."""
    keys = master.select(F.col("join_key").alias("_jk"))
    return facts.join(keys, name_expr == F.col("_jk"), "inner").withColumnRenamed("_jk", "join_key")


def _substrings(c: str) -> Column:
    return F.when(
        F.length(F.col(c)) > 0,
        F.array_distinct(
            F.flatten(
                F.expr(
                    f"transform(sequence(1, length({c})), i -> "
                    f"transform(sequence(i, length({c})), j -> substring({c}, i, j - i + 1)))"
                )
            )
        ),
    )


def containment_pairs(left: DataFrame, lcol: str, right: DataFrame, rcol: str, either: bool = True) -> DataFrame:
    """Pairs of distinct names where the left contains the right (or either contains the other).

    An exact substring join without comparing every pair: each name is
    expanded into its distinct substrings (quadratic in the name's length,
    not in the number of names) and equi-joined with the other side's full
    names.
    """
    lv = left.select(F.col(lcol).alias("l")).where(F.col("l").isNotNull()).distinct()
    rv = right.select(F.col(rcol).alias("r")).where(F.col("r").isNotNull()).distinct()
    l_sub = lv.select("l", F.explode(_substrings("l")).alias("s"))
    pairs = l_sub.join(rv, F.col("s") == F.col("r")).select("l", "r")
    if either:
        r_sub = rv.select("r", F.explode(_substrings("r")).alias("s"))
        pairs = pairs.unionByName(r_sub.join(lv, F.col("s") == F.col("l")).select("l", "r"))
    return pairs.distinct()


def match_names(names: DataFrame, name_col: str, keys: DataFrame, key_col: str, substring: bool = True) -> DataFrame:
    """Match each distinct name to one key: equal first, else the smallest key where one contains the other.

    Returns ``(name, key)``; names with no match are absent.
    """
    n = names.select(F.col(name_col).alias("l")).where(F.col("l").isNotNull()).distinct()
    k = keys.select(F.col(key_col).alias("r")).where(F.col("r").isNotNull()).distinct()
    exact = n.join(k, F.col("l") == F.col("r")).select("l", F.lit(0).alias("rank"), "r")
    cands = exact
    if substring:
        loose = containment_pairs(n, "l", k, "r", either=True).select("l", F.lit(1).alias("rank"), "r")
        cands = cands.unionByName(loose)
    best = cands.groupBy("l").agg(F.min(F.struct("rank", "r")).alias("b"))
    return best.select(F.col("l").alias(name_col), F.col("b.r").alias(key_col))
