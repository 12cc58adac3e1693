"""Running totals, ranks and exact quantiles over an ordered table, without a one-task window.

A window per model (or over a whole table) puts every row of the group in one
task.  Here rows are range-partitioned by group and by the whole sort key, so
that rows with equal first values are split, too.  The placed rows are written,
which fixes each row's partition; every partition gets running totals of its
own, and those of the partitions before are added from a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harborcast.sources.tables import materialize


def prefix_totals(df: DataFrame, groups: list[str], order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Adds inclusive running totals ``sums`` in ``order`` within each group, one column per key.

    Group columns hold no nulls.  Rows that are equal in the whole order get
    their totals in any order.
    """
    values = df.withColumns({f"_v_{name}": expr for name, expr in sums.items()})
    placed = materialize(values.repartitionByRange(*map(F.col, groups), *order).withColumn("_part", F.spark_partition_id()), "ordered")
    keys = [*groups, "_part"]
    totals = placed.groupBy(*keys).agg(*[F.sum(f"_v_{name}").alias(name) for name in sums])
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_o_{name}") for name in sums])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.join(offsets, keys).withColumns({name: F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(within) for name in sums})
    return running.drop("_part", *[f"_{kind}_{name}" for name in sums for kind in "vo"])


def exact_quantiles(df: DataFrame, group: str, value: str, shares: list[float]) -> DataFrame:
    """(group, quantiles): linearly interpolated quantiles of the non-null values, found by rank."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).cast("double").alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_totals(counts, [group], [F.col("_x")], {"_upto": F.col("_n")})
    joined = ranked.join(ranked.groupBy(group).agg(F.max("_upto").alias("_all")), group)

    def at(place: Column) -> Column:
        """The value at a place counted from 0."""
        return F.min(F.when(F.col("_upto") > place, F.col("_x")))

    found, parts = [], []
    for i, share in enumerate(shares):
        place = share * (F.col("_all") - 1)
        found += [at(F.floor(place)).alias(f"_low{i}"), at(F.ceil(place)).alias(f"_high{i}"), F.max(place - F.floor(place)).alias(f"_by{i}")]
        parts.append(F.col(f"_low{i}") * (1 - F.col(f"_by{i}")) + F.col(f"_high{i}") * F.col(f"_by{i}"))
    return joined.groupBy(group).agg(*found).select(group, F.array(*parts).alias("quantiles"))


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """The median of each numeric column; None where all values are null."""
    if not columns:
        return {}
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
    found = exact_quantiles(df.select(F.inline(F.array(*pairs))), "column", "value", [0.5])
    return dict.fromkeys(columns) | {r["column"]: r["quantiles"][0] for r in found.collect()}
