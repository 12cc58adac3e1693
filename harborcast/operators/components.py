"""Connected components of a graph of any size, by random contraction.

Every round each node points to the neighbour (or itself) that comes first in
a random order drawn anew for the round; nodes with the same target merge.  A
chain of a million nodes needs some thirty rounds, however its ids are laid
out.  Each round is one aggregate and two joins on what is left of the graph,
written to the checkpoint folder, and rounds go on until no edge is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that an edge links to another; a component is named by its smallest node.

    Direction and repeated edges don't matter; edges from a node to itself and
    edges with a null end are left out.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    left = edges.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint()
    steps: list[DataFrame] = []
    while not left.isEmpty():
        order = lambda c, turn=len(steps): F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("n"))
        ends = left.select(F.explode(F.array("u", "v")).alias("node"), F.least(order("u"), order("v")).alias("first"))
        step = ends.groupBy("node").agg(F.min("first").alias("first")).select("node", F.col("first.n").alias("parent")).checkpoint()
        steps.append(step)
        left = (
            left.join(step.select(F.col("node").alias("u"), F.col("parent").alias("pu")), "u")
            .join(step.select(F.col("node").alias("v"), F.col("parent").alias("pv")), "v")
            .where("pu <> pv")
            .select(F.least("pu", "pv").alias("u"), F.greatest("pu", "pv").alias("v"))
            .distinct()
            .checkpoint()
        )
    if not steps:
        return left.select(F.col("u").alias("node"), F.col("v").alias("component"))
    # Follow the parents from the last round back to the first.
    roots = steps[-1].select("node", F.col("parent").alias("root"))
    for step in reversed(steps[:-1]):
        further = roots.select(F.col("node").alias("parent"), F.col("root").alias("far"))
        roots = step.join(further, "parent", "left").select("node", F.coalesce("far", "parent").alias("root")).checkpoint()
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(names, "root").select("node", "component")
