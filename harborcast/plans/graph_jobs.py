"""Connectivity-graph jobs over the cleaned bilateral index."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import graph, panel
from harborcast.plans.workspace import Workspace
from harborcast.sources.tables import materialize


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return Workspace.of(spark, base).directed_edges()


def graph_edges(spark, base):
    """Undirected view (a <= b) of the weighted directed country graph."""
    return graph.undirected_edges(_edges(spark, base))


def largest_component(spark, base):
    return graph.largest_component(_edges(spark, base))


def weighted_degree(spark, base):
    return _part(spark, base, "degree")


def _part(spark, base, name):
    return Workspace.of(spark, base).graph_parts([name])[name]


def pagerank(spark, base):
    return _part(spark, base, "rank")


def closeness(spark, base):
    return _part(spark, base, "ce").select("node", "closeness")


def sampled_closeness(spark, base):
    return graph.sampled_closeness(_edges(spark, base))


def inverse_eccentricity(spark, base):
    return _part(spark, base, "ce").select("node", "score")


def weighted_clustering(spark, base):
    return _part(spark, base, "clustering").withColumnRenamed("clustering", "coefficient")


def louvain_communities(spark, base):
    return _part(spark, base, "community")


def network_features(spark, base):
    """Per-country measures, written once (skipped when already complete) and read back."""
    return Workspace.of(spark, base).network_features()


def network_features_yearly(spark: SparkSession, base: str) -> DataFrame:
    """Each port's network measures for every year, from that year's connectivity alone."""
    ws = Workspace.of(spark, base)

    def build() -> DataFrame:
        bilateral, master = ws.cleaned("clean_bilateral_index"), ws.master()
        edges = bilateral.groupBy("year", F.col("from_country").alias("src"), F.col("to_country").alias("dst")).agg(F.avg("connectivity_index").alias("weight"))
        edges = materialize(edges.where(F.col("weight") > 0), "yearly_edges")
        years = [r.year for r in edges.select("year").distinct().orderBy("year").collect()]

        def one_year(year: int) -> DataFrame:
            measures = graph.network_features(edges.where(F.col("year") == year).drop("year"), with_communities=False)
            return panel.attach_graph_features(master, measures).select("join_key", F.lit(year).cast("int").alias("year"), *[f"network__{m}" for m in panel.GRAPH_MEASURES])

        # Years are independent, and each runs many small jobs: overlap them.
        with ThreadPoolExecutor(max_workers=4) as pool:
            found = list(pool.map(one_year, years))
        if not found:
            raise ValueError("the connectivity graph has no edges")
        return reduce(DataFrame.unionByName, found)

    return ws.stored("network_features_yearly", build)
