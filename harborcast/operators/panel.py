"""The port-by-year panel: spine, assembly, filling, compression and label.

The heavy inputs (daily facts) are reduced to (join_key, year) roll-ups
before anything here runs, so the panel is ports x years.  Filling runs as
window functions partitioned by port; column statistics (maxima, medians)
are one aggregate pass each and reach the driver as a handful of scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborcast.functions.text import name_key
from harborcast.operators.entities import match_names
from harborcast.operators.ordering import exact_medians

GRAPH_MEASURES = ["degree", "closeness", "eccentricity_inv", "pagerank", "clustering"]
META_NUMERIC = ["meta__lat", "meta__lon", "meta__vessel_count_total", "meta__vessel_count_container"]
META_TEXT = ["meta__country", "meta__iso3", "meta__industry_top1", "meta__industry_top2", "meta__industry_top3"]
LABEL = "target_is_disrupted_in_year"
FLAG = "events__disrupted_flag"
CLIP_LOW, CLIP_HIGH = -1.0, 1e6
LOG_THRESHOLD = 100.0


def observed_keys(yearly: list[DataFrame]) -> DataFrame:
    """Distinct (join_key, year) pairs present in any yearly table."""
    out = None
    for df in yearly:
        part = df.select("join_key", F.col("year").cast("int").alias("year"))
        out = part if out is None else out.unionByName(part)
    return out


def panel_spine(yearly: list[DataFrame], master: DataFrame) -> DataFrame:
    """Every observed port x every year from the smallest to the largest observed year.

    The year bounds are a one-row aggregate joined on a constant key, so the
    spine is built without a Cartesian product and without a driver round trip.
    """
    keys = observed_keys(yearly)
    ports = keys.select("join_key").distinct().withColumn("_one", F.lit(1))
    bounds = keys.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).withColumn("_one", F.lit(1))
    grid = ports.join(F.broadcast(bounds), "_one").select(
        "join_key", F.explode(F.sequence("lo", "hi")).alias("year")
    )
    names = master.select("join_key", "port_name")
    return grid.join(names, "join_key", "left").select("join_key", F.col("year").cast("int"), "port_name")


def attach_graph_features(master: DataFrame, net: DataFrame, substring_match: bool = True) -> DataFrame:
    """Network measures of each port's country (``network__*``), 0 when unmatched.

    Nodes sharing a lower-cased name are averaged; the port's country text
    matches an equal node name first, else the smallest containing one.
    """
    nodes = net.groupBy(name_key("country_name").alias("node_key")).agg(
        *[F.avg(f"net_{m}").alias(f"net_{m}") for m in GRAPH_MEASURES]
    )
    ports = master.select("join_key", name_key("country").alias("c"))
    matched = match_names(ports.where(F.col("c").isNotNull()), "c", nodes, "node_key", substring=substring_match)
    joined = ports.join(matched, "c", "left").join(nodes, "node_key", "left")
    return joined.select(
        "join_key",
        *[F.coalesce(F.col(f"net_{m}"), F.lit(0.0)).cast("double").alias(f"network__{m}") for m in GRAPH_MEASURES],
    )


def assemble_panel(spine: DataFrame, yearly: list[DataFrame], graph: DataFrame | None, master: DataFrame) -> DataFrame:
    """Left-join the yearly tables, the graph features and ``meta__*`` master attributes onto the spine."""
    panel = spine
    for df in yearly:
        panel = panel.join(df, ["join_key", "year"], "left")
    if graph is not None:
        panel = panel.join(graph, "join_key", "left")
    meta = master.select(
        "join_key",
        F.col("country").alias("meta__country"),
        F.col("iso3").alias("meta__iso3"),
        F.col("lat").cast("double").alias("meta__lat"),
        F.col("lon").cast("double").alias("meta__lon"),
        F.col("vessel_count_total").cast("double").alias("meta__vessel_count_total"),
        F.col("vessel_count_container").cast("double").alias("meta__vessel_count_container"),
        F.col("industry_top1").alias("meta__industry_top1"),
        F.col("industry_top2").alias("meta__industry_top2"),
        F.col("industry_top3").alias("meta__industry_top3"),
    )
    return panel.join(meta, "join_key", "left")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def fill_panel(panel: DataFrame) -> DataFrame:
    """Forward/backward fill of static columns and forward fill of dynamic ones, within each port.

    Static (``meta__`` numeric) columns: forward, then backward fill.
    Dynamic numeric columns (not ``year``, not ``disrupted``): forward fill,
    then 0.  One window partitioned by port, ordered by year.  The event flag
    is never filled from other years: null becomes 0.  The label is derived from it.
    """
    num = numeric_columns(panel)
    static = [c for c in num if c.startswith("meta__")]
    dynamic = [c for c in num if c != "year" and "disrupted" not in c and c not in static]
    past = Window.partitionBy("join_key").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    future = Window.partitionBy("join_key").orderBy("year").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    out = []
    for c in panel.columns:
        if c in static:
            out.append(F.coalesce(F.last(c, True).over(past), F.first(c, True).over(future)).alias(c))
        elif c in dynamic:
            out.append(F.coalesce(F.last(c, True).over(past), F.lit(0.0)).cast("double").alias(c))
        elif c == FLAG:
            out.append(F.coalesce(F.col(c), F.lit(0)).alias(c))  # a year without a recorded event is not disrupted
        else:
            out.append(F.col(c))
    label = F.when(F.col(FLAG) == 1, 1).otherwise(0).alias(LABEL) if FLAG in panel.columns else F.lit(0).alias(LABEL)
    return panel.select(*out, label)


def finish_panel(filled: DataFrame) -> DataFrame:
    """Static medians, log compression, clipping and final imputation of a filled panel.

    * static numeric columns still null take the panel median;
    * a dynamic column whose panel maximum exceeds 100 becomes ``ln(1+x)``
      (``x = -1`` gives 0; ``x < -1`` is undefined and gives null);
    * numeric columns except ``year`` and ``disrupted`` ones clip to [-1, 1e6];
    * remaining numeric nulls take the column median (0 if all null), text
      nulls become ``'Unknown'``.

    The statistics are aggregate passes that return one scalar per column.
    """
    num = numeric_columns(filled)
    static = [c for c in num if c.startswith("meta__")]
    dynamic = [c for c in num if c != "year" and "disrupted" not in c and c not in static and c != LABEL]
    static_medians = exact_medians(filled, static)
    largest = filled.agg(F.count(F.lit(1)), *[F.max(c).alias(c) for c in dynamic]).first()
    cols = []
    for c in filled.columns:
        x = F.col(c)
        if c in static:
            med = static_medians[c]
            x = F.coalesce(x, F.lit(med).cast("double")) if med is not None else x
        if c in dynamic:
            mx = largest[c]
            if mx is not None and mx > LOG_THRESHOLD:
                x = F.when(x > -1.0, F.log1p(x)).when(x == -1.0, F.lit(0.0))
        if c in static or c in dynamic:
            x = F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(CLIP_LOW)), F.lit(CLIP_HIGH)))
        cols.append(x.alias(c))
    shaped = filled.select(*cols)
    to_impute = [c for c in num if c not in ("year", LABEL)]
    meds = exact_medians(shaped, to_impute)
    final = []
    for f in shaped.schema.fields:
        c = f.name
        if c in to_impute:
            med = meds.get(c)
            fill = F.lit(0.0 if med is None else float(med))
            final.append(F.coalesce(F.col(c), fill.cast(f.dataType)).alias(c))
        elif isinstance(f.dataType, T.StringType) and c not in ("join_key",):
            final.append(F.coalesce(F.col(c), F.lit("Unknown")).alias(c))
        else:
            final.append(F.col(c))
    return shaped.select(*final)


LAGGED = ("events__n_events_dis", "events__n_events_pe", "events__n_events", FLAG, "piracy__n_incidents")


def lag_panel(panel: DataFrame) -> DataFrame:
    """The finished panel with each port's event and incident counts of the year before, 0 in the first year."""
    by_year = Window.partitionBy("join_key").orderBy("year")
    return panel.select(*[F.lag(c, 1, 0).over(by_year).cast(panel.schema[c].dataType).alias(c) if c in LAGGED else F.col(c) for c in panel.columns])


def panel_coverage(sources: dict[str, DataFrame]) -> DataFrame:
    """Distinct ports, year range and row count per named yearly source (zeros for empty sources)."""
    out = None
    for name, df in sources.items():
        part = df.agg(
            F.countDistinct("join_key").alias("n_ports"),
            F.min("year").cast("int").alias("min_year"),
            F.max("year").cast("int").alias("max_year"),
            F.count(F.lit(1)).alias("n_rows"),
        ).select(F.lit(name).alias("source"), "n_ports", "min_year", "max_year", "n_rows")
        out = part if out is None else out.unionByName(part)
    return out
