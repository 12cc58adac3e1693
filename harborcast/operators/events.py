"""Disruption events: affected-port lists, interval expansion, yearly counts, latest versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.functions.text import name_key, strip_ws
from harborcast.operators.entities import id_lookup


def explode_event_ports(disruptions: DataFrame, master: DataFrame) -> DataFrame:
    """One row per disruption row and resolved listed port.

    The list splits on ``;`` and ``,``; each trimmed token resolves by exact
    port id, else by lower-cased name key.  Unresolved tokens give no row and
    a port listed twice gives two rows.
    """
    tokens = disruptions.select(
        "object_id", "event_id", "from_date", "to_date",
        F.explode(F.split(F.col("affectedports"), "[;,]")).alias("tok"),
    ).withColumn("tok", strip_ws("tok"))
    by_id = id_lookup(master).select(F.col("port_id").alias("_id"), F.col("join_key").alias("_k_id"))
    by_name = master.select(F.col("join_key").alias("_k_name"))
    resolved = (
        tokens.join(by_id, F.col("tok") == F.col("_id"), "left")
        .join(by_name, F.lower(F.col("tok")) == F.col("_k_name"), "left")
        .withColumn("join_key", F.coalesce("_k_id", "_k_name"))
        .where(F.col("join_key").isNotNull())
    )
    return resolved.select("object_id", "event_id", "join_key", "from_date", "to_date")


def expand_event_years(intervals: DataFrame, keep: tuple[str, ...] = ("object_id", "event_id", "join_key")) -> DataFrame:
    """One row per interval and calendar year touched.

    A missing end copies the start and vice versa; both missing drops the
    row, as does an end before the start.
    """
    start = F.coalesce("from_date", "to_date")
    end = F.coalesce("to_date", "from_date")
    valid = intervals.where(start.isNotNull() & (end >= start))
    return valid.select(*keep, F.explode(F.sequence(F.year(start), F.year(end))).alias("year"))


def resolve_event_links(links: DataFrame, master: DataFrame) -> DataFrame:
    """Event-port links resolved by name key, or by port id only when the name is null."""
    by_name = master.select(F.col("join_key").alias("_k_name"))
    by_id = id_lookup(master).select(F.col("port_id").alias("_id"), F.col("join_key").alias("_k_id"))
    named = links.where(F.col("port_name").isNotNull()).join(by_name, name_key("port_name") == F.col("_k_name"))
    named = named.withColumnRenamed("_k_name", "join_key")
    unnamed = links.where(F.col("port_name").isNull()).join(by_id, strip_ws("port_id") == F.col("_id"))
    unnamed = unnamed.withColumnRenamed("_k_id", "join_key").drop("_id")
    return named.unionByName(unnamed)


def events_yearly(event_years: DataFrame, links: DataFrame | None, master: DataFrame) -> DataFrame:
    """Event counts per port and year from the event list (``dis``) and the link table (``pe``)."""
    dis = event_years.groupBy("join_key", "year").agg(F.count(F.lit(1)).alias("events__n_events_dis"))
    if links is not None:
        pe_years = expand_event_years(resolve_event_links(links, master), keep=("object_id", "event_id", "join_key"))
        pe = pe_years.groupBy("join_key", "year").agg(F.count(F.lit(1)).alias("events__n_events_pe"))
        both = dis.join(pe, ["join_key", "year"], "full")
    else:
        both = dis.withColumn("events__n_events_pe", F.lit(None).cast("bigint"))
    d = F.coalesce(F.col("events__n_events_dis"), F.lit(0)).cast("bigint")
    p = F.coalesce(F.col("events__n_events_pe"), F.lit(0)).cast("bigint")
    return both.select(
        "join_key",
        F.col("year").cast("int"),
        d.alias("events__n_events_dis"),
        p.alias("events__n_events_pe"),
        (d + p).alias("events__n_events"),
        F.lit(1).alias("events__disrupted_flag"),
    )


def latest_event_versions(events: DataFrame) -> DataFrame:
    """Keep the row with the greatest edit time (then object id) for each event id."""
    order = F.struct("edit_time", "object_id", "event_type", "from_date", "to_date", "affectedports")
    best = events.groupBy("event_id").agg(F.max(order).alias("b"))
    return best.select(
        "event_id",
        F.col("b.object_id").alias("object_id"),
        F.col("b.event_type").alias("event_type"),
        F.col("b.from_date").alias("from_date"),
        F.col("b.to_date").alias("to_date"),
        F.col("b.affectedports").alias("affectedports"),
        F.col("b.edit_time").alias("edit_time"),
    )
