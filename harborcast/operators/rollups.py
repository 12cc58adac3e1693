"""Roll daily and quarterly facts up to (join_key, year).

All roll-ups are hash aggregates keyed by ``(join_key, year)``: Spark
pre-aggregates inside each map task before the shuffle, so a port that
holds a third of all rows costs one partial row per task, not a hot
reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.functions.dates import parse_date_text
from harborcast.functions.text import name_key, strip_ws
from harborcast.operators.entities import match_names, resolve_by_id, resolve_by_name

ACTIVITY_MEASURES = [
    "vessel_calls_container",
    "vessel_calls_dry_bulk",
    "vessel_calls_general_cargo",
    "vessel_calls_roro",
    "vessel_calls_tanker",
    "vessel_calls_cargo",
    "vessel_calls_total",
    "import_volume_total_tonnes",
    "export_volume_total_tonnes",
    "total_trade_volume_tonnes",
    "import_export_ratio",
    "avg_cargo_per_call_tonnes",
]
TRANSIT_MEASURES = ["capacity_total", "avg_capacity_per_call", "vessel_calls_total"]


def yearly_parts(daily: DataFrame, measures: list[str]) -> DataFrame:
    """Sum and number of values of each measure per port id and year; rows without a date are dropped.

    They are dropped as whole groups: a filter on the rows would parse every date twice.
    """
    parts = [F.count("date").alias("_dated")]
    for m in measures:
        v = F.col(m).cast("double")
        parts += [F.sum(v).alias(f"_sum_{m}"), F.count(v).alias(f"_n_{m}")]
    years = daily.groupBy(strip_ws(F.col("port_id")).alias("port_id"), F.year("date").alias("year")).agg(*parts)
    return years.where(F.col("_dated") > 0).drop("_dated")


def resolve_parts(years: DataFrame, master: DataFrame, prefix: str, measures: list[str]) -> DataFrame:
    """Sums and means per (join_key, year) from ``yearly_parts``, under the ports' names of today."""
    out = []
    for m in measures:
        total, n = F.sum(f"_sum_{m}"), F.sum(f"_n_{m}")
        out.append(F.coalesce(total, F.lit(0.0)).alias(f"{prefix}__{m}__sum"))
        out.append(F.when(n > 0, total / n).alias(f"{prefix}__{m}__mean"))
    return resolve_by_id(years, master, "port_id").groupBy("join_key", "year").agg(*out)


def yearly_sum_mean(daily: DataFrame, master: DataFrame, prefix: str, measures: list[str]) -> DataFrame:
    """Sum and mean of measures per (join_key, year of date); rows without a date are dropped.

    Days are added up by port id and year before ids are resolved, so only
    port-years are joined, never daily rows.
    """
    return resolve_parts(yearly_parts(daily, measures), master, prefix, measures)


def activity_yearly(daily: DataFrame, master: DataFrame) -> DataFrame:
    """Daily port activity (cleaned) to port-year sums and means of the twelve measures."""
    return yearly_sum_mean(daily, master, "activity", ACTIVITY_MEASURES)


def transit_yearly(transits: DataFrame, master: DataFrame) -> DataFrame:
    """Daily chokepoint transits (cleaned) to entity-year sums and means."""
    return yearly_sum_mean(transits, master, "chokepoints", TRANSIT_MEASURES)


def port_index_yearly(port_index: DataFrame, master: DataFrame) -> DataFrame:
    """Mean quarterly port connectivity index per port and year.

    The port name is the label text after its last comma, without double
    quotes, trimmed and lower-cased.
    """
    label_name = F.lower(strip_ws(F.regexp_replace(F.substring_index(F.col("port_name"), ",", -1), '"', "")))
    resolved = resolve_by_name(port_index, master, label_name)
    return resolved.groupBy("join_key", "year").agg(F.avg("plsci_index").alias("plsci__plsci_index"))


def incidents_yearly(incidents: DataFrame, master: DataFrame) -> DataFrame:
    """Count of incidents whose whole location text names a port, per port and year."""
    dated = incidents.where(F.col("date").isNotNull())
    resolved = resolve_by_name(dated, master, name_key("location_desc"))
    return resolved.groupBy("join_key", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("piracy__n_incidents"))


def traffic_yearly(traffic: DataFrame, master: DataFrame) -> DataFrame:
    """Containers reported per port and year, from ``portname``, ``date`` (any known layout) and ``container_teu``.

    Reports are added up by name and year before names are resolved; ports
    sharing a name are one port.
    """
    years = traffic.select(name_key("portname").alias("_name"), F.year(parse_date_text("date")).alias("year"), "container_teu")
    sums = years.where(F.col("year").isNotNull()).groupBy("_name", "year").agg(F.sum("container_teu").alias("teu"))
    return resolve_by_name(sums, master, F.col("_name")).select("join_key", "year", F.coalesce("teu", F.lit(0.0)).alias("port_traffic__container_teu_sum"))


def _latest(value: str, *order: str):
    """Latest non-null value by the order columns; remaining ties take the greatest value."""
    v = F.col(value)
    return F.max(F.when(v.isNotNull(), F.struct(*[F.col(o) for o in order], v.alias("v"))))["v"]


def country_yearly_last(country_index: DataFrame | None, wide: DataFrame | None, bilateral: DataFrame | None) -> DataFrame:
    """One row per (country_key, year) with the latest lsci index, traffic and bilateral index."""
    parts = []
    if country_index is not None:
        parts.append(
            country_index.groupBy(name_key("country_name").alias("country_key"), "year")
            .agg(_latest("lsci_index", "quarter_date").alias("lsci_index"))
        )
    if wide is not None:
        parts.append(
            wide.withColumn("ct", F.col("container_traffic").cast("double"))
            .groupBy(name_key("country_name").alias("country_key"), "year")
            .agg(F.max("ct").alias("container_traffic"))
        )
    if bilateral is not None:
        parts.append(
            bilateral.groupBy(name_key("from_country").alias("country_key"), "year")
            .agg(_latest("connectivity_index", "period", "to_country").alias("connectivity_index"))
        )
    out = None
    for p in parts:
        out = p if out is None else out.join(p, ["country_key", "year"], "full")
    for c in ("lsci_index", "container_traffic", "connectivity_index"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select("country_key", F.col("year").cast("int"), "lsci_index", "container_traffic", "connectivity_index")


def country_fanout(country_year: DataFrame, master: DataFrame, substring_match: bool = True) -> DataFrame:
    """Copy each country's yearly measures to its ports as ``country__*``.

    A port's country text (trimmed, lower-cased) matches the equal key,
    else the smallest key where either contains the other.  Matching runs
    on distinct country texts, so its cost follows the number of countries.
    """
    ports = master.where(F.col("country").isNotNull()).select("join_key", name_key("country").alias("c"))
    keys = country_year.select("country_key").distinct()
    matched = match_names(ports, "c", keys, "country_key", substring=substring_match)
    return (
        ports.join(matched, "c")
        .join(country_year, "country_key")
        .select(
            "join_key",
            "year",
            F.col("lsci_index").alias("country__lsci_index"),
            F.col("container_traffic").alias("country__container_traffic"),
            F.col("connectivity_index").alias("country__connectivity_index"),
        )
    )
