"""Entity resolution, yearly roll-ups and the port-by-year panel as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import events, panel
from harborcast.operators.clean import clean_disruptions
from harborcast.plans.workspace import Workspace
import uuid

from harborcast.sources.tables import list_dir, table_complete, write_table


def _need(df, what):
    if df is None:
        raise FileNotFoundError(f"{what}: its source table is missing")
    return df


def port_master(spark: SparkSession, base: str) -> DataFrame:
    """One entity row per port name key (registry, then gazetteer, then chokepoints)."""
    return Workspace.of(spark, base).master()


def activity_yearly(spark, base):
    return _need(Workspace.of(spark, base).activity_yearly(), "activity_yearly")


def transit_yearly(spark, base):
    return _need(Workspace.of(spark, base).transit_yearly(), "transit_yearly")


def port_index_yearly(spark, base):
    return _need(Workspace.of(spark, base).port_index_yearly(), "port_index_yearly")


def incidents_yearly(spark, base):
    return _need(Workspace.of(spark, base).incidents_yearly(), "incidents_yearly")


def explode_event_ports(spark, base):
    return _need(Workspace.of(spark, base).event_ports(), "explode_event_ports")


def expand_event_years(spark, base):
    return _need(Workspace.of(spark, base).event_years(), "expand_event_years")


def events_yearly(spark, base):
    return _need(Workspace.of(spark, base).events_yearly(), "events_yearly")


def country_yearly_last(spark, base):
    return _need(Workspace.of(spark, base).country_year(), "country_yearly_last")


def country_fanout(spark, base):
    return _need(Workspace.of(spark, base).country_fanout(), "country_fanout")


def attach_graph_features(spark, base):
    return Workspace.of(spark, base).graph_features()


def panel_spine(spark, base):
    return Workspace.of(spark, base).spine()


def port_year_panel(spark: SparkSession, base: str) -> DataFrame:
    """The finished panel, written partitioned by year and read back."""
    return Workspace.of(spark, base).panel()


def lagged_feature_panel(spark: SparkSession, base: str) -> DataFrame:
    """The panel for models that must not see a year's own events."""
    return panel.lag_panel(Workspace.of(spark, base).panel())


def panel_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Ports, year range and rows of every yearly source and of the finished panel."""
    ws = Workspace.of(spark, base)
    empty = spark.createDataFrame([], "join_key string, year int")
    sources = {
        "activity": ws.activity_yearly(),
        "chokepoints": ws.transit_yearly(),
        "plsci": ws.port_index_yearly(),
        "piracy": ws.incidents_yearly(),
        "events": ws.events_yearly(),
        "country": ws.country_fanout(),
        "panel": ws.panel(),
    }
    return panel.panel_coverage({k: (v if v is not None else empty) for k, v in sources.items()})


def event_latest_versions(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Upsert edited disruption events into a table holding the latest version per event id.

    Without Delta's MERGE, the upsert is a union of the current table and
    the new rows, reduced to the latest version per key, written as a new
    version folder (older versions are kept, never deleted); the newest
    complete version is the table.  Re-running
    with the same or older rows yields the same content.
    """
    ws = Workspace.of(spark, base)
    updates = clean_disruptions(ws.src.require("disruption_events"), keep_edit_time=True)
    path = (table_path or ws.lasting("event_latest_versions")).rstrip("/")
    return upsert_latest(spark, path, updates.select("event_id", "object_id", "event_type", "from_date", "to_date", "affectedports", "edit_time"))


def upsert_latest(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Merge rows into the versioned table at ``path`` keeping the latest row per ``event_id``."""
    versions = []
    for name in list_dir(spark, path):
        parts = name.split("-")
        if len(parts) == 3 and parts[0] == "version" and table_complete(spark, f"{path}/{name}"):
            versions.append((int(parts[1]), name))
    current = max(versions) if versions else None
    merged = updates
    if current:
        merged = spark.read.parquet(f"{path}/{current[1]}").unionByName(updates)
    latest = events.latest_event_versions(merged)
    number = (current[0] if current else 0) + 1
    nxt = f"{path}/version-{number:09d}-{uuid.uuid4().hex[:12]}"
    write_table(latest, nxt)
    return spark.read.parquet(nxt)
