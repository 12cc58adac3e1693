"""Derived tables of one raw-source folder, built lazily and at most once per session.

Cheap projections (cleaned tables, roll-ups) stay lazy so Catalyst can
fuse them into each consumer's plan.  Stages that many jobs reuse or that
come out of iterative loops (graph features, the panel, the design matrix)
are written once under the shared checkpoint folder and read back, which
cuts their lineage and survives executor loss.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import clean, entities, events, graph, panel, rollups
from harborcast.session import code_fingerprint, work_path
from harborcast.sources.tables import SOURCE_TABLES, SourceSet, read_or_write

_LOCK = threading.Lock()
_WORKSPACES: dict[tuple[int, str], "Workspace"] = {}


class Workspace:
    """Lazy, memoised access to every derived table of one source folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.src = SourceSet(spark, self.base)
        self._memo: dict[str, object] = {}
        # An optional tag (session setting) separates runs that must not share stored stages.
        tag = spark.conf.get("harborcast.workspace.tag", "") or ""
        key = f"{code_fingerprint()}-{self._input_fingerprint()}" + (f"-{tag}" if tag else "")
        self.root = work_path(spark, "workspace", key)

    def _input_fingerprint(self) -> str:
        """Hash of the source folder and each raw table's size and modification time.

        Stored stages of one input snapshot are reused by later runs (so a
        stopped run resumes); new or changed inputs get a new workspace.
        """
        digest = hashlib.sha1(self.base.encode())
        for name in SOURCE_TABLES:
            digest.update(f"{name}:{self.src.stamp(name)}".encode())
        return digest.hexdigest()[:12]

    @classmethod
    def of(cls, spark: SparkSession, base: str) -> "Workspace":
        key = (id(spark), base.rstrip("/"))
        with _LOCK:
            if key not in _WORKSPACES:
                _WORKSPACES[key] = cls(spark, base)
            return _WORKSPACES[key]

    def lasting(self, name: str) -> str:
        """A folder for a table that runs keep up to date: it stays the same for new inputs and new code."""
        tag = self.spark.conf.get("harborcast.workspace.tag", "") or ""
        return work_path(self.spark, "lasting", hashlib.sha1(f"{self.base}|{tag}".encode()).hexdigest()[:12], name)

    def memo(self, name: str, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def stored(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Build, write under the workspace folder and read back; reuse a complete earlier write."""
        return self.memo(name, lambda: read_or_write(self.spark, f"{self.root}/{name}", build, partition_by))

    # Cleaned sources --------------------------------------------------------------
    def cleaned(self, job: str) -> DataFrame | None:
        table, fn = clean.CLEANING_JOBS[job]

        def make():
            raw = self.src.get(table)
            return None if raw is None else fn(raw)

        return self.memo(f"cleaned {job}", make)

    # Entities and roll-ups ----------------------------------------------------------
    def master(self) -> DataFrame:
        """The port master, written once: every roll-up and the panel resolve against it."""
        return self.stored(
            "port_master",
            lambda: entities.port_master(
                self.cleaned("clean_port_registry"), self.cleaned("clean_gazetteer"), self.cleaned("clean_chokepoint_registry")
            ),
        )

    def _rollup(self, name: str, source_job: str, fn) -> DataFrame | None:
        """A (join_key, year) roll-up of a cleaned source, written once and read back.

        Roll-ups are small (ports x years) and feed the spine, the panel and
        the coverage report; storing them keeps the daily facts to one scan.
        """
        if self.cleaned(source_job) is None:
            return None
        return self.stored(name, lambda: fn(self.cleaned(source_job), self.master()))

    def activity_yearly(self) -> DataFrame | None:
        return self._rollup("activity_yearly", "clean_daily_activity", rollups.activity_yearly)

    def transit_yearly(self) -> DataFrame | None:
        return self._rollup("transit_yearly", "clean_daily_transits", rollups.transit_yearly)

    def port_index_yearly(self) -> DataFrame | None:
        return self._rollup("port_index_yearly", "clean_port_index", rollups.port_index_yearly)

    def incidents_yearly(self) -> DataFrame | None:
        return self._rollup("incidents_yearly", "clean_incidents", rollups.incidents_yearly)

    def event_ports(self) -> DataFrame | None:
        def make():
            d = self.cleaned("clean_disruptions")
            return None if d is None else events.explode_event_ports(d, self.master())

        return self.memo("explode_event_ports", make)

    def event_years(self) -> DataFrame | None:
        def make():
            d = self.event_ports()
            return None if d is None else events.expand_event_years(d)

        return self.memo("expand_event_years", make)

    def events_yearly(self) -> DataFrame | None:
        def make():
            ey = self.event_years()
            links = self.cleaned("clean_event_links")
            if ey is None and links is None:
                return None
            if ey is None:
                ey = self.spark.createDataFrame([], "object_id bigint, event_id bigint, join_key string, year int")
            return self.stored("events_yearly", lambda: events.events_yearly(ey, links, self.master()))

        return self.memo("events_yearly_table", make)

    def country_year(self) -> DataFrame | None:
        def make():
            a, b, c = (self.cleaned(j) for j in ("clean_country_index", "clean_wide_indicator", "clean_bilateral_index"))
            if a is None and b is None and c is None:
                return None
            return rollups.country_yearly_last(a, b, c)

        return self.memo("country_yearly_last", make)

    def country_fanout(self) -> DataFrame | None:
        def make():
            cy = self.country_year()
            return None if cy is None else self.stored("country_fanout", lambda: rollups.country_fanout(cy, self.master()))

        return self.memo("country_fanout_table", make)

    # Graph ------------------------------------------------------------------------------
    def directed_edges(self) -> DataFrame:
        def make():
            bil = self.cleaned("clean_bilateral_index")
            if bil is None:
                raise FileNotFoundError("bilateral connectivity source is missing")
            return graph.directed_edges(bil)

        return self.memo("directed_edges", make)

    def _nonempty_edges(self) -> DataFrame:
        edges = self.directed_edges()
        if edges.limit(1).count() == 0:
            raise ValueError("the connectivity graph has no edges")
        return edges

    def graph_parts(self, names: list[str]) -> dict[str, DataFrame]:
        """Per-node graph measures, each computed once; missing ones are built concurrently."""
        missing = [n for n in names if f"graph_{n}" not in self._memo]
        if missing:
            built = graph.compute_parts(self._nonempty_edges(), missing)
            for n, df in built.items():
                self._memo[f"graph_{n}"] = df
        return {n: self._memo[f"graph_{n}"] for n in names}

    def network_measures(self) -> DataFrame:
        """The five numeric per-country measures (what the panel needs), stored once."""

        def build():
            parts = self.graph_parts([n for n in graph.GRAPH_PARTS if n != "community"])
            return graph.assemble_features(graph.graph_nodes(self.directed_edges()), parts)

        return self.stored("network_measures", build)

    def network_features(self) -> DataFrame:
        """The measures plus a modularity community label; skipped when already written."""

        def build():
            parts = self.graph_parts(list(graph.GRAPH_PARTS))
            return graph.assemble_features(graph.graph_nodes(self.directed_edges()), parts)

        return self.stored("network_features", build)

    def graph_features(self) -> DataFrame:
        return self.memo("attach_graph_features", lambda: panel.attach_graph_features(self.master(), self.network_measures()))

    # Panel ------------------------------------------------------------------------------
    def yearly_sources(self) -> dict[str, DataFrame]:
        """The five port-level yearly sources that define observed ports and years."""
        out = {}
        for name, df in (
            ("activity", self.activity_yearly()),
            ("chokepoints", self.transit_yearly()),
            ("plsci", self.port_index_yearly()),
            ("piracy", self.incidents_yearly()),
            ("events", self.events_yearly()),
        ):
            if df is not None:
                out[name] = df
        return out

    def spine(self) -> DataFrame:
        def make():
            sources = list(self.yearly_sources().values())
            if not sources:
                raise ValueError("no dated rows: every yearly source is missing")
            return panel.panel_spine(sources, self.master())

        return self.memo("panel_spine", make)

    def panel(self) -> DataFrame:
        def build():
            spine = self.stored("panel_spine_table", lambda: self.spine())
            if spine.limit(1).count() == 0:
                raise ValueError("no dated rows: the panel spine is empty")
            yearly = list(self.yearly_sources().values())
            cf = self.country_fanout()
            if cf is not None:
                yearly.append(cf)
            assembled = panel.assemble_panel(spine.drop("port_name"), yearly, self.graph_features(), self.master())
            assembled = conform_panel(assembled)
            filled = self.stored("panel_filled", lambda: panel.fill_panel(assembled))
            return panel.finish_panel(filled)

        return self.stored("port_year_panel", build, partition_by=["year"]).select(*PANEL_COLUMNS)


class LaggedWorkspace(Workspace):
    """The same ports with event and incident counts of the year before; what is derived from this panel is stored apart."""

    def __init__(self, plain: Workspace):
        self.spark, self.base, self.src, self.plain = plain.spark, plain.base, plain.src, plain
        self._memo, self.root = {}, f"{plain.root}/lagged"

    def master(self) -> DataFrame:
        return self.plain.master()

    def panel(self) -> DataFrame:
        return self.stored("port_year_panel", lambda: panel.lag_panel(self.plain.panel()))


# Column layout of the finished panel.
PANEL_COLUMNS = (
    ["join_key", "year"]
    + [f"activity__{m}__{a}" for m in rollups.ACTIVITY_MEASURES for a in ("sum", "mean")]
    + [f"chokepoints__{m}__{a}" for m in rollups.TRANSIT_MEASURES for a in ("sum", "mean")]
    + ["plsci__plsci_index", "piracy__n_incidents"]
    + ["events__n_events_dis", "events__n_events_pe", "events__n_events", "events__disrupted_flag"]
    + ["country__lsci_index", "country__container_traffic", "country__connectivity_index"]
    + [f"network__{m}" for m in panel.GRAPH_MEASURES]
    + ["meta__country", "meta__iso3", "meta__lat", "meta__lon", "meta__vessel_count_total", "meta__vessel_count_container"]
    + ["meta__industry_top1", "meta__industry_top2", "meta__industry_top3"]
    + [panel.LABEL]
)

_PANEL_TYPES = {"events__disrupted_flag": "int", panel.LABEL: "int", "year": "int"}


def conform_panel(df: DataFrame) -> DataFrame:
    """Project to the panel layout: absent sources become typed null columns."""
    cols = []
    for c in PANEL_COLUMNS:
        if c == panel.LABEL:
            continue
        if c in ("join_key",) or c in panel.META_TEXT:
            t = "string"
        else:
            t = _PANEL_TYPES.get(c, "double")
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c))
    return df.select(*cols)
