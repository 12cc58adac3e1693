"""The finished panel and the transition baseline against a pandas computation from the panel's inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from harborcast.plans import markov_jobs, panel_jobs
from harborcast.plans.workspace import PANEL_COLUMNS, Workspace

LABEL = "target_is_disrupted_in_year"


@pytest.fixture(scope="module")
def frames(spark, sf001):
    ws = Workspace.of(spark, sf001)
    spine = ws.spine().toPandas()
    yearly = [ws.activity_yearly(), ws.transit_yearly(), ws.port_index_yearly(), ws.incidents_yearly(), ws.events_yearly(), ws.country_fanout()]
    graph = ws.graph_features().toPandas()
    master = ws.master().toPandas()
    got = panel_jobs.port_year_panel(spark, sf001).toPandas()
    return spine, [y.toPandas() for y in yearly], graph, master, got


def _expected_panel(spine, yearly, graph, master) -> pd.DataFrame:
    p = spine.drop(columns=["port_name"])
    for y in yearly:
        p = p.merge(y, on=["join_key", "year"], how="left")
    p = p.merge(graph, on="join_key", how="left")
    meta = master.rename(columns={c: f"meta__{c}" for c in ["country", "iso3", "lat", "lon", "vessel_count_total", "vessel_count_container", "industry_top1", "industry_top2", "industry_top3"]})
    p = p.merge(meta[["join_key"] + [c for c in meta.columns if c.startswith("meta__")]], on="join_key", how="left")
    p = p.sort_values(["join_key", "year"]).reset_index(drop=True)
    for c in ["meta__vessel_count_total", "meta__vessel_count_container", "meta__lat", "meta__lon"]:
        p[c] = p[c].astype("float64")
    numeric = [c for c in p.columns if c not in ("join_key", "year") and pd.api.types.is_numeric_dtype(p[c])]
    static = [c for c in numeric if c.startswith("meta__")]
    dynamic = [c for c in numeric if "disrupted" not in c and c not in static]
    flag = p["events__disrupted_flag"].copy()
    g = p.groupby("join_key", sort=False)
    for c in static:
        p[c] = g[c].ffill()
        p[c] = p.groupby("join_key", sort=False)[c].bfill()
        p[c] = p[c].fillna(p[c].median())
    for c in dynamic:
        p[c] = g[c].ffill().fillna(0.0).astype("float64")
        if p[c].max() > 100:
            p[c] = np.log1p(p[c])
    for c in static + dynamic:
        p[c] = p[c].clip(-1.0, 1e6)
    p["events__disrupted_flag"] = flag.fillna(0)
    p[LABEL] = (flag == 1).astype(int)
    for c in numeric:
        if p[c].isna().any():
            med = p[c].median()
            p[c] = p[c].fillna(0.0 if pd.isna(med) else med)
    for c in p.columns:
        if p[c].dtype == object and c != "join_key":
            p[c] = p[c].fillna("Unknown")
    return p[PANEL_COLUMNS]


def test_panel_matches_pandas(frames):
    spine, yearly, graph, master, got = frames
    expect = _expected_panel(spine, yearly, graph, master)
    got = got.sort_values(["join_key", "year"]).reset_index(drop=True)
    assert list(got.columns) == PANEL_COLUMNS and len(got) == len(expect)
    for c in PANEL_COLUMNS:
        a, b = got[c], expect[c]
        if pd.api.types.is_numeric_dtype(b):
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-9), c
        else:
            assert (a == b).all(), c


def test_transitions_and_forecast_match_pandas(spark, sf001, frames):
    got_panel = frames[4]
    st = got_panel[["join_key", "year", LABEL]].copy()
    st["s"] = (st[LABEL].fillna(0) != 0).astype(int)
    train = st[st["year"] <= 2020].sort_values(["join_key", "year"])
    test = st[st["year"] > 2020].sort_values(["join_key", "year"])
    counts = {(a, b): 0 for a in (0, 1) for b in (0, 1)}
    for _, grp in train.groupby("join_key"):
        s = grp["s"].tolist()
        for a, b in zip(s, s[1:]):
            counts[(a, b)] += 1
    prob = {(a, b): (counts[(a, b)] + 1) / (counts[(a, 0)] + counts[(a, 1)] + 2) for a, b in counts}
    got = {(r["from_state"], r["to_state"]): (r["n"], r["probability"]) for r in markov_jobs.markov_transitions(spark, sf001).collect()}
    for key in counts:
        assert got[key][0] == counts[key] and got[key][1] == pytest.approx(prob[key])
    g = {s: int(prob[(s, 1)] > prob[(s, 0)]) for s in (0, 1)}
    last = train.groupby("join_key").last()["s"].to_dict()
    expect = {}
    for key, grp in test.groupby("join_key"):
        prev = last.get(key, 0)
        for year in grp["year"]:
            prev = g[prev]
            expect[(key, year)] = prev
    fc = {(r["join_key"], r["year"]): r["predicted"] for r in markov_jobs.markov_forecast(spark, sf001).collect()}
    assert fc == expect
