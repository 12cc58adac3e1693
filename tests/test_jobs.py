"""End-to-end job properties on the given tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from harborcast.operators.clean import CLEANING_JOBS
from harborcast.plans import markov_jobs, panel_jobs, source_jobs, whatif_jobs
from harborcast.plans.workspace import PANEL_COLUMNS, Workspace
from harborcast.streaming.activity_stream import run_activity_stream
from tests.compare import same_rows


def test_panel_key_unique_and_layout(spark, sf001):
    p = panel_jobs.port_year_panel(spark, sf001)
    assert p.columns == PANEL_COLUMNS
    assert p.count() == p.select("join_key", "year").distinct().count()
    nulls = p.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in p.columns]).first().asDict()
    assert all(v == 0 for v in nulls.values())


def test_panel_on_odd_rows(spark, odd_dir):
    p = panel_jobs.port_year_panel(spark, odd_dir)
    assert p.count() == p.select("join_key", "year").distinct().count() > 0
    f = markov_jobs.disruption_exposure_forecast(spark, odd_dir)
    assert f.where(F.col("exposure") < 0).count() == 0


def test_flagship_matches_its_parts(spark, sf001):
    f = {r["join_key"]: r for r in markov_jobs.disruption_exposure_forecast(spark, sf001).collect()}
    last = {r["join_key"]: r["last_state"] for r in markov_jobs.markov_last_state(spark, sf001).collect()}
    trans = {(r["from_state"], r["to_state"]): r["probability"] for r in markov_jobs.markov_transitions(spark, sf001).collect()}
    act = {r["join_key"]: r["activity__total_trade_volume_tonnes__sum"] for r in panel_jobs.activity_yearly(spark, sf001).where("year = 2020").collect()}
    assert set(f) == set(last)
    for k, r in f.items():
        assert r["p_next"] == pytest.approx(trans[(last[k], 1)])
        assert r["volume"] == pytest.approx(act.get(k, 0.0))
        assert r["exposure"] == pytest.approx(r["p_next"] * r["volume"])


def test_prepare_sources_resumes_without_duplicates(spark, sf0001):
    out = tempfile.mkdtemp(prefix="prep-")
    first = {r["job"]: r["rows"] for r in source_jobs.prepare_sources(spark, sf0001, out_dir=out).collect()}
    assert set(first) == set(CLEANING_JOBS)
    # A stopped run: one job's only attempt lost its completion marker.
    job_dir = os.path.join(out, "clean_incidents")
    (attempt,) = os.listdir(job_dir)
    os.remove(os.path.join(job_dir, attempt, "_SUCCESS"))
    again = {r["job"]: r["rows"] for r in source_jobs.prepare_sources(spark, sf0001, out_dir=out).collect()}
    assert again == first
    assert len(os.listdir(job_dir)) == 2
    # A complete run is not repeated.
    source_jobs.prepare_sources(spark, sf0001, out_dir=out).collect()
    assert len(os.listdir(job_dir)) == 2


def test_event_upsert_is_idempotent(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="events-"), "latest")
    a = panel_jobs.event_latest_versions(spark, sf0001, table_path=path)
    rows_a = [tuple(r) for r in a.collect()]
    b = panel_jobs.event_latest_versions(spark, sf0001, table_path=path)
    rows_b = [tuple(r) for r in b.collect()]
    assert same_rows(rows_a, rows_b)[0]
    assert len(rows_a) == a.select("event_id").distinct().count()


def test_stream_restart_equals_batch(spark, sf001):
    # Split the daily rows into several files to arrive as separate micro-batches.
    src = tempfile.mkdtemp(prefix="stream-src-")
    daily = spark.read.parquet(os.path.join(sf001, "port_calls_daily.parquet"))
    ordered = daily.withColumn("_part", F.pmod(F.col("objectid"), F.lit(3)))
    for i in range(3):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        os.rename(
            next(os.path.join(src, f"part{i}", f) for f in os.listdir(os.path.join(src, f"part{i}")) if f.endswith(".parquet")),
            os.path.join(src, f"batch{i}.parquet"),
        )
    work = tempfile.mkdtemp(prefix="stream-work-")
    master = Workspace.of(spark, sf001).master()
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    partial = run_activity_stream(spark, src, master, table, ckpt, glob="batch*.parquet", files_per_batch=1, max_batches=1)
    batch = [tuple(r) for r in panel_jobs.activity_yearly(spark, sf001).collect()]
    assert partial.count() > 0
    final = run_activity_stream(spark, src, master, table, ckpt, glob="batch*.parquet", files_per_batch=1)
    ok, why = same_rows([tuple(r) for r in final.collect()], batch)
    assert ok, why


def test_whatif_invariants(spark, sf001):
    imp = whatif_jobs.scenario_impacts(spark, sf001)
    assert imp.where(F.col("risk_increase") < 1e-4).count() == 0
    res = {r["scenario_id"]: r["source_key"] for r in whatif_jobs.resolve_scenarios(spark, sf001).collect()}
    assert imp.where(F.col("join_key").isin(list(res.values()))).join(
        whatif_jobs.resolve_scenarios(spark, sf001).select("scenario_id", F.col("source_key").alias("join_key")), ["scenario_id", "join_key"]
    ).count() == 0
    rep = whatif_jobs.stress_test_report(spark, sf001)
    ranks = sorted(r["rank"] for r in rep.collect())
    assert ranks == list(range(1, len(ranks) + 1))
    nb = whatif_jobs.scenario_neighbors(spark, sf001)
    assert nb.groupBy("scenario_id").count().where("count > 50").count() == 0
