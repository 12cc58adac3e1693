"""Plan shape of the fact-table jobs, and results that do not depend on partitioning."""

from __future__ import annotations

from harborcast.operators import rollups
from harborcast.operators.clean import clean_daily_activity
from harborcast.plans import panel_jobs
from harborcast.plans.workspace import Workspace
from tests.compare import same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_rollup_aggregates_before_the_shuffle_and_prunes_columns(spark, sf001):
    ws = Workspace.of(spark, sf001)
    raw = ws.src.require("port_calls_daily")
    df = rollups.activity_yearly(clean_daily_activity(raw), ws.master())
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A partial hash aggregate runs below the exchange that groups by (join_key, year).
    assert plan.count("HashAggregate") >= 2
    # Column pruning: per-type volumes and object ids are never read from the daily table.
    assert "ReadSchema" in plan
    assert "import_container" not in plan and "objectid" not in plan


def test_daily_rollup_parses_each_date_once(spark, sf001):
    raw = Workspace.of(spark, sf001).src.require("port_calls_daily")
    years = rollups.yearly_parts(clean_daily_activity(raw), rollups.ACTIVITY_MEASURES)
    assert years._jdf.queryExecution().optimizedPlan().toString().count("dd MMM yyyy") == 1


def test_panel_plans_have_no_python_udfs(spark, sf001):
    for fn in (panel_jobs.events_yearly, panel_jobs.country_fanout, panel_jobs.explode_event_ports):
        plan = _plan(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rollup_is_partitioning_invariant(spark, sf001):
    ws = Workspace.of(spark, sf001)
    raw = ws.src.require("port_calls_daily")
    base = [tuple(r) for r in rollups.activity_yearly(clean_daily_activity(raw), ws.master()).collect()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = [tuple(r) for r in rollups.activity_yearly(clean_daily_activity(raw.repartition(5)), ws.master()).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, why = same_rows(base, again)
    assert ok, why
