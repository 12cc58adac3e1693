"""Streaming jobs as (spark, source folder) entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harborcast.plans.workspace import Workspace
from harborcast.sources.tables import list_dir
from harborcast.streaming.activity_stream import run_activity_stream


def port_activity_stream(spark: SparkSession, base: str) -> DataFrame:
    """Yearly activity roll-up maintained by a file stream over the daily port-call source.

    A table can be a folder, to which part files are added: its progress lasts,
    so later runs read only new files.  A table that is one file can only be
    replaced as a whole, which starts the roll-up afresh.
    """
    ws = Workspace.of(spark, base)
    source = f"{base.rstrip('/')}/port_calls_daily.parquet"
    folder = list_dir(spark, source) != ["port_calls_daily.parquet"]
    root = ws.lasting("port_id_activity") if folder else f"{ws.root}/streams/port_activity"
    return run_activity_stream(
        spark, source if folder else base, ws.master(), f"{root}/table", f"{root}/checkpoint", glob=None if folder else "port_calls_daily.parquet"
    )
