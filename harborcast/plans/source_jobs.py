"""Source cleaning jobs and the resumable preparation run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborcast.operators import clean
from harborcast.plans.workspace import Workspace
from harborcast.sources.schemas import CLEANED
from harborcast.sources.tables import complete_attempts, write_attempt

log = logging.getLogger(__name__)


def _cleaned(spark: SparkSession, base: str, job: str) -> DataFrame:
    df = Workspace.of(spark, base).cleaned(job)
    if df is None:
        raise FileNotFoundError(f"source of {job} is missing under {base}")
    return df


def clean_port_registry(spark: SparkSession, base: str) -> DataFrame:
    """Typed port registry; the cleaned table is also written under the workspace."""
    ws = Workspace.of(spark, base)
    return ws.stored("clean_port_registry", lambda: _cleaned(spark, base, "clean_port_registry"))


def clean_chokepoint_registry(spark, base):
    return _cleaned(spark, base, "clean_chokepoint_registry")


def clean_gazetteer(spark, base):
    return _cleaned(spark, base, "clean_gazetteer")


def clean_disruptions(spark, base):
    return _cleaned(spark, base, "clean_disruptions")


def clean_event_links(spark, base):
    return _cleaned(spark, base, "clean_event_links")


def clean_port_index(spark, base):
    return _cleaned(spark, base, "clean_port_index")


def clean_country_index(spark, base):
    return _cleaned(spark, base, "clean_country_index")


def clean_bilateral_index(spark, base):
    return _cleaned(spark, base, "clean_bilateral_index")


def clean_wide_indicator(spark, base):
    return _cleaned(spark, base, "clean_wide_indicator")


def clean_incidents(spark, base):
    return _cleaned(spark, base, "clean_incidents")


def clean_daily_transits(spark, base):
    return _cleaned(spark, base, "clean_daily_transits")


def clean_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned daily activity, written as a table (one pass over the whole input) and read back."""
    ws = Workspace.of(spark, base)
    return ws.stored("clean_daily_activity", lambda: _cleaned(spark, base, "clean_daily_activity"))


def clean_country_metadata(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base, "clean_country_metadata")


def clean_cargo_volumes(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base, "clean_cargo_volumes")


def clean_freight_rates(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base, "clean_freight_rates")


def clean_throughput(spark: SparkSession, base: str) -> DataFrame:
    return _cleaned(spark, base, "clean_throughput")


def declared(df: DataFrame, job: str) -> DataFrame:
    """The columns of a cleaned table as declared for its job; an absent column or another type is an error."""
    schema = T.StructType.fromDDL(CLEANED[job])
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in schema if f.name not in df.columns or df.schema[f.name].dataType != f.dataType]
    if wrong:
        raise TypeError(f"{job} must give {', '.join(wrong)}, but its source gives {df.select([c for c in df.columns if c in schema.names]).dtypes}")
    return df.select(schema.names)


def prepare_sources(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Run every cleaning job whose source exists and persist its output.

    A job whose output folder is complete (has its _SUCCESS marker) is
    skipped, so a rerun after a stop resumes with the unfinished jobs; an
    unfinished attempt is ignored and a new one written beside it, so no
    row is counted twice and nothing is deleted.  Tables are written with the
    schema declared for them, or the run fails.  Missing sources are
    skipped and named in the log.  Returns (job, rows) read back
    from the written tables.
    """
    ws = Workspace.of(spark, base)
    root = (out_dir or f"{ws.root}/prepared").rstrip("/")
    rows = []
    for job, (table, fn) in clean.CLEANING_JOBS.items():
        raw = ws.src.get(table)
        if raw is None:
            log.warning("%s: no table %s under %s", job, table, base)
            continue
        done = complete_attempts(spark, f"{root}/{job}")
        path = done[0] if done else write_attempt(declared(fn(raw), job), f"{root}/{job}")
        rows.append((job, path))
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(j).alias("job"), "rows") for j, p in rows]
    if not parts:
        return spark.createDataFrame([], "job string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("job", F.col("rows").cast("bigint"))
