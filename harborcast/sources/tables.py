"""Reading raw sources and writing results.

Raw tables are Parquet (one file or folder per logical source); CSV readers
cover the delivery formats of the original sources.  All readers are lazy.
"""

from __future__ import annotations

import csv
import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborcast.functions.text import normalize_headers
from harborcast.session import fresh_path

# Logical names of the raw maritime sources.
SOURCE_TABLES = (
    "port_registry",
    "chokepoint_registry",
    "locode_gazetteer",
    "port_calls_daily",
    "chokepoint_transits_daily",
    "disruption_events",
    "event_port_links",
    "port_connectivity_quarterly",
    "country_connectivity_quarterly",
    "bilateral_connectivity",
    "country_indicator_wide",
    "piracy_incidents",
    "country_metadata",
    "freight_rates",
    "seaborne_cargo",
    "container_throughput",
)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-supported file system (local, file:, hdfs:, s3a:, ...)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


@dataclass
class SourceSet:
    """Lazy access to the raw tables under one folder; absent tables are ``None``."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    def has(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def stamp(self, name: str) -> str:
        """Size and modification time of a raw table ('absent' when missing)."""
        fs, hpath = _fs_path(self.spark, self.path(name))
        if not fs.exists(hpath):
            return "absent"
        summary = fs.getContentSummary(hpath)
        return f"{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(hpath).getModificationTime()}"

    def get(self, name: str) -> DataFrame | None:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name)) if self.has(name) else None
        return self._cache[name]

    def first_of(self, *candidates: str) -> DataFrame | None:
        """The first candidate table that exists (for sources delivered under several names)."""
        for name in candidates:
            if self.has(name):
                return self.get(name)
        return None

    def require(self, name: str) -> DataFrame:
        df = self.get(name)
        if df is None:
            raise FileNotFoundError(f"source table {name!r} not found under {self.base}")
        return df


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False) -> DataFrame:
    """Headered CSV with quoted fields; headers are normalised.

    With a schema the read is typed and streaming-safe; without one every
    column is a string (the typed step belongs to the cleaning job).
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.toDF(*normalize_headers(df.columns))


def csv_preamble_scan(spark: SparkSession, path: str, skip_lines: int = 4) -> DataFrame:
    """CSV whose header follows ``skip_lines`` preamble lines.

    Spark has no skip-rows option, so the file is read as text with its line
    numbers, the header is the first line after the preamble, and data rows
    are parsed with ``from_csv`` against an all-string schema built from it.
    """
    lines = spark.read.text(path)
    numbered = lines.withColumn("_n", F.monotonically_increasing_id())
    # The ids grow with file position, so the header is the (skip_lines+1)-th
    # smallest id; a top-k finds it without sorting the file.
    head = numbered.orderBy("_n").limit(skip_lines + 1).collect()[-1]
    header = next(csv.reader([head["value"]]))
    names = normalize_headers([h if h else f"unnamed_{i}" for i, h in enumerate(header)])
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    body = numbered.where(F.col("_n") > F.lit(head["_n"]))
    parsed = body.select(F.from_csv(F.col("value"), F.lit(ddl), {"escape": '"'}).alias("r"))
    return parsed.select("r.*")


def period_file_scan(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Tag rows of many quarterly files with the period named by the file.

    The token after the last ``_`` and before ``.csv`` must be ``YYYYqN``;
    rows of other files (revisions such as ``..._rev.csv``) are dropped.
    Adds ``year``, ``quarter`` and ``period`` (``YYYY QN``).
    """
    token = F.regexp_extract(F.col(file_col), r"_([^_]*)\.csv$", 1)
    ok = token.rlike(r"^\d{4}q[1-4]$")
    year = F.substring(token, 1, 4).cast("int")
    quarter = F.substring(token, 6, 1).cast("int")
    return (
        df.where(ok)
        .withColumn("year", year)
        .withColumn("quarter", quarter)
        .withColumn("period", F.format_string("%d Q%d", year, quarter))
    )


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop-supported file system ([] if absent)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder written by Spark finished (its _SUCCESS marker exists)."""
    return _exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a table to a new folder; a completed write leaves a _SUCCESS marker."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_json_summary(df: DataFrame, root: str) -> str:
    """Write a small summary table as JSON lines (one file) into a new attempt folder of ``root``."""
    path = new_attempt(root)
    df.coalesce(1).write.json(path)
    return path


def new_attempt(root: str) -> str:
    """A never-used attempt folder under ``root`` (nothing is ever overwritten or deleted)."""
    return f"{root.rstrip('/')}/attempt-{uuid.uuid4().hex[:16]}"


def complete_attempts(spark: SparkSession, root: str) -> list[str]:
    """Attempt folders under ``root`` whose write finished, oldest name first."""
    return [
        f"{root.rstrip('/')}/{name}"
        for name in list_dir(spark, root)
        if name.startswith("attempt-") and table_complete(spark, f"{root.rstrip('/')}/{name}")
    ]


def write_attempt(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt of the table at ``root`` and return its folder."""
    path = new_attempt(root)
    write_table(df, path, partition_by=partition_by)
    return path


def read_or_write(spark: SparkSession, root: str, build, partition_by: list[str] | None = None) -> DataFrame:
    """The first complete attempt of the table at ``root``, writing one from ``build()`` when none exists.

    A stopped write leaves an attempt without _SUCCESS, which is ignored,
    so a rerun resumes without duplicating rows and without deleting
    anything.
    """
    attempts = complete_attempts(spark, root)
    path = attempts[0] if attempts else write_attempt(build(), root, partition_by)
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a DataFrame under the shared checkpoint folder and read it back.

    Cuts lineage so later stages do not recompute it, and survives the loss
    of executors (unlike caching or local checkpoints).
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path)
