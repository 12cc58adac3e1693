"""Continuous yearly port-activity roll-up over arriving daily port-call files.

The raw daily rows are read as an append-only file stream with a declared
schema, cleaned by the same projection as the batch job and added up per port
id and year in complete output mode.  Ids are resolved to ports when the result
is read, so a port that is renamed or merged later has its new name in all
years.  Late rows for past days simply update their year's totals: no
watermark drops anything, and the state is one row per port id and year.
Each micro-batch overwrites the result table as a whole, and progress is
kept in the checkpoint folder, so a restart neither loses nor double
counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import uuid

from harborcast.operators.clean import clean_daily_activity
from harborcast.operators.rollups import ACTIVITY_MEASURES, resolve_parts, yearly_parts
from harborcast.sources.tables import list_dir, table_complete

KINDS = ("container", "dry_bulk", "general_cargo", "roro", "tanker")

# Declared layout of the raw daily port-call rows.
PORT_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("portid", T.StringType()),
        T.StructField("portname", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("iso3", T.StringType()),
        *[T.StructField(f"portcalls_{k}", T.IntegerType()) for k in KINDS],
        T.StructField("portcalls_cargo", T.IntegerType()),
        T.StructField("portcalls", T.IntegerType()),
        *[T.StructField(f"import_{k}", T.DoubleType()) for k in KINDS],
        T.StructField("import", T.DoubleType()),
        *[T.StructField(f"export_{k}", T.DoubleType()) for k in KINDS],
        T.StructField("export", T.DoubleType()),
        T.StructField("objectid", T.LongType()),
    ]
)


def activity_rollup_stream(spark: SparkSession, source_dir: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The streaming aggregate (not started): daily rows in, sums and counts per port id and year out."""
    reader = spark.readStream.schema(PORT_CALLS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return yearly_parts(clean_daily_activity(reader.parquet(source_dir)), ACTIVITY_MEASURES)


def run_activity_stream(
    spark: SparkSession,
    source_dir: str,
    master: DataFrame,
    table_path: str,
    checkpoint_path: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Process every available file (or ``max_batches`` micro-batches) and return the result table."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete output mode: each batch carries the whole result; it goes to a new folder.
        batch.write.parquet(f"{table_path.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}")

    agg = activity_rollup_stream(spark, source_dir, glob, files_per_batch)
    writer = agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start()
        try:
            while True:
                progress = query.recentProgress
                done = sum(1 for p in progress if p.get("numInputRows", 0) > 0)
                if done >= max_batches or not query.isActive:
                    break
                query.awaitTermination(0.2)
        finally:
            query.stop()
    activity = resolve_parts(latest_result(spark, table_path), master, "activity", ACTIVITY_MEASURES)
    return activity.withColumn("year", F.col("year").cast("int"))


def latest_result(spark: SparkSession, table_path: str) -> DataFrame:
    """The result written by the latest completed micro-batch."""
    done = [n for n in list_dir(spark, table_path) if n.startswith("batch-") and table_complete(spark, f"{table_path.rstrip('/')}/{n}")]
    if not done:
        raise FileNotFoundError(f"no completed micro-batch under {table_path}")
    return spark.read.parquet(f"{table_path.rstrip('/')}/{max(done)}")
