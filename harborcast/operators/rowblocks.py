"""Training rows packed as matrices, for learners that pass over all rows many times.

Rows are dealt into blocks by a hash of their key and sorted inside, so a block
holds the same matrix however the input was partitioned.  Each pass is one
job: every task computes an array for its blocks, and these arrays are combined
in the order of the blocks.  Models are therefore reproducible to the last bit,
and only arrays of the size of a model reach the driver.  The blocks are kept as an
RDD of pickled rows: Spark hands those to Python as they are, and a learner makes
hundreds of passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.session import ensure_checkpoint_dir

BLOCK_BYTES = 4 << 20
TASK_BLOCKS = 16  # blocks that a task reads at most
COMBINED_AT_ONCE = 64  # arrays that the driver combines; more are combined in groups first
PARTS = ("x", "label", "weight", "year", "key")


@dataclass(frozen=True)
class Rows:
    """One block: ``x`` has a row for each training row; ``key`` is a random number that belongs to the row."""

    x: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    year: np.ndarray
    key: np.ndarray


def _pack(table: pa.Table) -> pa.Table:
    features = table.column("features").combine_chunks()
    x = np.asarray(features.flatten(), np.float64).reshape(len(table), -1)
    key = np.asarray(table.column("key")).view(np.uint64)
    order = np.lexsort((*x.T[:3], key))  # rows that share a key are told apart by their values
    columns = {"x": x, "key": key} | {c: np.asarray(table.column(c), np.float64) for c in ("label", "weight", "year")}
    packed = {c: pa.array([np.ascontiguousarray(columns[c][order]).tobytes()], pa.binary()) for c in PARTS}
    return pa.table({"block": table.column("block")[:1], **packed})


class RowBlocks:
    """Rows with ``features``, ``label`` and ``weight`` (and ``join_key`` and ``year`` as their key), packed and kept for many passes."""

    def __init__(self, train: DataFrame):
        ensure_checkpoint_dir(train.sparkSession)
        size = train.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("width")).first()
        if not size["n"]:
            raise ValueError("no training rows")
        self.rows, self.width = size["n"], size["width"]
        self.count = ceil(8 * self.rows * max(1, self.width) / BLOCK_BYTES)
        year = F.col("year").cast("double") if "year" in train.columns else F.lit(0.0)
        names = [c for c in ("join_key", "year") if c in train.columns] or ["features"]
        keyed = train.select("features", F.col("label").cast("double").alias("label"), F.col("weight").cast("double").alias("weight"), year.alias("year"), F.xxhash64(*names).alias("key"))
        placed = keyed.withColumn("block", F.pmod("key", F.lit(self.count)).cast("int"))
        schema = "block int, " + ", ".join(f"{c} binary" for c in PARTS)
        # Blocks are placed by their numbers, so that all tasks of a pass have about as many.  A pass is
        # short, and starting a task costs more than reading a block: there is one for each core, if that will do.
        tasks = min(self.count, max(train.sparkSession.sparkContext.defaultParallelism, ceil(self.count / TASK_BLOCKS)))
        packed = placed.repartitionById(self.count, F.col("block")).groupBy("block").applyInArrow(_pack, schema)
        self.table = packed.checkpoint().coalesce(tasks)
        self.blocks = self.table.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *exc) -> None:
        self.blocks.unpersist()

    def combine(self, compute: Callable[[Rows], np.ndarray], add: Callable = np.add) -> np.ndarray:
        """``compute`` of all blocks, combined by ``add`` in the order of the blocks."""
        width = self.width

        def run(row: tuple) -> tuple[int, np.ndarray]:
            read = {c: np.frombuffer(v, np.uint64 if c == "key" else np.float64) for c, v in zip(PARTS, row[1:])}
            return row[0], compute(Rows(**read | {"x": read["x"].reshape(-1, width)})).astype(np.float64)

        def merged(found: Iterable[tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
            (first, total), *others = sorted(found, key=lambda f: f[0])
            for _, value in others:
                total = add(total, value)
            return first, total

        found = self.blocks.map(run)
        if self.count > COMBINED_AT_ONCE:
            size = isqrt(self.count)
            found = found.map(lambda f: (f[0] // size, f)).groupByKey().map(lambda group: merged(group[1]))
        return merged(found.collect())[1]

    def sample(self, size: int) -> np.ndarray:
        """Features of about ``size`` rows (all, if there are fewer), chosen by their keys."""
        cut = np.uint64(min(1.0, size / self.rows) * (2**64 - 2**12))
        width = self.width

        def chosen(rows: Rows) -> np.ndarray:
            return rows.x[rows.key <= cut].ravel()

        return self.combine(chosen, lambda a, b: np.concatenate([a, b])).reshape(-1, width)
