"""Mean value of each row's k nearest reference rows, where both tables are large.

Queries are dealt into blocks, and each block is one task that reads the
packed reference rows chunk by chunk, twice.  A matrix product gives the squared
distances of a chunk up to rounding.  The first time they tell how far each
query's k-th nearest reference is; the second time all nearer ones count, and
only those at that distance are compared exactly.  A task therefore holds one
block, one chunk and k distances per query, and a query leaves it as one row.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import groupby
from math import ceil
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.session import ensure_checkpoint_dir

QUERY_ROWS = 8192  # queries of one task
LEAST_ROWS = 256  # fewer queries are not worth a task that reads all references
TASKS = 48  # as long as blocks stay between these sizes
CHUNK_ROWS = 2048  # references compared at a time
PIECE_BYTES = 32 << 20  # distances held at a time
COMPARED_BYTES = 1 << 20  # differences of rows held at a time
PACKED = "n int, x binary, bytes int, value binary, buckets binary"


def _pack(table: pa.Table) -> dict[str, pa.Array]:
    """One row that holds all features, column by column, and values and buckets, if there are any."""
    x = np.asarray(table.column("features").combine_chunks().flatten(), np.float64).reshape(len(table), -1)
    plain = x.T.tobytes()
    value = np.asarray(table.column("value"), np.float64).tobytes() if "value" in table.column_names else None
    buckets = np.asarray(table.column("buckets").combine_chunks().flatten(), np.int64).tobytes() if "buckets" in table.column_names else None
    return {
        "n": pa.array([len(table)], pa.int32()),
        "x": pa.array([pa.compress(plain, codec="zstd", asbytes=True)], pa.binary()),
        "bytes": pa.array([len(plain)], pa.int32()),
        "value": pa.array([value], pa.binary()),
        "buckets": pa.array([buckets], pa.binary()),
    }


def _pack_queries(table: pa.Table) -> pa.Table:
    kept = table.drop_columns([c for c in ("features", "buckets", "block") if c in table.column_names])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, kept.schema) as out:
        out.write_table(kept)
    return pa.table({"block": table.column("block")[:1], "first": pa.array([-1], pa.int64()), **_pack(table), "ids": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _pack_references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = pa.Table.from_batches([batch.slice(start, CHUNK_ROWS)])
            columns = {"first": part.column("number")[:1].combine_chunks(), **_pack(part)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray | None]:
    x = np.frombuffer(pa.decompress(row["x"], row["bytes"], codec="zstd", asbytes=True)).reshape(-1, row["n"]).T
    buckets = np.frombuffer(row["buckets"], np.int64).reshape(row["n"], -1) if row["buckets"] is not None else None
    return np.ascontiguousarray(x), buckets


def _finite(x: np.ndarray, buckets: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]:
    """References with their squared lengths, buckets and places, without those at no finite distance from any row."""
    norm = np.einsum("ij,ij->i", x, x)
    known = np.flatnonzero(np.isfinite(norm))
    return x[known], norm[known], buckets[known] if buckets is not None else None, known


class _Nearest:
    """Mean value of the k nearest references of each query of a block; ties go to the smaller number.

    It sees all references twice: ``look`` finds how far the k-th nearest is, up
    to rounding, and ``add`` then compares exactly only what lies at that distance.
    """

    def __init__(self, x: np.ndarray, buckets: np.ndarray | None, k: int):
        self.x, self.buckets, self.k = x, buckets, k
        self.norm = np.einsum("ij,ij->i", x, x)
        self.left = np.column_stack([x, self.norm, np.ones(len(x))])
        self.step = max(1, PIECE_BYTES // (8 * CHUNK_ROWS))
        self.least = [np.full((min(self.step, len(x) - start), k), np.inf) for start in range(0, len(x), self.step)]
        self.largest = 0.0  # squared length of the longest reference
        self.total, self.inside = np.zeros(len(x)), np.zeros(len(x), np.int64)  # of references that are surely among the k
        # For each piece of the block: query, distance, number and value of the references at the distance of the k-th.
        self.found = [[np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0)] for _ in self.least]
        self.added = [0] * len(self.found)

    def _squares(self, x: np.ndarray, norm: np.ndarray, buckets: np.ndarray | None) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Squared distances of each piece of the block, up to rounding; not a number without a shared bucket."""
        right = np.column_stack([-2 * x, np.ones(len(x)), norm]).T
        for piece, start in enumerate(range(0, len(self.x), self.step)):
            own = slice(start, start + self.step)
            near = self.left[own] @ right
            if buckets is not None:
                near[~np.logical_or.reduce([self.buckets[own, i, None] == buckets[:, i] for i in range(buckets.shape[1])])] = np.nan
            yield piece, own, near

    def look(self, x: np.ndarray, buckets: np.ndarray | None) -> None:
        x, norm, buckets, _ = _finite(x, buckets)
        self.largest = max(self.largest, norm.max(initial=0.0))
        for piece, _, near in self._squares(x, norm, buckets):
            self.least[piece] = np.partition(np.hstack([self.least[piece], near]), self.k - 1, axis=1)[:, : self.k]

    def add(self, x: np.ndarray, buckets: np.ndarray | None, first: int, value: np.ndarray) -> None:
        x, norm, buckets, known = _finite(x, buckets)
        value, number = value[known], first + known
        plain = np.isfinite(value)
        rounding = 16 * (x.shape[1] + 4) * np.finfo(float).eps
        for piece, own, near in self._squares(x, norm, buckets):
            last = np.nan_to_num(self.least[piece][:, self.k - 1], nan=np.inf, posinf=np.inf)
            slack = rounding * (self.norm[own] + self.largest)
            inside = near < (last - slack)[:, None]
            self.inside[own] += np.count_nonzero(inside, axis=1)
            self.total[own] += inside @ np.where(plain, value, 0.0)
            for i in np.flatnonzero(~plain):
                self.total[own][inside[:, i]] += value[i]
            query, reference = np.nonzero((near <= (last + slack)[:, None]) & ~inside)
            self._keep(piece, own.start, query, reference, x, number, value)

    def _keep(self, piece: int, start: int, query: np.ndarray, reference: np.ndarray, x: np.ndarray, number: np.ndarray, value: np.ndarray) -> None:
        distance, size = np.empty(len(query)), max(1, COMPARED_BYTES // (8 * max(1, x.shape[1])))
        for i in range(0, len(query), size):
            part = slice(i, i + size)
            apart = self.x[start + query[part]] - x[reference[part]]
            distance[part] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
        new = [query, distance, number[reference], value[reference]]
        self.found[piece] = [np.concatenate(both) for both in zip(self.found[piece], new)]
        self.added[piece] += len(query)
        if self.added[piece] > self.step * self.k // 2:
            self._cut(piece, self.k)

    def _cut(self, piece: int, most: int | np.ndarray) -> None:
        """Keeps the nearest ``most`` of each query."""
        query, distance, number, _ = self.found[piece]
        order = np.lexsort((number, distance, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = (rank < (most if np.isscalar(most) else most[query])) & np.isfinite(distance[order])
        self.found[piece] = [c[order[kept]] for c in self.found[piece]]
        self.added[piece] = 0

    def means(self) -> np.ndarray:
        """Mean value of each query's neighbours; not a number where there are none."""
        out = []
        for piece, start in enumerate(range(0, len(self.x), self.step)):
            own = slice(start, start + self.step)
            self._cut(piece, self.k - self.inside[own])
            query, _, _, value = self.found[piece]
            size = len(self.least[piece])
            n = self.inside[own] + np.bincount(query, minlength=size)
            total = self.total[own] + np.bincount(query, value, minlength=size)
            out.append(np.where(n > 0, total / np.maximum(n, 1), np.nan))
        return np.concatenate(out)


def _voted(rows: Iterator[dict], k: int) -> Iterator[pa.RecordBatch]:
    """The scored queries of one block: its packed queries come first, then all references, which wait on disk for their second turn."""
    queries = next(rows)
    if queries["first"] >= 0:
        return  # a block without queries
    nearest = _Nearest(*_unpacked(queries), k)
    with TemporaryFile() as seen:
        for row in rows:
            nearest.look(*_unpacked(row))
            pickle.dump(row, seen)
        end = seen.tell()
        seen.seek(0)
        while seen.tell() < end:
            row = pickle.load(seen)
            nearest.add(*_unpacked(row), row["first"], np.frombuffer(row["value"]))
    ids = pa.ipc.open_stream(queries["ids"]).read_all()
    score = pa.array(nearest.means(), from_pandas=True)
    yield ids.append_column("score", score).combine_chunks().to_batches()[0]


def mean_of_nearest(queries: DataFrame, refs: DataFrame, k: int, q_ids: list[str], r_ids: list[str], value: str, buckets: str | None = None) -> DataFrame:
    """``queries`` without ``features`` and with ``score``, the mean ``value`` of the k nearest ``refs`` (all, if fewer).

    Nearness is the Euclidean distance of ``features``; ties go to the smaller
    ``r_ids``.  With ``buckets``, an array column of both tables, only
    references that agree with the query at some place of it are neighbours.
    The score is null without neighbours.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    rest = [f for f in queries.schema.fields if f.name not in ("features", buckets)]
    marks = [F.col(buckets).alias("buckets")] if buckets else []
    rows = queries.count()
    blocks = max(1, ceil(rows / QUERY_ROWS), min(TASKS, rows // LEAST_ROWS))
    block = F.pmod(F.xxhash64(*q_ids), F.lit(blocks)).cast("int").alias("block")
    packed = queries.select(block, *[F.col(f.name) for f in rest], "features", *marks).groupBy("block").applyInArrow(_pack_queries, f"block int, first long, {PACKED}, ids binary")
    # The order of the ids as numbers, so that ties need no ids.
    ordered = refs.select(*r_ids, "features", F.col(value).cast("double").alias("value"), *marks).repartitionByRange(*r_ids).sortWithinPartitions(*r_ids)
    numbered = ordered.drop(*r_ids).withColumn("number", F.monotonically_increasing_id())
    chunks = numbered.mapInArrow(_pack_references, f"first long, {PACKED}").checkpoint()
    every = F.broadcast(queries.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")))
    sent = packed.unionByName(chunks.crossJoin(every), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for _, block in groupby(rows, lambda row: row["block"]):
            yield from _voted(block, k)

    schema = queries.select(*[f.name for f in rest]).withColumn("score", F.lit(None).cast("double")).schema
    return sent.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "first").mapInArrow(run, schema)
