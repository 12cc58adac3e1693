"""Nearest vectors by inner product, with an adaptive dimension scan.

The largest inner product is the smallest distance once every vector gets one
more component that brings all of them to equal length.  Vectors are rotated at
random, so that any first few dimensions are a fair sample of a distance, and
assigned to the nearest of a few list centres.  A query reads the lists whose
centres are nearest.  Within a list it looks at a block of columns at a time
and drops a candidate as soon as a hypothesis test on the distance so far says
that it can't be among the nearest.  What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 20_000  # vectors that the list centres are fitted on
CELL_ROWS = 50_000  # vectors or queries of one list that a task holds at a time
PAIRS = 2_000_000  # distances that a task computes at a time
COLUMNS = 16
CAUTION = 2.1  # how many standard deviations a partial distance may be off


def stacked(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """K-means centres, started from the first vectors of the sample."""
    centres = sample[:lists].copy()
    for _ in range(rounds):
        near = np.argmin((centres**2).sum(axis=1) - 2 * sample @ centres.T, axis=1)
        sizes = np.bincount(near, minlength=len(centres))
        for i in np.flatnonzero(sizes):
            centres[i] = sample[near == i].mean(axis=0)
    return centres


def block_distances(queries: np.ndarray, vectors: np.ndarray, start: int) -> np.ndarray:
    """What the block of columns from ``start`` adds to each squared distance."""
    q, v = queries[:, start : start + COLUMNS], vectors[:, start : start + COLUMNS]
    return (q**2).sum(axis=1)[:, None] + (v**2).sum(axis=1) - 2 * q @ v.T


def scan_list(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turn: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, inner product): at most ``k`` per query, ties to the smaller id.

    A few queries at a time look at a block of columns; vectors that all of them have abandoned aren't read on.
    """
    slack = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    turned = np.column_stack([vectors, slack]) @ turn
    asked = np.column_stack([queries, np.zeros(len(queries))]) @ turn
    width = turned.shape[1]
    by_id = np.argsort(ids, kind="stable")
    own_from, own_to = (np.searchsorted(ids[by_id], query_ids, side) for side in ("left", "right"))
    found, step = [], max(1, PAIRS // len(ids))
    for begin in range(0, len(queries), step):
        ask, rows = asked[begin : begin + step], np.arange(len(ids))
        far = block_distances(ask, turned, 0)
        for i in range(len(ask)):
            far[i, by_id[own_from[begin + i] : own_to[begin + i]]] = np.inf
        # The likeliest k give a first bound on the distance that matters.
        first = np.argpartition(far, k - 1, axis=1)[:, :k] if len(ids) > k else np.tile(rows, (len(ask), 1))
        bound = ((turned[first] - ask[:, None]) ** 2).sum(axis=2)
        bound = np.where(np.isfinite(np.take_along_axis(far, first, 1)), bound, np.inf).max(axis=1, keepdims=True)
        for d in range(COLUMNS, width, COLUMNS):
            far[far * (width / d) > bound * (1 + CAUTION / np.sqrt(d)) ** 2] = np.inf
            alive = np.isfinite(far).any(axis=0)
            if not alive.all():
                rows, far = rows[alive], far[:, alive]
            far += block_distances(ask, turned[rows], d)
        for i in range(len(ask)):
            left = np.isfinite(far[i])
            near, gap = rows[left], far[i, left]
            if len(near) > k:
                near = near[gap <= np.partition(gap, k - 1)[k - 1] + 1e-9 * longest**2]
            near = np.union1d(near, first[i])
            near = near[ids[near] != query_ids[begin + i]]
            score = (vectors[near] * queries[begin + i]).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), begin + i), near[best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def usable(vectors: DataFrame, column: str) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    x = F.col(column)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return x.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(x, lambda v: v != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, lists: int = 32, probes: int = 24, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` largest inner products found for each query row, the query's own id left out.

    Scores are inner products of the given vectors in double precision; ties go
    to the smaller id.  Vectors that are null, zero or hold null or non-finite
    components take no part, nor do null ids.  All vectors must have one length.
    With ``probes >= lists`` every candidate is looked at.  A query with fewer
    candidates in its lists gets fewer rows; an empty table gives none.

    Large lists are split by id and large sets of queries, too, so copies of
    one vector never meet in one task.
    """
    x = F.col(vector_column).cast("array<double>").alias("x")
    good = vectors.where(usable(vectors, vector_column) & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), x, is_query.alias("asks"))
    sample = good.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("x").toArrow()
    schema = "query_id long, id long, score double"
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    known = stacked(sample.column("x"))
    centres = fit_centres(np.unique(known, axis=0)[np.random.default_rng(1).permutation(len(np.unique(known, axis=0)))], lists)
    longest = float(np.sqrt(good.select(F.max(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))).first()[0]))
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(known.shape[1] + 1,) * 2))[0]

    def assign(many: int, nearest: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    own = stacked(batch.column("x"))
                    # A vector belongs to the nearest centre; a query asks where large products are likeliest.
                    far = (centres**2).sum(axis=1) * nearest - 2 * own @ centres.T
                    cell = np.argsort(far, axis=1, kind="stable")[:, :many]
                    row = np.repeat(np.arange(batch.num_rows), cell.shape[1])
                    yield pa.RecordBatch.from_arrays([pa.array(cell.ravel().astype(np.int32)), batch.column("id").take(pa.array(row)), batch.column("x").take(pa.array(row))], names=["cell", "id", "x"])

        return run

    cells = "cell int, id long, x array<double>"
    placed = good.select("id", "x").mapInArrow(assign(1, True), cells)
    asked = good.where("asks").select("id", "x").mapInArrow(assign(min(probes, len(centres)), False), cells)
    parts = lambda df: {r.cell: -(-r.n // CELL_ROWS) for r in df.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    of_rows, of_queries = parts(placed), parts(asked)

    def split(df: DataFrame, own: dict[int, int], other: dict[int, int], mine: str, theirs: str) -> DataFrame:
        """Numbers the rows' part of their cell, and copies them to each part of the other side."""
        count = lambda d: F.array(*[F.lit(d.get(i, 1)) for i in range(len(centres))])[F.col("cell")]
        return df.withColumn(mine, F.pmod(F.xxhash64("id"), count(own)).cast("int")).withColumn(theirs, F.explode(F.sequence(F.lit(0), count(other) - 1)))

    keys = ["cell", "part", "asking"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        asking, ids = np.asarray(left.column("id")), np.asarray(right.column("id"))
        q, v, score = scan_list(stacked(left.column("x")), asking, stacked(right.column("x")), ids, turn, longest, k)
        return pa.table({"query_id": asking[q], "id": ids[v], "score": score})

    found = split(asked, of_queries, of_rows, "asking", "part").groupBy(*keys).cogroup(split(placed, of_rows, of_queries, "part", "asking").groupBy(*keys)).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
