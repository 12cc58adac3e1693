"""Exact k-nearest-neighbour search as a distributed job.

Queries and reference rows are hashed into blocks.  Every (query block,
reference block) pair is one cogroup task that computes the distances in
NumPy and emits only each query's local top k; a per-query
``row_number() <= k`` then merges the local lists (Spark plans it as a
window group limit).  No task sees more than one block of each side and
no query-reference pair is ever written out, so memory per task is
bounded and the shuffle carries about ``queries x ref_blocks x k`` rows.
Ties in distance go to the smaller reference id, everywhere the same way.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The block function runs in Python workers; ship this module's code with
# it so executors need only NumPy and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERY_BLOCK_ROWS = 1024
REF_BLOCK_ROWS = 16384
CHUNK_BYTES = 64 << 20  # size of the differences computed at a time


def _field(df: DataFrame, name: str) -> T.StructField:
    return next(f for f in df.schema.fields if f.name == name)


def _empty(schema: T.StructType) -> pd.DataFrame:
    dtypes = {
        T.DoubleType: "float64", T.FloatType: "float64", T.IntegerType: "int32", T.LongType: "int64", T.BooleanType: "bool",
    }
    return pd.DataFrame({f.name: pd.Series([], dtype=dtypes.get(type(f.dataType), "object")) for f in schema.fields})


def _local_topk(q: pd.DataFrame, r: pd.DataFrame, k: int, q_ids: list[str], r_ids: list[str], payload: list[str], exclude: tuple[str, str] | None, groups: list[str], schema: T.StructType) -> pd.DataFrame:
    out_cols = [f.name for f in schema.fields]
    if q.empty or r.empty:
        return _empty(schema)
    qx = np.vstack([np.asarray(v, dtype=np.float64) for v in q["features"].values])
    rx = np.vstack([np.asarray(v, dtype=np.float64) for v in r["features"].values])
    # Rank of each reference by its id, for deterministic tie-breaking.
    order = r.reset_index(drop=True).sort_values(r_ids, kind="mergesort").index.to_numpy() if r_ids else np.arange(len(r))
    id_rank = np.empty(len(r), dtype=np.int64)
    id_rank[order] = np.arange(len(r))
    excl_r = r[exclude[1]].to_numpy() if exclude else None
    excl_q = q[exclude[0]].to_numpy() if exclude else None
    pick_q, pick_r, pick_d = [], [], []
    step = max(1, CHUNK_BYTES // rx.nbytes)
    for start in range(0, len(q), step):
        block = qx[start : start + step]
        diff = block[:, None, :] - rx[None, :, :]
        dist = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
        if exclude:
            dist = np.where(excl_q[start : start + step, None] == excl_r[None, :], np.inf, dist)
        for i in range(dist.shape[0]):
            d = dist[i]
            finite = np.isfinite(d)
            m = int(finite.sum())
            kk = min(k, m)
            if kk == 0:
                continue
            if kk < m:
                kth = np.partition(d[finite], kk - 1)[kk - 1]
                cand = np.nonzero(finite & (d <= kth))[0]
            else:
                cand = np.nonzero(finite)[0]
            cand = cand[np.lexsort((id_rank[cand], d[cand]))][:kk]
            pick_q.append(np.full(len(cand), start + i))
            pick_r.append(cand)
            pick_d.append(d[cand])
    if not pick_q:
        return _empty(schema)
    qi = np.concatenate(pick_q)
    ri = np.concatenate(pick_r)
    out = {}
    for c in groups:
        out[c] = q[c].to_numpy()[qi]
    for c in q_ids:
        out[c] = q[c].to_numpy()[qi]
    for c in r_ids + payload:
        out[f"nb_{c}"] = r[c].to_numpy()[ri]
    out["distance"] = np.concatenate(pick_d)
    return pd.DataFrame(out)[out_cols]


def knn(
    queries: DataFrame,
    refs: DataFrame,
    k: int,
    q_ids: list[str],
    r_ids: list[str],
    payload: list[str] | None = None,
    groups: list[str] | None = None,
    exclude: tuple[str, str] | None = None,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    ref_block_rows: int = REF_BLOCK_ROWS,
) -> DataFrame:
    """The k nearest references of every query by Euclidean distance over ``features``.

    Returns ``groups + q_ids + nb_<r_ids> + nb_<payload> + distance + rank``
    (rank 1 = nearest).  With ``groups`` the search runs within equal group
    values only.  ``exclude=(q_col, r_col)`` drops references whose r_col
    equals the query's q_col (a query's own row).
    """
    payload = payload or []
    groups = groups or []
    nq = queries.count()
    nr = refs.count()
    qb = max(1, math.ceil(nq / query_block_rows))
    rb = max(1, math.ceil(nr / ref_block_rows))
    qh = F.pmod(F.xxhash64(*[F.col(c) for c in q_ids]), F.lit(qb)).cast("int")
    rh = F.pmod(F.xxhash64(*[F.col(c) for c in r_ids]), F.lit(rb)).cast("int")
    q_cols = list(dict.fromkeys(groups + q_ids + ([exclude[0]] if exclude else []) + ["features"]))
    r_cols = list(dict.fromkeys(groups + r_ids + payload + ([exclude[1]] if exclude else []) + ["features"]))
    # Fresh aliases: queries and references may derive from the same table.
    q = queries.select(*[F.col(c).alias(c) for c in q_cols]).withColumn("_qb", qh).withColumn("_rb", F.explode(F.sequence(F.lit(0), F.lit(rb - 1))))
    r = refs.select(*[F.col(c).alias(c) for c in r_cols]).withColumn("_rb", rh).withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1))))
    fields = [_field(queries, c) for c in groups + q_ids]
    fields += [T.StructField(f"nb_{c}", _field(refs, c).dataType) for c in r_ids + payload]
    fields.append(T.StructField("distance", T.DoubleType()))
    schema = T.StructType(fields)

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _local_topk(left, right, k, q_ids, r_ids, payload, exclude, groups, schema)

    keys = groups + ["_qb", "_rb"]
    local = q.groupBy(*keys).cogroup(r.groupBy(*keys)).applyInPandas(run, schema)
    w = Window.partitionBy(*groups, *q_ids).orderBy("distance", *[f"nb_{c}" for c in r_ids])
    return local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
