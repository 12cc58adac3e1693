"""Blocks of documents and the exchange of packed keys between them.

Questions such as "does this word window occur in an earlier document?" need
every window of the corpus to meet its equals.  Instead of one row per window,
each block of documents sends one row per *slice* of the hash range, holding
the block's sorted distinct keys as packed binary.  A key that a third of all
documents share is then sent once per block, slices stay even, and answers
return in the order of the keys, so that no ids have to travel with them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.session import fresh_path


def default_blocks(docs: DataFrame) -> int:
    """As many blocks as the session has shuffle partitions, so one setting sizes every task."""
    return max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def blocks_by_size(docs: DataFrame, most_bytes: int = 64 << 20) -> int:
    """``default_blocks``, or as many as keep a block of ``text`` near ``most_bytes`` whatever the session's setting is."""
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    return max(default_blocks(docs), -(-size // most_bytes))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` has it in any case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def with_range_block(docs: DataFrame, id_column: str, blocks: int, name: str = "_block") -> DataFrame:
    """Adds the document's block: ranges of ids, in order, with about equally many documents each (null ids: block 0)."""
    bounds = sorted(set(docs.approxQuantile(id_column, [i / blocks for i in range(1, blocks)], 0.2 / blocks))) if blocks > 1 else []
    edges = np.array(bounds, dtype=np.float64)

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(edges, ids.to_numpy(dtype=np.float64, na_value=-np.inf), side="right")
        return pd.Series(found.astype(np.int32))

    return docs.withColumn(name, block_of(F.col(id_column)) if bounds else F.lit(0))


def join_classes(rows: DataFrame, classes: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of ``rows`` with one row of ``classes`` for each key, where one key may hold most rows.

    Each partition of ``rows`` fetches the classes of its distinct keys, and its
    rows then join by partition and key, so no task reads more of a key than a
    partition holds.  ``rows`` must come from a checkpoint or a written table,
    whose partitions stay the same.
    """
    placed = rows.withColumn("_part", F.spark_partition_id())
    known = placed.select("_part", *keys).distinct().join(classes, keys)
    return placed.join(known, ["_part", *keys]).drop("_part")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written under the shared checkpoint folder and read back.

    A checkpoint also keeps what the optimiser has inferred about its columns,
    which grows from turn to turn of a loop; a written table starts afresh.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slice_edges(keys: np.ndarray, slices: int) -> np.ndarray:
    """Where each slice of the 64-bit hash range begins and ends in the sorted keys.

    Keys that differ in their last six bits only are in one slice.
    """
    starts = [(i << 64) // slices & -64 for i in range(1, slices)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(starts, dtype=np.uint64)), [len(keys)]]).astype(np.int64)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and each value's place among them; sorts only the distinct ones."""
    codes, found = pd.factorize(values)
    order = np.argsort(found)
    rank = np.empty(len(found), np.int64)
    rank[order] = np.arange(len(found))
    return found[order], rank[codes]


def packed_numbers(values: np.ndarray) -> bytes:
    """Numbers from 0 to 2^64 - 1, compressed byte by byte: all lowest bytes first, then the next ones that any number needs."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(values).to_bytes(8, "little") + bytes([width]) + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked_numbers(data: bytes) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), data[8]
    values = np.zeros((n, 8), np.uint8)
    values[:, :width] = np.frombuffer(pa.decompress(data[9:], n * width, codec="zstd", asbytes=True), np.uint8).reshape(width, n).T
    return values.view(np.uint64).ravel()


def packed_flags(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unpacked_flags(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def column_values(table: pa.Table, name: str) -> list:
    return table.column(name).to_pylist()
