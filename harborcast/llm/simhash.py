"""Groups of near-identical documents by SimHash fingerprints, without missing a pair.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles.  Documents link when their fingerprints differ in few bits.

Candidates come from covering locality-sensitive hashing.  Every bit position
gets a non-zero code of ``distance + 1`` bits; each non-zero mask code keeps
the positions whose code has odd overlap with it.  At most ``distance``
differing positions never span all codes, so some mask keeps none of them, and
the pair shares that mask's bucket.  Every candidate's distance is then
counted, so links are exact as well as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from harborcast.llm import words as W
from harborcast.llm.blocks import join_classes
from harborcast.operators.components import connected_components
from harborcast.session import ensure_checkpoint_dir

SEED = 42
SHORT_RUN = 12  # longer buckets are searched group by group instead of pair by pair
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def masks(distance: int) -> list[int]:
    """Bit masks such that any two 64-bit values within ``distance`` bits agree on all bits of some mask."""
    codes = [1 + i % ((2 << distance) - 1) for i in range(64)]
    return [sum(1 << i for i, c in enumerate(codes) if (c & mask).bit_count() % 2) for mask in range(1, 2 << distance)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _fingerprints(texts: list[bytes | None], shingle: int) -> np.ndarray:
    hashes, sizes = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split() if text else []
        if words:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            last = min(shingle, len(words)) - 1
            own = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())]
            sizes[i] = len(own)
            hashes += own
    parts = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    doc = np.repeat(np.arange(len(texts)), sizes) * 256
    out = np.zeros((len(texts), 64), np.uint8)
    for j in range(8):
        seen = np.bincount(doc + parts[:, j], minlength=256 * len(texts)).reshape(-1, 256)
        out[:, 8 * j : 8 * j + 8] = 2 * (seen @ BITS) > sizes[:, None]
    return np.packbits(out, axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id") -> DataFrame:
    """(id, fingerprint) for every row; the fingerprint is a signed long that holds the 64 bits.

    A-Z are lower-cased; words are runs of anything but ASCII white space.  A
    bit is 1 if it is set in over half of the shingles' XXH64 hashes.  Texts of
    fewer words are one shingle; null and empty texts get fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.text_slices(batches, 1 << 20):
            prints = _fingerprints(W.text_bytes(part.column("text")), shingle)
            yield pa.RecordBatch.from_arrays([part.column(id_column), pa.array(prints.view(np.int64))], names=[id_column, "fingerprint"])

    kept = docs.select(id_column, "text")
    return kept.mapInArrow(run, f"`{id_column}` {kept.schema[0].dataType.simpleString()}, fingerprint long")


def _near(values: np.ndarray, value: np.uint64, distance: int) -> np.ndarray:
    return np.bitwise_count(values ^ value) <= distance


def _groups_of(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links each value of one large bucket to one member of its group: a search that drops what it has reached."""
    rest = values
    while len(rest):
        first, queue, rest = rest[0], [rest[:1]], rest[1:]
        while queue:
            for value in queue.pop():
                near = _near(rest, value, distance)
                if near.any():
                    found, rest = rest[near], rest[~near]
                    queue.append(found)
                    yield np.full(len(found), first), found


def _links(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the values of each run of equal keys: enough to connect what is connected."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(keys)))
    left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    short = np.repeat(size <= SHORT_RUN, size)
    for step in range(1, min(SHORT_RUN, int(size.max(initial=0)))):
        i = np.flatnonzero((keys[step:] == keys[:-step]) & short[step:])
        i = i[np.bitwise_count(values[i] ^ values[i + step]) <= distance]
        left.append(values[i])
        right.append(values[i + step])
    for s, n in zip(start[size > SHORT_RUN], size[size > SHORT_RUN]):
        for a, b in _groups_of(values[s : s + n], distance):
            left.append(a)
            right.append(b)
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b): links between distinct fingerprints within ``distance`` bits, enough to connect every such pair."""
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("k")) for i, m in enumerate(masks(distance))])
    buckets = prints.select("fingerprint", F.inline(tables)).repartition("t", "k").sortWithinPartitions("t", "k")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for batch in _and_end(batches):
            if batch is not None:
                k = np.asarray(batch.column("k")).view(np.uint64) * np.uint64(31) + np.asarray(batch.column("t")).astype(np.uint64)
                keys, values = np.concatenate([keys, k]), np.concatenate([values, np.asarray(batch.column("fingerprint")).view(np.uint64)])
            # The last bucket may go on in the next batch.
            done = len(keys) if batch is None else int(np.argmax(keys == keys[-1])) if len(keys) else 0
            a, b = _links(keys[:done], values[:done], distance)
            keys, values = keys[done:], values[done:]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return buckets.mapInArrow(run, "a long, b long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_column: str = "doc_id") -> DataFrame:
    """(id, fingerprint, component_id): the group of near-identical documents that each document belongs to.

    Two documents link if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that links lead to, the
    document's own included.  Documents without words share fingerprint zero
    and link like any others.  Rows that share an id keep a row each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_column).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    groups = connected_components(near_links(distinct.select("fingerprint"), distance))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, "component").select("fingerprint", "component_id")
    return join_classes(prints, classes, ["fingerprint"]).select(id_column, "fingerprint", "component_id")
