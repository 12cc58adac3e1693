"""Near-duplicate documents by the share of word shingles that they have in common.

One hash function orders a document's shingles and deals them into bins; the
first of each bin is its signature there.  An empty bin takes over the value of
another one, the first filled one in a random order of its own (optimal
densification), so short documents have full signatures too.  Bins are read in
bands, and documents that agree in a whole band share a bucket.

A bucket proposes a star, not all its pairs: its members are compared with one
of them, on their full sets of shingles, and then with the one that most links
lead to.  What links connect needs no more comparison.  In buckets where some
members stay apart, these are compared with all others inside the task, which
returns links only.  No link inside a bucket is therefore lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.llm import words as W
from harborcast.llm.blocks import join_classes, stored
from harborcast.operators.components import connected_components
from harborcast.session import ensure_checkpoint_dir

BANDS, ROWS = 40, 6  # two documents that share 85 % of their shingles miss each other in all bands once in 10 ** 8 cases
STARS = 2  # comparisons with one member of each bucket, before those that stay apart are compared with all
BLOCK_SHINGLES = 2_000_000  # shingles of a bucket that one task holds, twice
SET = ["a", "b"]  # two hashes that stand for a set of shingles


def _shingles(texts: list[bytes | None], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as hashes, in order, and how many each text has."""
    hashes, counts = W.text_hashes([t.lower() if t else t for t in texts])
    end = np.cumsum(counts)
    number = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), number)
    start = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + np.repeat(end - counts, number)
    found = W.RangeHash(hashes)(start, np.minimum(start + length, end[text]))
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return found[new], np.bincount(text[new], minlength=len(texts))


def _set_hashes(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = lambda values: np.diff(np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])[np.concatenate([[0], np.cumsum(counts)])])
    return sums(W.mix(shingles)), sums(W.mix(shingles + np.uint64(0x9E3779B97F4A7C15)))


def _detours(bins: int) -> np.ndarray:
    """For each bin, all bins in a random order."""
    return np.argsort(np.random.default_rng(0).random((bins, bins)), axis=1)


def _band_keys(shingles: np.ndarray, counts: np.ndarray, bands: int, rows: int, detours: np.ndarray) -> np.ndarray:
    """One key per band for each text that has shingles."""
    bins, n = bands * rows, int((counts > 0).sum())
    text = np.repeat(np.arange(n), counts[counts > 0])
    place = text * bins + ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    filled, first = np.unique(place, return_index=True)  # shingles are in order, so the first is the smallest
    signature, full = np.zeros(n * bins, np.uint64), np.zeros(n * bins, bool)
    signature[filled], full[filled] = shingles[first], True
    empty, turn = np.flatnonzero(~full), 0
    while len(empty):
        source = empty // bins * bins + detours[empty % bins, turn]
        found = full[source]
        signature[empty[found]] = signature[source[found]]
        empty, turn = empty[~found], turn + 1
    keys = np.tile(np.arange(bands, dtype=np.uint64), n)
    for column in signature.reshape(-1, rows).T:
        keys = W.mix(keys * np.uint64(31) + column)
    return keys.reshape(n, bands)


def shingle_sets(docs: DataFrame, length: int, id_column: str, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(id, n_shingles, a, b, buckets): size and hashes of each row's set, and its buckets (none for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detours = _detours(bands * rows)
        for part in W.text_slices(batches, 1 << 20):
            shingles, counts = _shingles(W.text_bytes(part.column("text")), length)
            keys = _band_keys(shingles, counts, bands, rows, detours)
            ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
            buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))
            sets = [pa.array(h.view(np.int64)) for h in _set_hashes(shingles, counts)]
            yield pa.RecordBatch.from_arrays([part.column(id_column), pa.array(counts.astype(np.int64)), *sets, buckets], names=[id_column, "n_shingles", *SET, "buckets"])

    kept = docs.select(id_column, "text")
    return kept.mapInArrow(run, f"`{id_column}` {kept.schema[0].dataType.simpleString()}, n_shingles long, a long, b long, buckets array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame, length: int, id_column: str) -> DataFrame:
    """(node, shingles) of the given sets, from the texts of the documents they were first seen in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.text_slices(batches, 1 << 20):
            shingles, counts = _shingles(W.text_bytes(part.column("text")), length)
            sets = [pa.array(h.view(np.int64)) for h in _set_hashes(shingles, counts)]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*sets, lists], names=[*SET, "shingles"])

    wanted = nodes.select(F.col("first").alias("_first")).distinct()
    texts = docs.select(id_column, "text").join(wanted, F.col(id_column).eqNullSafe(F.col("_first")), "left_semi")
    found = texts.select("text").mapInArrow(run, "a long, b long, shingles array<long>")
    return found.join(nodes.select("node", *SET), SET).dropDuplicates(["node"]).select("node", "shingles")


def _near_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose sets share at least ``percent`` of all their shingles, counted on the full sets."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(side("u"), "u").join(side("v"), "v")
    common = F.size(F.array_intersect("u_set", "v_set"))
    return both.where(100 * common >= percent * (F.size("u_set") + F.size("v_set") - common)).select("u", "v")


def _separate_links(table: pa.Table, percent: int) -> pa.Table:
    """Links between sets of different components, at most one from a set to each other component."""
    node, component = (np.asarray(table.column(c)) for c in ("node", "component"))
    lists = table.column("shingles").combine_chunks()
    size, parts = np.diff(np.asarray(lists.offsets)), np.asarray(lists.flatten())
    start = np.cumsum(size) - size
    kinds, place = np.unique(parts, return_inverse=True)
    names, which, times = np.unique(component, return_inverse=True, return_counts=True)
    mine, u, v = np.zeros(len(kinds), np.int64), [], []
    for i in np.flatnonzero(which != times.argmax()):  # of two components, one isn't the largest
        own = place[start[i] : start[i] + size[i]]
        mine[own] = 1
        common = np.add.reduceat(mine[place], start)
        mine[own] = 0
        near = np.flatnonzero((100 * common >= percent * (size + size[i] - common)) & (which != which[i]))
        v += node[near[np.unique(which[near], return_index=True)[1]]].tolist()
        u += [node[i]] * (len(v) - len(u))
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def _rest_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that are in different components, found without listing pairs.

    A bucket of over ``BLOCK_SHINGLES`` is cut into blocks, and each task compares two of them.
    """
    blocks = members.groupBy("bucket").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = other.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component")
    return tasks.join(sets, "node").groupBy("bucket", "low", "high").applyInArrow(lambda t: _separate_links(t, percent), "u long, v long").distinct()


def _linked_sets(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame | None:
    """(node, component) of all sets that links connect; None if no bucket holds two sets."""
    columns = ["bucket", "node", "n_shingles"]
    links, groups = None, None
    members = members.withColumns({"component": F.col("node"), "links": F.lit(0)})
    for turn in range(STARS + 1):
        if members.isEmpty():
            break
        if turn < STARS:
            first = members.groupBy("bucket").agg(F.min(F.struct(-F.col("links"), "node", "n_shingles", "component")).alias("c"))
            star = first.select("bucket", F.col("c.node").alias("centre"), F.col("c.n_shingles").alias("c_size"), F.col("c.component").alias("c_component"))
            alike = 100 * F.least("n_shingles", "c_size") >= percent * F.greatest("n_shingles", "c_size")
            pairs = members.join(star, "bucket").where((F.col("component") != F.col("c_component")) & alike)
            found = _near_pairs(pairs.select(F.col("node").alias("u"), F.col("centre").alias("v")).distinct(), sets, percent)
            members = members.join(star.select("bucket", F.col("centre").alias("node")), ["bucket", "node"], "left_anti")
        else:
            found = _rest_links(members, sets, percent)
        found = stored(found, "links")
        links = found if links is None else links.union(found)
        groups = stored(connected_components(links, "u", "v"), "groups")
        if turn < STARS:
            degree = links.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
            rest = members.select(columns).join(groups, "node", "left").join(degree, "node", "left")
            rest = rest.withColumns({"component": F.coalesce("component", "node"), "links": F.coalesce("links", F.lit(0))})
            # Where all that is left is connected, no comparison could add anything.
            apart = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("bucket")
            members = stored(rest.join(apart, "bucket", "left_semi"), "members")
    return groups


def near_duplicate_sets(docs: DataFrame, shingle: int = 5, percent: int = 85, id_column: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id): size of each document's set of shingles, and its group of near-duplicates.

    A-Z are lower-cased; words are runs of anything but ASCII white space, and
    a set holds the distinct runs of ``shingle`` words (of all words, where
    there are fewer).  Documents link if their common shingles are at least
    ``percent`` percent of both sets together; ``component_id`` is the smallest
    id that links lead to, the document's own included.

    Null texts and texts without words have an empty set and link to nothing.
    Rows that share an id keep a row each.  A null id is never the smallest of
    a group that has others.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = shingle_sets(docs, shingle, id_column).checkpoint()
    rows = prints.where("n_shingles > 0").withColumn("_row", F.monotonically_increasing_id())
    # Equal sets are one node, however many documents have them.
    nodes = rows.groupBy(*SET, "n_shingles").agg(F.min("_row").alias("node"), F.min(id_column).alias("first"), F.first("buckets").alias("buckets")).checkpoint()
    placed = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    who = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"who{i}") for i in (0, 1)]
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), *who).where("n > 1")
    once = shared.groupBy("n", "who0", "who1").agg(F.min("bucket").alias("bucket"))  # many buckets hold the same sets
    members = placed.join(once.select("bucket"), "bucket", "left_semi").checkpoint()
    candidates = nodes.drop("buckets").join(members.select("node").distinct(), "node", "left_semi").checkpoint()
    groups = _linked_sets(_full_sets(docs, candidates, shingle, id_column).checkpoint(), members, percent)
    named = nodes.drop("buckets")
    named = named.join(groups, "node", "left") if groups else named.withColumn("component", F.col("node"))
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, "component").select(*SET, "n_shingles", "component_id")
    grouped = join_classes(prints.where("n_shingles > 0").drop("buckets"), classes, [*SET, "n_shingles"])
    alone = prints.where("n_shingles = 0").withColumn("component_id", F.col(id_column))
    columns = [id_column, "n_shingles", "component_id"]
    return grouped.select(columns).unionByName(alone.select(columns))
