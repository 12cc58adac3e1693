"""The prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

The trie is found by truncation peeling.  From the deepest level up,
conversations that end at a level merge with the nodes that survived from
below; each node's totals are then complete, its last turn is stripped, and
what is left is grouped again one level higher.

Conversations are first sorted by their turns and dealt into ranges, so that
each task peels the subtrees in its range on its own.  Only nodes on the path to
a range's first or last conversation may have members elsewhere.  Their shares
of each total are kept back and peeled once more, all ranges together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.session import ensure_checkpoint_dir

KEY = 16  # bytes that stand for an opening
NO_ID = np.iinfo(np.int64).max  # stands for a null conv_id, which comes after all others
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PATH = "path binary, words binary"
NODE = "node binary, parent binary, depth long, conv_id long, parent_conv_id long, " + ", ".join(f"{c} long" for c in SUMS)


def turn_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words): a key for each opening of a conversation, shortest first, and the number of words of each turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, words = [], []
            for turns in batch.column("turns"):
                keys, counts = [b""], []
                for turn in turns.as_py() or []:
                    role, text = ((turn[c] or "").encode("utf-8") for c in ("role", "text"))
                    keys.append(blake2b(b"%b%d %b%b" % (keys[-1], len(role), role, text), digest_size=KEY).digest())
                    counts.append(len(text.split()))
                paths.append(b"".join(keys))
                words.append(np.array(counts, np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(words, pa.binary())], names=["conv_id", "path", "words"])

    known = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(int(NO_ID))).alias("conv_id"), "turns")
    return known.mapInArrow(run, f"conv_id long, {PATH}")


class _Paths:
    """Openings and words of conversations that are sorted by path."""

    def __init__(self, paths: list[bytes], words: list[bytes]):
        self.length = np.array([len(p) // KEY for p in paths], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.keys = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
        self.words = np.frombuffer(b"".join(words), np.int64)

    def key(self, row: np.ndarray, depth: int) -> np.ndarray:
        """Keys of the openings of ``depth`` turns; that without turns is zero."""
        return self.keys[self.start[row] + depth - 1] if depth else np.zeros((len(row), 2), np.uint64)

    def last_words(self, row: np.ndarray, depth: int) -> np.ndarray:
        return self.words[self.start[row] + depth - 1] if depth else np.zeros(len(row), np.int64)


def _peel(paths: _Paths, row: np.ndarray, depth: np.ndarray, conv: np.ndarray, sums: np.ndarray, ends: list[int]) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Nodes from what each row adds to its opening of ``depth`` turns, deepest first.

    Nodes on the paths of the rows ``ends`` stay open: they aren't returned, but
    for each of these rows its nodes' smallest conversations and sums so far.
    """
    open_sums = [np.zeros((paths.length[e] + 1, 5), np.int64) + [NO_ID, 0, 0, 0, 0] for e in ends]
    by_depth = np.argsort(-depth, kind="stable")
    level = np.searchsorted(-depth[by_depth], -np.arange(depth.max(initial=0), -2, -1))
    found, below = [], None
    for i, d in enumerate(range(int(depth.max(initial=0)), -1, -1)):
        new = by_depth[level[i] : level[i + 1]]
        at, least, total = row[new], conv[new], sums[new]
        if below:
            at, least, total = np.concatenate([at, below["row"]]), np.concatenate([least, below["conv_id"]]), np.concatenate([total, below["up"]])
        order = np.argsort(at, kind="stable")
        key = paths.key(at[order], d)
        first = np.ones(len(order), bool)
        first[1:] = (key[1:] != key[:-1]).any(axis=1)
        start = np.flatnonzero(first)
        key, at, least, total = key[start], at[order][start], np.minimum.reduceat(least[order], start), np.add.reduceat(total[order], start)
        is_open = np.zeros(len(at), bool)
        for e, kept in zip(ends, open_sums):
            if paths.length[e] >= d:
                mine = (key == paths.key(np.array([e]), d)).all(axis=1) & ~is_open
                kept[d, 0], kept[d, 1:] = least[mine].min(initial=NO_ID), total[mine].sum(axis=0)
                is_open |= mine
        if below:
            place = np.empty(len(order), np.int64)
            place[order] = np.cumsum(first) - 1
            place = place[len(new) :]
            below["parent"], below["parent_conv_id"] = key[place], np.where(is_open[place], NO_ID, least[place])
            found.append(below)
        total[:, 2] = np.where(total[:, 1] == 0, 1, total[:, 2])
        total[:, 3] += (total[:, 0] - 1) * paths.last_words(at, d)
        total, up = total[~is_open], total[~is_open].copy()
        up[:, 1] = 1
        below = {"row": at[~is_open], "node": key[~is_open], "depth": np.full(len(total), d), "conv_id": least[~is_open], "sums": total, "up": up}
    root = below | {"parent": below["node"], "parent_conv_id": np.full(len(below["row"]), NO_ID)}
    return {c: np.concatenate([f[c] for f in [*found, root]]) for c in ("node", "parent", "depth", "conv_id", "parent_conv_id", "sums")}, open_sums


def _node_batch(nodes: dict[str, np.ndarray]) -> pa.RecordBatch:
    key = lambda name: pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), len(nodes[name]), [None, pa.py_buffer(np.ascontiguousarray(nodes[name]))]).cast(pa.binary())
    columns = [key("node"), key("parent"), *(pa.array(nodes[c].astype(np.int64)) for c in ("depth", "conv_id", "parent_conv_id")), *(pa.array(c) for c in np.ascontiguousarray(nodes["sums"].T))]
    return pa.RecordBatch.from_arrays(columns, names=["node", "parent", "depth", "conv_id", "parent_conv_id", *SUMS])


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The closed nodes of one sorted range, and the open sums along its first and last path."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    path, words = table.column("path").to_pylist(), table.column("words").to_pylist()
    paths, n = _Paths(path, words), len(path)
    added = np.tile(np.array([1, 0, 0, 0], np.int64), (n, 1))
    ends = [0, n - 1] if n > 1 else [0]
    nodes, kept = _peel(paths, np.arange(n), paths.length, np.asarray(table.column("conv_id")), added, ends)
    closed = _node_batch(nodes)
    nothing = [pa.nulls(len(closed), pa.binary())] * 3
    yield pa.RecordBatch.from_arrays([*closed.columns, *nothing], names=[*closed.schema.names, "path", "words", "sums"])
    values = [[path[e] for e in ends], [words[e] for e in ends], [k.tobytes() for k in kept]]
    empty = [pa.nulls(len(ends), f.type) for f in closed.schema]
    yield pa.RecordBatch.from_arrays([*empty, *(pa.array(v, pa.binary()) for v in values)], names=[*closed.schema.names, "path", "words", "sums"])


def _peel_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that several ranges may share, from all ranges' open sums."""
    rows = sorted(((r["path"], r["words"], r["sums"]) for b in batches for r in b.to_pylist()), key=lambda r: r[0])
    if rows:
        paths = _Paths([r[0] for r in rows], [r[1] for r in rows])
        sums = np.frombuffer(b"".join(r[2] for r in rows), np.int64).reshape(-1, 5)
        row = np.repeat(np.arange(len(rows)), paths.length + 1)
        depth = np.arange(len(row)) - np.repeat(paths.start + np.arange(len(rows)), paths.length + 1)
        yield _node_batch(_peel(paths, row, depth, sums[:, 0], sums[:, 1:], [])[0])


def conversation_trie(conversations: DataFrame, range_turns: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Two tables: the nodes of the trie, and (conv_id, node), the node at which each conversation ends.

    ``conversations`` has a ``conv_id`` (long) and ``turns``, an array of structs
    with ``role`` and ``text``.  A node is a distinct opening: a sequence of
    first turns, from none (the root) up; its members are the conversations
    that start with it.  Columns of a node:

    - ``node``: key of the opening; ``depth``: its number of turns;
    - ``conv_id``: smallest member; ``parent_conv_id``: that of the opening without its last turn (root: null);
    - ``n_convs``, ``n_children``, ``n_leaves``: members, openings that are one turn longer, and openings
      at or below this one that none continues;
    - ``saved_tokens``: words that need not be processed again if openings are shared: for each node at or
      below this one, the words of its last turn times its members but one.

    Null roles and texts count as empty.  Null or empty ``turns`` are members of
    the root alone.  Repeated rows are members each.  A null ``conv_id`` is a
    member, but no smallest one as long as there are others.  An empty table
    has no nodes.  A task peels about ``range_turns`` turns; the second peeling
    holds two paths for each such range.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    paths = turn_paths(conversations).checkpoint()
    turns = paths.agg(F.sum(F.length("path") / KEY + 1)).first()[0] or 0
    order = ["path", "conv_id"]
    ranges = paths.repartitionByRange(int(turns) // range_turns + 1, *order).sortWithinPartitions(*order)
    peeled = ranges.mapInArrow(_peel_range, f"{NODE}, {PATH}, sums binary").checkpoint()
    shared = peeled.where("path is not null").select("path", "words", "sums").repartition(1).mapInArrow(_peel_open, NODE).checkpoint()
    upper = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper"))
    known = lambda c: F.nullif(c, F.lit(int(NO_ID)))
    closed = peeled.where("path is null").join(upper, "parent", "left").withColumn("parent_conv_id", F.coalesce(known("parent_conv_id"), "upper"))
    columns = ["node", known(F.col("conv_id")).alias("conv_id"), "depth", known(F.col("parent_conv_id")).alias("parent_conv_id"), *SUMS]
    end = F.when(F.length("path") > 0, F.expr(f"substring(path, -{KEY})")).otherwise(F.lit(bytes(KEY)))
    return closed.select(columns).unionByName(shared.select(columns)), paths.select(known(F.col("conv_id")).alias("conv_id"), end.alias("node"))
