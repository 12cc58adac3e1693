"""Removal of long word passages that already occurred earlier in the corpus.

The method is recompression.  Every document starts as its sequence of words;
rounds then replace runs of one symbol and pairs of neighbouring symbols by new
symbols.  A symbol's name is a hash of what it stands for, and whether two
neighbours pair up depends on their names alone, so the same passage is cut
into the same interior symbols in every document, on every machine, without a
table of names.  Only short symbols pair up, which keeps symbols shorter than
the window.

For each symbol the range of words that decided it is known.  A window that
holds such a range which occurs once in the corpus can't be a repeat.  That
settles most windows; the others are compared exactly, by 96-bit hashes of
their words.  Both comparisons exchange packed keys (see ``blocks``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from harborcast.llm import blocks as B
from harborcast.llm import words as W

PAIR_ROUNDS = 6
PAIRED_WORDS = 4  # symbols of more words don't pair up any more
SLICE_BYTES = 1 << 20
ADDED = ("n_words", "n_removed", "kept_text")
KEYS = "_block int, slice int, keys binary, checks binary"
FLAGS = "_block int, slice int, flags binary"


def interior_symbols(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Recompresses word-hash sequences; returns the word range [low, high) that decided each final symbol.

    ``counts`` holds the words of each document.  Ranges that reach over a
    document's edge are left out, as other text could stand there elsewhere.
    """
    n = len(words)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    doc = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    new = np.ones(n, bool)
    new[1:] = (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])
    start = np.flatnonzero(new).astype(np.int32)
    end = np.append(start[1:], np.int32(n))
    doc = doc[start]
    name = W.mix(words[start] + (end - start).astype(np.uint64))
    low, high = start - 1, end + 1  # a run is known by the words beside it
    for turn in range(PAIR_ROUNDS):
        free = (end - start) <= PAIRED_WORDS
        right = (W.mix(name + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        first, second = free & ~right, free & right
        joined = doc[1:] == doc[:-1]
        pair = np.flatnonzero(joined & first[:-1] & second[1:])
        # A symbol that stays single was decided by the neighbour that it could have joined, too.
        after = np.append(np.where(joined, high[1:], end[:-1] + 1), end[-1] + 1)
        before = np.append(start[0] - 1, np.where(joined, low[:-1], start[1:] - 1))
        next_high = np.where(first, np.maximum(high, after), high)
        next_low = np.where(second, np.minimum(low, before), low)
        next_low[pair] = np.minimum(low[pair], low[pair + 1])
        next_high[pair] = np.maximum(high[pair], high[pair + 1])
        name[pair] = W.mix(name[pair] * np.uint64(3) + name[pair + 1])
        end[pair] = end[pair + 1]
        keep = np.ones(len(start), bool)
        keep[pair + 1] = False
        start, end, doc, name, low, high = (x[keep] for x in (start, end, doc, name, next_low, next_high))
    ends = np.cumsum(counts)
    inside = (low >= (ends - counts)[doc]) & (high <= ends[doc])
    return low[inside].astype(np.int64), high[inside].astype(np.int64)


def _ordered(table: pa.Table, id_column: str) -> pa.Table:
    """Rows by id (null first); rows with one id by their text."""
    order = table.select([id_column, "text"]).append_column("_row", pa.array(np.arange(table.num_rows)))
    order = order.sort_by([(id_column, "ascending"), ("text", "ascending")]).column("_row")
    order = np.asarray(order)
    nulls = np.asarray(table.column(id_column).is_null())[order]
    return table.take(pa.array(np.concatenate([order[nulls], order[~nulls]])))


def _grouped(keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by (key, check), stable, and whether each row in that order differs from the one before."""
    order = np.argsort(keys, kind="stable")
    a, b = keys[order], checks[order]
    same = a[1:] == a[:-1]
    if (same & (b[1:] != b[:-1])).any():
        order = np.lexsort((checks, keys))
        a, b = keys[order], checks[order]
        same = a[1:] == a[:-1]
    new = np.ones(len(order), bool)
    new[1:] = ~(same & (b[1:] == b[:-1]))
    return order, new


def _packed(block: int, keys: np.ndarray, checks: np.ndarray, slices: int) -> list[tuple]:
    edges = B.slice_edges(keys, slices)
    return [(block, i, keys[a:b].tobytes(), checks[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]


def _answers(table: pa.Table, earlier: bool) -> pa.Table:
    """For one slice: which of each block's keys other blocks have, too (or earlier blocks only)."""
    rows = sorted(zip(*(B.column_values(table, c) for c in ("_block", "slice", "keys", "checks"))), key=lambda r: r[0])
    if rows[0][1] < 0:  # what a block left for itself
        return pa.table({"_block": pa.array([r[0] for r in rows], pa.int32()), "slice": pa.array([r[1] for r in rows], pa.int32()), "flags": pa.array([r[2] for r in rows], pa.binary())})
    keys = np.concatenate([np.frombuffer(r[2], np.uint64) for r in rows])
    checks = np.concatenate([np.frombuffer(r[3], np.uint32) for r in rows])
    order, new = _grouped(keys, checks) if len(checks) else _grouped(keys, np.zeros(len(keys), np.uint8))
    repeated = ~new
    if not earlier:
        repeated[:-1] |= ~new[1:]
    flags = np.empty(len(keys), bool)
    flags[order] = repeated
    cuts = np.cumsum([0] + [len(r[2]) // 8 for r in rows])
    packed = [B.packed_flags(flags[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table({"_block": pa.array([r[0] for r in rows], pa.int32()), "slice": pa.array([r[1] for r in rows], pa.int32()), "flags": pa.array(packed, pa.binary())})


def _flags(answers: pa.Table, keys: np.ndarray, slices: int) -> np.ndarray:
    """The answers of all slices, in the order of the block's sorted keys."""
    out, edges = np.zeros(len(keys), bool), B.slice_edges(keys, slices)
    for i, data in zip(B.column_values(answers, "slice"), B.column_values(answers, "flags")):
        if i >= 0:
            out[edges[i] : edges[i + 1]] = B.unpacked_flags(data, edges[i + 1] - edges[i])
    return out


def _table(rows: list[tuple]) -> pa.Table:
    block, piece, keys, checks = zip(*rows) if rows else ((), (), (), ())
    return pa.table({"_block": pa.array(block, pa.int32()), "slice": pa.array(piece, pa.int32()), "keys": pa.array(keys, pa.binary()), "checks": pa.array(checks, pa.binary())})


def _slices(table: pa.Table):
    """(texts, word hashes, word counts) of the block's documents, a few at a time."""
    for part in W.text_slices(table.select(["text"]).to_batches(), SLICE_BYTES):
        texts = W.text_bytes(part.column("text"))
        yield texts, *W.text_hashes(texts)


def _symbol_ranges(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Key, low and high of each interior symbol's range over the whole block, the documents' word counts, and all words."""
    keys, lows, highs, sizes, at = [], [], [], [], 0
    for _, words, counts in _slices(table):
        low, high = interior_symbols(words, counts)
        keys.append(W.RangeHash(words)(low, high))
        lows.append(low + at)
        highs.append(high + at)
        sizes.append(counts)
        at += len(words)
    join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind)
    return join(keys, np.uint64), join(lows, np.int64), join(highs, np.int64), join(sizes, np.int64), at


def _window_keys(table: pa.Table, wanted: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Key and check of the windows that start at the wanted words."""
    keys, checks, at = [np.empty(0, np.uint64)], [np.empty(0, np.uint32)], 0
    for _, words, _ in _slices(table):
        start = np.flatnonzero(wanted[at : at + len(words)])
        if len(start):
            keys.append(W.RangeHash(words)(start, start + window))
            checks.append((W.RangeHash(words, base=0xD1342543DE82EF95)(start, start + window) >> np.uint64(32)).astype(np.uint32))
        at += len(words)
    return np.concatenate(keys), np.concatenate(checks)


def mark_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id", blocks: int | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with the words of repeated windows taken out.

    A window is ``window`` consecutive words of one document.  A word goes if
    any window over it has a word sequence that also starts earlier: in a
    document with a smaller id, or earlier in the same document.  The first
    occurrence of a passage therefore always stays.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the kept words joined by
    one space; null for null text); input columns of these names are replaced.
    Empty and null texts have no words.  Rows that share an id are taken in the
    order of their texts, so an exact repeat of a row loses its windows.  An
    empty table gives an empty result.

    ``blocks`` (default: the session's shuffle partitions) sets how many groups
    of documents are worked on at a time; results don't depend on it.
    """
    n = blocks or B.default_blocks(docs)
    docs = docs.drop(*ADDED, "_block")
    placed = B.with_range_block(docs, id_column, n)
    texts = placed.select("_block", id_column, "text")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])

    def symbols(table: pa.Table) -> pa.Table:
        keys = np.unique(_symbol_ranges(table)[0])
        return _table(_packed(table.column("_block")[0].as_py(), keys, np.empty(0, np.uint32), n))

    def open_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, block = _ordered(table, id_column), table.column("_block")[0].as_py()
        keys, low, high, counts, total = _symbol_ranges(table)
        known, place, times = np.unique(keys, return_inverse=True, return_counts=True)
        once = ((times == 1) & ~_flags(answers, known, n))[place] & (high - low <= window)
        # Windows that hold a range which occurs once start at high - window ... low.
        change = np.bincount(np.maximum(high[once] - window, 0), minlength=total + 1) - np.bincount(low[once] + 1, minlength=total + 1)
        wanted = np.cumsum(change[:total]) == 0
        wanted &= np.arange(total) + window <= np.repeat(np.cumsum(counts), counts)
        keys, checks = _window_keys(table, wanted, window)
        order, new = _grouped(keys, checks)
        first = order[new]
        return _table([(block, -1 - block, B.packed_flags(wanted), b""), *_packed(block, keys[first], checks[first], n)])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _ordered(table, id_column)
        own = next(f for i, f in zip(B.column_values(answers, "slice"), B.column_values(answers, "flags")) if i < 0)
        wanted = np.unpackbits(np.frombuffer(own, np.uint8)).astype(bool)
        keys, checks = _window_keys(table, wanted, window)
        order, new = _grouped(keys, checks)
        repeated = np.empty(len(keys), bool)
        repeated[order] = ~new
        first = order[new]
        repeated[first] |= _flags(answers, keys[first], n)
        start = np.flatnonzero(wanted)[repeated]
        change = np.zeros(len(wanted) + window + 1, np.int32)
        change[start] += 1
        change[start + window] -= 1
        gone, at = np.cumsum(change) > 0, 0
        n_words, n_removed, kept = [], [], []
        for part in W.text_slices(table.select(["text"]).to_batches(), SLICE_BYTES):
            for text in W.text_bytes(part.column("text")):
                words = text.split() if text else []
                out = gone[at : at + len(words)]
                at += len(words)
                n_words.append(len(words))
                n_removed.append(int(out.sum()))
                if n_removed[-1]:
                    words = [words[i] for i in np.flatnonzero(~out)]
                kept.append(None if text is None else b" ".join(words))
        added = {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
        table = table.drop_columns(["_block"])
        for name, values in added.items():
            table = table.append_column(name, values)
        return table

    by_slice = texts.groupBy("_block").applyInArrow(symbols, KEYS)
    shared = by_slice.groupBy("slice").applyInArrow(lambda t: _answers(t, earlier=False), FLAGS)
    windows = texts.groupBy("_block").cogroup(shared.groupBy("_block")).applyInArrow(open_windows, KEYS)
    earlier = windows.groupBy("slice").applyInArrow(lambda t: _answers(t, earlier=True), FLAGS)
    return placed.groupBy("_block").cogroup(earlier.groupBy("_block")).applyInArrow(cut, schema)
