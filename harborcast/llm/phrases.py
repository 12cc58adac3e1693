"""Phrases whose words stand together more often than chance, by vertical partitioning of a suffix tree.

Every place in the text starts a suffix, cut off after the longest phrase.  The
tree of these suffixes is too large for one task, so it is partitioned by
prefix, as the ERA construction does: words with more places than the budget of
one task are extended by a second word, and so on, and prefixes are dealt into
groups that each fit the budget.  Each group's subtrees are built on their own
by sorting its suffixes; a phrase's count is the sum of the leaves below it.

Suffixes leave a task as packed columns: equal ones together with their number,
words as places in a small dictionary that travels with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harborcast.llm import words as W
from harborcast.session import ensure_checkpoint_dir

SLICE_BYTES = 8 << 20  # text whose suffixes are sorted and sent together
FILTER_BITS = 1 << 24  # size of the filter of frequent words, for any corpus
BREAK = b"\xff"  # no UTF-8 text holds this byte
_BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r" + bytes(range(65, 91)), BREAK * 10 + bytes(range(97, 123)))
SUFFIXES = "part long, lang string, words binary, letters int, width int, suffixes int, codes binary, counts binary"


def _prefix(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of a prefix that is one word longer."""
    return W.mix(before * np.uint64(31) + word)


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _lang_words(words: list[bytes], lang: str) -> np.ndarray:
    """A key for each word of a language; the language's hash is mixed first, so "es" in ``de`` and "de" in ``es`` differ."""
    return W.mix(W.hash_words(words) ^ W.mix(W.hash_words([lang.encode()])))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order of appearance, where each first stands, and every value's number among them."""
    codes, kinds = pd.factorize(values)
    return kinds, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)), codes


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of one language's texts: its language and words, the words' keys, and each place's word as a number from 1 (0: a break)."""
    pause = W.hash_words([BREAK])[0]
    for batch in batches:
        for lang in pa.compute.unique(batch.column("lang")).to_pylist():
            own = batch.filter(pa.compute.equal(batch.column("lang"), lang))
            for part in W.text_slices([own], SLICE_BYTES):
                keys, words = [], {}
                for texts in W.text_slices([part], 1 << 20):  # few word objects at a time
                    text = BREAK.join(t.translate(_BREAKS) for t in W.text_bytes(texts.column("text")) if t)
                    found = [*text.replace(BREAK, b" \xff ").split(), BREAK]
                    keys.append(W.hash_words(found))
                    kinds, first, _ = _distinct(keys[-1])
                    words.update((k, found[i]) for k, i in zip(kinds.tolist(), first.tolist()))
                kinds, _, codes = _distinct(np.concatenate(keys))
                words = np.array([words[k] for k in kinds.tolist()], dtype=object)
                yield lang, words, _lang_words(list(words), lang), np.where((kinds == pause)[codes], 0, codes + 1)


def _suffixes(codes: np.ndarray, longest: int) -> np.ndarray:
    """A column for each word of the suffixes that start at every place; 0 from the first break on."""
    padded = np.concatenate([codes, np.zeros(longest, codes.dtype)])
    out = np.zeros((longest, len(codes)), np.int32)
    out[0] = codes
    for i in range(1, longest):
        out[i] = np.where(out[i - 1] > 0, padded[i : i + len(codes)], 0)
    return out[:, codes > 0]


def _merged(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes in order, and the sum of each one's counts."""
    if not len(counts):
        return suffixes, counts
    each = 64 // max(1, int(suffixes.max()).bit_length())
    packed = []
    for i in range(0, len(suffixes), each):
        key = np.zeros(len(counts), np.uint64)
        for column in suffixes[i : i + each]:
            key = key << np.uint64(64 // each) | column.astype(np.uint64)
        packed.append(key)
    order = np.lexsort(packed[::-1]) if len(packed) > 1 else np.argsort(packed[0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in packed], axis=0)
    start = np.flatnonzero(new)
    return suffixes[:, order[start]], np.add.reduceat(counts[order], start)


def _extended(prefix: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, level: int, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes go on after a hot prefix of ``level`` words, and the prefixes with one word more."""
    more = _is_in(prefix, hot) & (suffixes[level] > 0)
    return more, _prefix(prefix[more], keys[suffixes[level][more] - 1])


def _prefix_counts(texts: DataFrame, hot: list[np.ndarray]) -> DataFrame:
    """(lang, prefix, n): places of each prefix that is one word longer than the last hot ones (of each word, if there are none)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, keys, codes in _tokens(batches):
            suffixes = _suffixes(codes, len(hot) + 1)
            prefix = keys[suffixes[0] - 1]
            for level, known in enumerate(hot, 1):
                more, prefix = _extended(prefix, suffixes, keys, level, known)
                suffixes = suffixes[:, more]
            found, _, codes = _distinct(prefix)
            n = np.bincount(codes, minlength=len(found))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "prefix", "n"])

    return texts.mapInArrow(run, "lang string, prefix long, n long").groupBy("lang", "prefix").agg(F.sum("n").alias("n"))


def _hot_prefixes(counts: DataFrame, budget: int) -> np.ndarray:
    """Prefixes with more places than one task may hold: at most one for every ``budget`` words of text."""
    rows = counts.where(F.col("n") > budget).select("prefix").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def _frequent_filter(words: DataFrame, least: int) -> np.ndarray:
    """Bits of a fixed-size filter: words whose bit is 0 occur fewer than ``least`` times."""
    bit = F.pmod("prefix", F.lit(FILTER_BITS)) + 1  # these functions count from 1
    bits = words.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS, bool)
    for row in bits.collect():
        start = (row["bucket"] - 1) << 15
        out[start : start + (1 << 15)] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return np.packbits(out)


def _send_suffixes(texts: DataFrame, longest: int, frequent: np.ndarray, hot: list[np.ndarray], parts: int) -> DataFrame:
    """Each slice's distinct suffixes with their numbers, packed by the part of the tree that they belong to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.unpackbits(frequent).astype(bool)
        for lang, words, keys, codes in _tokens(batches):
            # A rare word is in no frequent phrase, so it ends suffixes as a break does.
            stays = np.concatenate([[False], kept[np.mod(keys.view(np.int64), FILTER_BITS)]])
            suffixes = _suffixes(np.where(stays[codes], codes, 0), longest)
            suffixes, counts = _merged(suffixes, np.ones(suffixes.shape[1], np.int64))
            prefix = keys[suffixes[0] - 1]
            for level, known in enumerate(hot, 1):
                more, longer = _extended(prefix, suffixes, keys, level, known)
                prefix[more] = longer
            part = (prefix % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            for own in np.split(order, cuts) if len(order) else []:
                used, _, local = _distinct(np.append(0, suffixes[:, own]))
                # Frequent words get small numbers, whose bytes compress well; 0 stays 0.
                by_use = np.append(0, 1 + np.argsort(-np.bincount(local)[1:], kind="stable"))
                number = np.empty(len(used), np.uint16 if len(used) < 1 << 16 else np.uint32)
                number[by_use] = np.arange(len(used))
                small = number[local[1:]]
                packed = pa.compress(small.view(np.uint8).reshape(-1, small.itemsize).T.tobytes(), codec="zstd", asbytes=True)
                spelt = b" ".join(words[used[by_use[1:]] - 1])
                row = [[int(part[own[0]])], [lang], [pa.compress(spelt, codec="zstd", asbytes=True)], [len(spelt)], [small.itemsize], [len(own)], [packed], [counts[own].astype(np.uint32).tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, (pa.int64(), pa.string(), pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["part", "lang", "words", "letters", "width", "suffixes", "codes", "counts"])

    return texts.mapInArrow(run, SUFFIXES)


def _count_subtrees(table: pa.Table, longest: int, least: int, hot: list[np.ndarray]) -> pa.Table:
    """Phrases of one part of the tree with at least ``least`` places; those that were extended as prefixes have a share of their places here."""
    langs, words, keys, columns, counts, at = [], [], [], [], [], 0
    for row in table.to_pylist():
        own = pa.decompress(row["words"], row["letters"], codec="zstd", asbytes=True).split(b" ")
        size = longest * row["suffixes"] * row["width"]
        parts = np.frombuffer(pa.decompress(row["codes"], size, codec="zstd", asbytes=True), np.uint8).reshape(row["width"], -1)
        code = np.ascontiguousarray(parts.T).view(f"u{row['width']}").astype(np.int64).reshape(longest, -1)
        columns.append(np.where(code > 0, code + at, 0))
        counts.append(np.frombuffer(row["counts"], np.uint32).astype(np.int64))
        keys.append(_lang_words(own, row["lang"]))
        words += own
        langs += [row["lang"]] * len(own)
        at += len(own)
    keys, first, same = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    suffixes, leaves = _merged(np.concatenate([[0], same + 1])[np.concatenate(columns, axis=1)].astype(np.int32), np.concatenate(counts))
    found = []
    new, prefix = np.zeros(suffixes.shape[1], bool), None
    new[:1] = True
    for depth in range(1, longest + 1):
        column = suffixes[depth - 1]
        new[1:] |= column[1:] != column[:-1]
        start = np.flatnonzero(new)
        total = np.add.reduceat(leaves, start)
        keep = total >= least
        if depth <= len(hot):
            prefix = keys[suffixes[0, start] - 1]
            for i in range(1, depth):
                prefix = _prefix(prefix, keys[suffixes[i, start] - 1])
            keep |= _is_in(prefix, hot[depth - 1])
        keep &= column[start] > 0
        for i, n in zip(start[keep].tolist(), total[keep].tolist()):
            kinds = first[suffixes[:depth, i] - 1]
            found.append((langs[kinds[0]], b" ".join(words[k] for k in kinds), depth, n))
    lang, phrase, depth, n = zip(*found) if found else [[]] * 4
    return pa.table({"lang": pa.array(lang, pa.string()), "phrase": pa.array(phrase, pa.binary()).cast(pa.string()), "length": pa.array(depth, pa.int32()), "n": pa.array(n, pa.int64())})


def count_phrases(docs: DataFrame, longest: int = 5, least: int = 100, budget: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """Phrases with at least ``least`` places as (lang, phrase, length, n), and (lang, words): the number of words of each language.

    A task sorts the suffixes of about ``budget`` places; results don't depend on it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = _prefix_counts(texts, []).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("words")).checkpoint()
    hot, counts = [], words
    while len(hot) < longest - 1 and len(found := _hot_prefixes(counts, budget)):
        hot.append(found)
        counts = _prefix_counts(texts, hot).checkpoint()
    parts = 1 + (totals.agg(F.sum("words")).first()[0] or 0) // budget
    sent = _send_suffixes(texts, longest, _frequent_filter(words, least), hot, parts)
    counted = sent.groupBy("part").applyInArrow(lambda t: _count_subtrees(t, longest, least, hot), "lang string, phrase string, length int, n long")
    # Places of prefixes that were extended are spread over several parts.
    phrases = counted.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return phrases.checkpoint(), totals


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, budget: int = 2_000_000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than chance has it.

    Texts are lower-cased (A-Z) and end a phrase at ``. , ; : ! ?`` and line
    ends; words are what stands between spaces and tabs.  Candidates are all
    phrases of 2 to ``longest`` words with at least ``least`` places, overlaps
    included.  A phrase of ``a`` places that is cut in two parts with ``l`` and
    ``r`` places among ``n`` words scores ``1000 * a * n / (l * r)``, rounded
    down; the cut with the lowest score counts (of equal ones the first).
    Phrases that only occur inside one longer candidate are left out.

    Returns (lang, rank, phrase, a, l, r, n, score), ties in order of places
    and then of the phrase's bytes.  Null languages count as ``und``, null and
    empty texts have no words, repeated rows count each, and other columns are
    ignored.  An empty table gives an empty result.
    """
    phrases, totals = count_phrases(docs, longest, least, budget)
    part = lambda name: phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = phrases.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumns({"l_part": F.expr("substring_index(phrase, ' ', k)"), "r_part": F.expr("substring_index(phrase, ' ', k - length)")})
    # Products of counts may pass 64 bits, so they are decimals of up to 38 digits.
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals.withColumnRenamed("words", "n"), "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase inside a longer one is also inside the one that is a word longer.
    inner = F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))
    longer = phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce("inside", F.lit(0)) < F.col("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
