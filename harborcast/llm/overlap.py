"""Benchmark passages in training documents, found by winnowing.

Every text is reduced to fingerprints: of each ``window - SHINGLE + 1``
consecutive word shingles the smallest hash is kept.  A passage of ``window``
words that a document shares with a benchmark item has the same smallest hash
in both, so joining fingerprints misses none.  Only the documents that this
join finds are read again: around each shared fingerprint the windows are
compared word by word.

All of it is column expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are letters, digits and characters beyond ASCII.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ADDED = ("n_words", "n_hit", "items", "contaminated")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The text's words with A-Z lower-cased; none for null."""
    text = F.coalesce(text, F.lit(""))
    # lower() also changes letters beyond ASCII; it is only the quick way for texts without them.
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(folded, BREAKS), "")


def runs(values: Column, n: int, of: Callable[[Column], Column]) -> Column:
    """``of`` applied to each ``n`` consecutive values; nothing for shorter arrays."""
    return F.transform(F.when(F.size(values) >= n, F.sequence(F.lit(1), F.size(values) - n + 1)).otherwise(F.array().cast("array<int>")), lambda i: of(F.slice(values, i, n)))


def shingles(own_words: Column, n: int = SHINGLE) -> Column:
    return let(F.transform(own_words, lambda w: F.xxhash64(w)), lambda h: runs(h, n, F.xxhash64))


def fingerprints(own_words: Column, window: int) -> Column:
    return let(shingles(own_words), lambda s: F.array_distinct(runs(s, window - SHINGLE + 1, F.array_min)))


def _every_passage(size: int) -> Column:
    """(start, passage) at each place of the text."""
    joined = lambda w: runs(w, size, lambda x: F.array_join(x, " "))
    return let(words(F.col("text")), lambda w: F.transform(joined(w), lambda x, i: F.struct(i.alias("start"), x.alias("passage"))))


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """(size, passage, items): each distinct window of the items; a shorter item is one window."""
    own = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - size + 1))
    return own.select("item_id", size.alias("size"), "w", starts.alias("i")).groupBy("size", F.array_join(F.slice("w", F.col("i"), F.col("size")), " ").alias("passage")).agg(F.collect_set("item_id").alias("items"))


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id") -> DataFrame:
    """All rows and columns of ``docs`` with the benchmark ``items`` (item_id, text) that they hold.

    A window is ``window`` consecutive words of an item, or a whole item that
    is shorter.  Adds ``n_words``; ``n_hit``, the words inside any occurrence
    of a window; ``items``, the sorted ids (as strings) of items with such
    windows; and ``contaminated`` (``n_hit`` > 0).  Null and empty texts have
    no words, items without words have no windows, and null item ids aren't
    listed.  Repeated rows get the same result each.  Input columns of the four
    new names are replaced.
    """
    docs = docs.drop(*ADDED)
    row = F.xxhash64(id_column, "text").alias("_row")
    texts = docs.select(F.col(id_column).alias("_id"), row, "text")
    windows = _item_windows(items, window).checkpoint()
    long_items = items.select(F.explode(fingerprints(words(F.col("text")), window)).alias("f")).distinct()
    shared = texts.select("_id", "_row", F.explode(fingerprints(words(F.col("text")), window)).alias("f")).join(long_items, "f", "left_semi")
    found = shared.groupBy("_id", "_row").agg(F.collect_set("f").alias("f"))
    same = lambda other: F.col("t._id").eqNullSafe(F.col(f"{other}._id")) & (F.col("t._row") == F.col(f"{other}._row"))
    # A window that holds the shingle at place p (from 0) starts at most window - SHINGLE words before it.
    near = lambda p, n: F.sequence(F.greatest(p - (window - SHINGLE), F.lit(0)), F.least(p, n - window))
    starts = lambda w, f: F.array_distinct(F.flatten(F.filter(F.transform(shingles(w), lambda s, p: F.when(F.array_contains(f, s) & (F.size(w) >= window) & (p - (window - SHINGLE) <= F.size(w) - window), near(p, F.size(w)))), lambda x: x.isNotNull())))
    passages = lambda w, f: F.transform(starts(w, f), lambda i: F.struct(i.alias("start"), F.array_join(F.slice(w, i + 1, window), " ").alias("passage")))
    tried = texts.alias("t").join(found.alias("f"), same("f")).select("t._id", "t._row", F.inline(let(words(F.col("text")), lambda w: passages(w, F.col("f.f"))))).withColumn("size", F.lit(window))
    for size in sorted(r.size for r in windows.where(F.col("size") < window).select("size").distinct().collect()):  # short items: each place is tried
        tried = tried.unionByName(texts.select("_id", "_row", F.inline(_every_passage(size))).withColumn("size", F.lit(size)))
    hits = tried.join(windows, ["size", "passage"]).select("_id", "_row", "start", "size", "items")
    covered = hits.select("_id", "_row", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("place")).distinct().groupBy("_id", "_row").agg(F.count(F.lit(1)).alias("n_hit"))
    named = hits.select("_id", "_row", F.explode("items").alias("item")).distinct().groupBy("_id", "_row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    result = covered.join(named.select(F.col("_id").alias("_id2"), F.col("_row").alias("_row2"), "items"), F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_row") == F.col("_row2")), "left").select("_id", "_row", "n_hit", "items")
    n_words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), BREAKS), "")).cast("long").alias("n_words")
    joined = docs.select("*", n_words, F.col(id_column).alias("_id"), row).alias("t").join(result.alias("h"), same("h"), "left")
    return joined.select(
        *[F.col(f"t.`{c}`") for c in docs.columns],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
