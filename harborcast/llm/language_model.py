"""A hierarchical Pitman-Yor language model of all training documents, and every document's probability.

Every word is a restaurant whose customers are the words that follow it.  A new
table's dish comes from the parent restaurant, which all words with the same
ending (folded into ``CLASSES`` classes) share; the classes share one parent
of their own, whose new tables draw from all words alike.  Gibbs sampling draws
the number of tables of each dish in each restaurant again and again, given
everyone else's tables, and probabilities are averaged over these draws.

Blocks of documents send their distinct (word, word before) pairs with training
counts to slices of the vocabulary (see ``blocks``).  A slice holds whole
dishes, so it can seat them on its own.  How many customers and tables the
restaurant of a word before has in all is added up by the slice that owns it
and returned to those that asked; only the classes' totals pass through the
driver.  The answers return to the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborcast.llm import blocks as B
from harborcast.llm import words as W
from harborcast.session import ensure_checkpoint_dir

CLASSES = 64
NAME_BITS = 34  # of a context's hash; its class stands above them
ROUNDS = 1  # times that all restaurants' totals are brought up to date after a seating
SWEEPS = 4  # seatings before one counts
SAMPLES = 4  # seatings that probabilities are averaged over
COUNTED = 256  # up to so many customers, the weights of all numbers of tables are listed
CONCENTRATION = 1.0
STEP = 2048  # a token's log10 probability is kept in steps of 1 / STEP
END = b" "  # no word holds white space
ADDED = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash and context of each token, and each text's number of tokens (its end is one)."""
    counts, words = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        own = text.lower().split() if text else []
        counts[i] = len(own) + 1
        words += own
        words.append(END)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data, last = np.frombuffer(b" " + b"".join(words), np.uint8).astype(np.uint32), np.cumsum(lengths)
    ending = data[last] << np.uint32(8) | np.where(lengths > 1, data[last - 1], 0).astype(np.uint32)
    kind = 1 + (ending * np.uint32(0x9E3779B1) >> np.uint32(12)) % np.uint32(CLASSES - 1)
    word = W.mix(W.hash_words(words))
    name = kind.astype(np.uint64) << np.uint64(NAME_BITS) | word >> np.uint64(64 - NAME_BITS)
    name[np.cumsum(counts) - 1] = 0
    return word, np.concatenate([np.zeros(1, np.uint64), name[:-1]]), counts


@dataclass(frozen=True)
class Pairs:
    """Distinct (word, context) pairs in order, and where the given ones are among them."""

    words: np.ndarray
    word: np.ndarray  # of each pair, as a place in ``words``
    context: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, word: np.ndarray, context: np.ndarray) -> Pairs:
        words, w = B.distinct(word)
        contexts, c = B.distinct(context)
        pairs, place = B.distinct(w * len(contexts) + c)
        return cls(words, pairs // len(contexts), contexts[pairs % len(contexts)], place)


@lru_cache(maxsize=8)
def seatings(discount: float) -> np.ndarray:
    """Log of the generalised Stirling numbers: the weight of all ways to seat ``row`` customers at ``column`` tables."""
    log, tables = np.full((COUNTED + 1, COUNTED + 1), -np.inf), np.arange(COUNTED + 1)
    log[1, 1] = 0
    for n in range(1, COUNTED):
        log[n + 1, 1 : n + 1] = log[n, 1 : n + 1] + np.log(n - discount * tables[1 : n + 1])
        log[n + 1, 1:] = np.logaddexp(log[n + 1, 1:], log[n, :-1])
    return log


def _spread(customers: np.ndarray, pull: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Saddle-point mean of the number of tables, and the chance of the binomial that has its variance too."""
    low, high = -np.log1p(customers / pull) / (1 - discount) - 1, np.zeros(len(customers))
    for _ in range(45):
        middle = (low + high) / 2
        above = np.log(pull) + (discount - 1) * middle + np.log(-np.expm1(middle)) > np.log(customers)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    x, share = -np.expm1(low), -np.expm1(discount * low)
    return pull / discount * share, np.clip(discount * x * (1 - share) / share / (1 - discount * x), 1e-9, 1.0)


def seat(customers: np.ndarray, pull: np.ndarray | Callable, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draws how many tables each dish's customers take, given everyone else.

    ``pull(i, j)`` is the weight of one more table of dish ``i`` beside ``j``
    of its own; an array stands for weights that don't depend on ``j``.  ``t``
    tables have the probability that Gibbs sampling of single customers settles
    at: the product of their weights times that of all seatings at ``t`` tables.
    """
    if not callable(pull):
        fixed, pull = pull, lambda i, j: fixed[i] + 0.0 * j
    tables = np.minimum(customers, 1)
    many = np.flatnonzero(customers > COUNTED)
    if len(many):
        own = customers[many]
        likely = own**discount
        for _ in range(10):  # the weight at the mean settles
            mean, chance = _spread(own, pull(many, likely), discount)
            likely = np.sqrt(likely * np.clip(mean, 1, own))
        mean, chance = _spread(own, pull(many, likely), discount)
        tables[many] = np.minimum(1 + rng.binomial(np.rint(mean / chance).astype(np.int64), chance), own)
    some = np.flatnonzero((customers > 1) & (customers <= COUNTED))
    some = some[np.argsort(customers[some], kind="stable")]
    for group in np.split(some, np.flatnonzero(np.diff(customers[some])) + 1) if len(some) else []:
        n = int(customers[group[0]])
        for part in np.array_split(group, 1 + len(group) * n // (1 << 20)):
            log = np.cumsum(np.log(pull(part[:, None], np.arange(n)[None, :])), axis=1) + seatings(discount)[n, 1 : n + 1]
            weight = np.cumsum(np.exp(log - log.max(axis=1, keepdims=True)), axis=1)
            tables[part] = 1 + (weight[:, :-1] < rng.random((len(part), 1)) * weight[:, -1:]).sum(axis=1)
    return tables


def tables_left(tables: np.ndarray, customers: np.ndarray, left: np.ndarray, discount: float) -> np.ndarray:
    """How many of a dish's tables stay, on average, when only ``left`` of its customers do: tables grow as their power."""
    return np.maximum(tables * (left / np.maximum(customers, 1)) ** discount, np.minimum(left, 1))


@dataclass(frozen=True)
class Totals:
    """What all slices share: training tokens and words, each class's customers and tables, the discount of each level."""

    tokens: int
    vocabulary: int
    customers: np.ndarray
    tables: np.ndarray
    root_tables: int
    discounts: tuple[float, float, float]

    @classmethod
    def of(cls, sums: np.ndarray, known: Totals | None = None) -> Totals:
        customers, tables, rest = np.split(sums, [CLASSES, 2 * CLASSES])
        tokens, vocabulary, root_tables, *seen = map(int, rest)
        # The share of dishes seen once tells how readily new ones turn up.
        discounts = tuple(min(0.95, max(0.05, a / (a + 2 * b))) if a else 0.5 for a, b in zip(seen[::2], seen[1::2]))
        return cls(tokens, vocabulary, customers, tables, root_tables, known.discounts if known else discounts)


class Seating:
    """One slice's dishes: ``customers[i]`` of dish ``word[i]`` sit in the restaurant ``context[i]``."""

    def __init__(self, word: np.ndarray, context: np.ndarray, customers: np.ndarray, rng: np.random.Generator):
        self.contexts, self.context = B.distinct(context)
        kind = (context >> np.uint64(NAME_BITS)).astype(np.int64)
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (kind[1:] != kind[:-1])
        self.first, self.group = np.flatnonzero(new), np.cumsum(new) - 1
        self.kind, word = kind[self.first], word[self.first]
        new = np.ones(len(word), bool)
        new[1:] = word[1:] != word[:-1]
        self.first_kind, self.word = np.flatnonzero(new), np.cumsum(new) - 1
        self.customers, self.rng = customers, rng
        self.open = np.flatnonzero(customers > 1)  # a single customer always has one table
        self.tables = np.rint(customers**0.8).astype(np.int64)  # until the totals are known
        self.class_tables = np.minimum(self.in_class(), 1)
        self.root_tables = np.minimum(self.at_root(), 1)

    def in_class(self) -> np.ndarray:
        """Each table of a word's restaurant is a customer of its class."""
        return np.add.reduceat(self.tables, self.first)

    def at_root(self) -> np.ndarray:
        return np.add.reduceat(self.class_tables, self.first_kind)

    def totals_of_contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """This slice's share of each of its contexts' customers and tables."""
        return tuple(np.bincount(self.context, v, len(self.contexts)).astype(np.int64) for v in (self.customers, self.tables))

    def shared_totals(self) -> np.ndarray:
        """This slice's share of what ``Totals`` holds."""
        inside, root = self.in_class(), self.at_root()
        per = [np.bincount(self.kind, v, CLASSES) for v in (inside, self.class_tables)]
        seen = [(level == n).sum() for level in (self.customers, inside, root) for n in (1, 2)]
        return np.concatenate([*per, [self.customers.sum(), (root > 0).sum(), self.root_tables.sum(), *seen]]).astype(np.int64)

    def know(self, totals: Totals, customers: np.ndarray, tables: np.ndarray) -> None:
        """Takes the totals of all slices; ``customers`` and ``tables`` are those of each of ``contexts``."""
        self.totals, self.guests, self.house = totals, customers[self.context], tables[self.context]
        _, up, top = totals.discounts
        self.class_fresh = (CONCENTRATION + up * totals.tables)[self.kind]
        self.root_fresh = (CONCENTRATION + top * totals.root_tables) / (totals.vocabulary + 1)

    def root_probability(self) -> np.ndarray:
        old = np.maximum(self.at_root() - self.totals.discounts[2] * self.root_tables, 0)
        return (old + self.root_fresh) / (CONCENTRATION + self.totals.tables.sum())

    def class_probability(self) -> np.ndarray:
        old = np.maximum(self.in_class() - self.totals.discounts[1] * self.class_tables, 0)
        return (old + self.class_fresh * self.root_probability()[self.word]) / (CONCENTRATION + self.totals.customers[self.kind])

    def _reseat(self, level: int, customers, tables, house, above, above_tables, fresh, guests, echo) -> np.ndarray:
        """Draws a level's tables.  A dish's own tables leave its parent first and return to it one by one.

        ``fresh`` is the weight of a new table at the parent, and ``echo`` what it gains once there is one.
        """
        own, up = self.totals.discounts[level : level + 2]
        others = above - tables
        base = np.maximum(others - up * tables_left(above_tables, above, others, up), 0) + fresh
        opened = fresh / base * (echo - up)  # the first of them may open a table there, which changes the weight of the next ones
        house, guests = np.maximum(house - tables, 0), np.maximum(guests - tables, 0)

        def pull(i, j):
            return (CONCENTRATION + own * (house[i] + j)) * (base[i] + j + opened[i] * (j > 0)) / (CONCENTRATION + guests[i] + j)

        return seat(customers, pull, own, self.rng)

    def sweep(self) -> None:
        t, word, some = self.totals, self.word, self.open
        group, tables = self.group[some], self.tables[some]
        inside, root, everyone = self.in_class()[group], self.at_root()[word[group]], t.tables.sum()
        # The class's tables that are there for a restaurant's own leave the root with them.
        _, up, top = t.discounts
        gone = self.class_tables[group] - tables_left(self.class_tables[group], inside, inside - tables, up)
        left = root - gone
        old = np.maximum(left - top * tables_left(self.root_tables[word[group]], root, left, top), 0)
        new = np.maximum(self.class_fresh[group] - up * gone, CONCENTRATION) / np.maximum(CONCENTRATION + everyone - gone, CONCENTRATION)
        echo = new * (1 - top * self.root_fresh / (old + self.root_fresh))
        self.tables[some] = self._reseat(0, self.customers[some], tables, self.house[some], inside, self.class_tables[group], new * (old + self.root_fresh), t.customers[self.kind[group]], echo)
        inside = self.in_class()
        everyone, shared = np.full(len(word), everyone), np.full(len(word), self.root_fresh)
        self.class_tables = self._reseat(1, inside, np.minimum(self.class_tables, inside), t.tables[self.kind], self.at_root()[word], self.root_tables[word], shared, everyone, 0.0)
        self.root_tables = seat(self.at_root(), np.full(len(self.root_tables), self.root_fresh), top, self.rng)

    def probability(self) -> np.ndarray:
        own = self.totals.discounts[0]
        old = np.maximum(self.customers - own * self.tables, 0)
        return (old + (CONCENTRATION + own * self.house) * self.class_probability()[self.group]) / (CONCENTRATION + self.guests)


def _rows(rows: list[dict], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    return pa.Table.from_pylist(rows, schema=pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))]))


SENT = "block int, slice int, words binary, each binary, contexts binary, counts binary"
SLICES = "slice int, blocks array<int>, n_pairs array<long>, n_words array<long>, places binary, word_places binary, each binary, contexts binary, counts binary"
ASKED = "slice int, owner int, contexts binary, customers binary, tables binary, shared array<long>"
TOLD = "slice int, owner int, customers binary, tables binary"
ANSWERS = "block int, slice int, scores binary, seen binary"


def _block_tokens(table: pa.Table) -> tuple[Pairs, np.ndarray]:
    parts = [token_keys(W.text_bytes(p.column("text"))) for p in W.text_slices(table.select(["text"]).to_batches(), 1 << 20)]
    word, context, sizes = (np.concatenate(x) for x in zip(*parts))
    return Pairs.of(word, context), sizes


def _merge(table: pa.Table) -> pa.Table:
    """All that blocks sent to one slice in one row: distinct pairs with their counts, and where each block's pairs and words are among them."""
    rows = table.to_pylist()
    words, each, contexts, counts = ([B.unpacked_numbers(r[c]) for r in rows] for c in ("words", "each", "contexts", "counts"))
    word = np.concatenate([np.repeat(w, e.astype(np.int64)) for w, e in zip(words, each)])
    pairs = Pairs.of(word, np.concatenate(contexts))
    # Places rise within a block, so their steps are small.
    steps = lambda places: B.packed_numbers(np.diff(places.astype(np.uint32), prepend=np.uint32(0)))
    return _rows([{
        "slice": rows[0]["slice"], "blocks": [r["block"] for r in rows], "n_pairs": [len(c) for c in contexts], "n_words": [len(w) for w in words],
        "places": steps(pairs.place), "word_places": steps(np.searchsorted(pairs.words, np.concatenate(words))),
        "each": B.packed_numbers(np.bincount(pairs.word)), "contexts": B.packed_numbers(pairs.context),
        "counts": B.packed_numbers(np.bincount(pairs.place, np.concatenate(counts))),
    }], SLICES)


def _seating(row: dict, seed: int) -> Seating:
    each, contexts, counts = (B.unpacked_numbers(row[c]) for c in ("each", "contexts", "counts"))
    return Seating(np.repeat(np.arange(len(each)), each.astype(np.int64)), contexts, counts.astype(np.int64), np.random.default_rng([seed, row["slice"]]))


def _ask(row: dict, s: Seating, slices: int) -> list[dict]:
    """Rows that bring a slice's share of its contexts' totals to the slices that own them."""
    owner = (s.contexts % np.uint64(slices)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(slices + 1))
    customers, tables = s.totals_of_contexts()
    parts = [(i, order[a:b]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    rows = [{"slice": row["slice"], "owner": i} | {k: B.packed_numbers(v[own]) for k, v in (("contexts", s.contexts), ("customers", customers), ("tables", tables))} for i, own in parts]
    rows[0]["shared"] = s.shared_totals().tolist()
    return rows


def _tell(table: pa.Table) -> pa.Table:
    """One owner's answers: its contexts' totals over all slices, to each slice in the order it asked."""
    rows = table.to_pylist()
    contexts = [B.unpacked_numbers(r["contexts"]) for r in rows]
    _, place = B.distinct(np.concatenate(contexts))
    cuts = np.cumsum([len(c) for c in contexts])[:-1]
    total = lambda name: np.split(np.bincount(place, np.concatenate([B.unpacked_numbers(r[name]) for r in rows]))[place], cuts)
    return _rows([{"slice": r["slice"], "owner": r["owner"], "customers": B.packed_numbers(c), "tables": B.packed_numbers(t)} for r, c, t in zip(rows, total("customers"), total("tables"))], TOLD)


def _informed(row: dict, told: pa.Table, totals: Totals, slices: int, seed: int) -> Seating:
    """A slice's seating after some sweeps, given everyone's totals."""
    s, replies = _seating(row, seed), sorted(told.to_pylist(), key=lambda r: r["owner"])
    order, known = np.argsort(s.contexts % np.uint64(slices), kind="stable"), np.zeros((2, len(s.contexts)))
    for i, name in enumerate(("customers", "tables")):
        known[i, order] = np.concatenate([B.unpacked_numbers(r[name]) for r in replies])
    s.know(totals, *known)
    for _ in range(SWEEPS):
        s.sweep()
    return s


def _shared(asked: DataFrame, known: Totals | None) -> Totals:
    """Adds up what all slices share (a fixed number of sums comes to the driver)."""
    sums = np.zeros(2 * CLASSES + 9, np.int64)
    for r in asked.select(F.posexplode("shared")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        sums[r.pos] = r.n
    return Totals.of(sums, known)


def score_texts(docs: DataFrame, is_training: Column, id_column: str = "doc_id", blocks: int | None = None, seed: int = 1) -> DataFrame:
    """All rows and columns of ``docs`` with the log10 probability of each text.

    The model learns from all rows for which ``is_training`` is true.  A-Z are
    lower-cased; tokens are the words (runs of anything but ASCII white space)
    and an end, which is all that null and empty texts have.  Adds ``n_tokens``,
    ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (add-one smoothing without context) and ``score`` (this
    model's; each token's part is rounded to 1/2048).  Perplexity is
    ``10 ** (-sum(score) / sum(n_tokens))``.  Without training rows all words
    are equally likely.  Repeated rows each count and are each returned, null ids
    are ids like others, and an empty table gives an empty one.  Input columns
    named like the added ones are replaced.  ``blocks`` sets how many groups of
    documents and slices of the vocabulary there are (default: the session's
    shuffle partitions, or more where a block would hold over 64 MB of text).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop(*ADDED)
    n = blocks or B.blocks_by_size(docs)
    block = B.free_name(docs, "block")
    placed = docs.withColumn(block, F.pmod(F.xxhash64(id_column, "text"), F.lit(n)).cast("int"))

    def count(table: pa.Table) -> pa.Table:
        pairs, sizes = _block_tokens(table)
        counts = np.bincount(pairs.place[np.repeat(np.asarray(table.column("training")), sizes)], minlength=len(pairs.word))
        edges, each = B.slice_edges(pairs.words, n), np.bincount(pairs.word)
        starts = np.searchsorted(pairs.word, edges)
        return _rows([
            {"block": table.column("block")[0].as_py(), "slice": i, "words": B.packed_numbers(pairs.words[a:b]), "each": B.packed_numbers(each[a:b]), "contexts": B.packed_numbers(pairs.context[p:q]), "counts": B.packed_numbers(counts[p:q])}
            for i, (a, b, p, q) in enumerate(zip(edges[:-1], edges[1:], starts[:-1], starts[1:])) if b > a
        ], SENT)

    texts = placed.select(F.col(block).alias("block"), "text", F.coalesce(is_training, F.lit(False)).alias("training"))
    slices = texts.groupBy("block").applyInArrow(count, SENT).groupBy("slice").applyInArrow(_merge, SLICES).checkpoint()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            yield from _rows(_ask(row, _seating(row, seed), n), ASKED).to_batches()

    asked = slices.select("slice", "each", "contexts", "counts").mapInArrow(first, ASKED).checkpoint()
    totals = _shared(asked, None)

    def again(totals: Totals, seed: int) -> Callable:
        def run(own: pa.Table, told: pa.Table) -> pa.Table:
            row = own.to_pylist()[0]
            return _rows(_ask(row, _informed(row, told, totals, n, seed), n), ASKED)

        return run

    for turn in range(ROUNDS):
        told = asked.drop("shared").groupBy("owner").applyInArrow(_tell, TOLD)
        asked = slices.select("slice", "each", "contexts", "counts").groupBy("slice").cogroup(told.groupBy("slice")).applyInArrow(again(totals, seed + 1 + turn), ASKED).checkpoint()
        totals = _shared(asked, totals)

    def answer(own: pa.Table, told: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        s = _informed(row, told, totals, n, seed + 1 + ROUNDS)
        mean = np.zeros(len(s.customers))
        for _ in range(SAMPLES):
            s.sweep()
            mean += s.probability() / SAMPLES
        score = np.rint(-np.log10(mean) * STEP).astype(np.uint64)
        seen = np.add.reduceat(np.add.reduceat(s.customers, s.first), s.first_kind)
        split = lambda name, sizes: np.split(np.cumsum(B.unpacked_numbers(row[name]).astype(np.uint32), dtype=np.uint32), np.cumsum(row[sizes])[:-1])
        return _rows([{"block": b, "slice": row["slice"], "scores": B.packed_numbers(score[p]), "seen": B.packed_numbers(seen[w])} for b, p, w in zip(row["blocks"], split("places", "n_pairs"), split("word_places", "n_words"))], ANSWERS)

    told = asked.drop("shared").groupBy("owner").applyInArrow(_tell, TOLD)
    answers = slices.groupBy("slice").cogroup(told.groupBy("slice")).applyInArrow(answer, ANSWERS)
    kinds = (T.LongType(), T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType())
    schema = T.StructType([*docs.schema.fields, *map(T.StructField, ADDED, kinds)])

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        pairs, sizes = _block_tokens(table)
        rows = sorted(found.to_pylist(), key=lambda r: r["slice"])
        joined = lambda name: np.concatenate([B.unpacked_numbers(r[name]) for r in rows])
        seen, starts = joined("seen")[pairs.word][pairs.place], np.cumsum(sizes) - sizes
        per_text = lambda values: np.add.reduceat(values, starts)
        base = per_text(np.log10(seen + 1.0)) - sizes * np.log10(totals.tokens + totals.vocabulary + 1.0)
        own = per_text(joined("scores")[pairs.place].astype(np.int64)) / -STEP
        table = table.drop_columns([block])
        for name, values in zip(ADDED, [sizes, per_text((seen > 0).astype(np.int64)), np.full(len(sizes), totals.tokens), base, own]):
            table = table.append_column(name, pa.array(values))
        return table

    return placed.groupBy(block).cogroup(answers.groupBy("block")).applyInArrow(score, schema)
