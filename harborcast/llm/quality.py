"""Text quality learnt from heuristics, without labelled examples.

Several rough rules look at a text and vote good, bad or not at all.  None is
right all the time.  Expectation-maximisation finds how often each rule votes
each way on good and on bad texts, from which votes occur together in the whole
corpus; that gives every vote pattern a probability of being good.  These
probabilities then train a linear scorer over hashed letter triples, which also
judges texts on which the rules are silent.

Insults are counted apart from quality, since toxic texts can be well written.
A short English list is built in; ``learn_insults`` finds more, in any language,
from texts that people have marked as toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborcast.llm import words as W

GOOD, BAD, SILENT = "+", "-", "0"
SAMPLE = 8_192  # texts that the linear scorer is fitted on
FEATURE_BITS = 11
INSULTS = frozenset((b"clown", b"disgusting", b"idiot", b"loser", b"moron", b"pathetic", b"scum", b"stupid", b"trash", b"worthless"))
STEM = range(4, 11)  # lengths in bytes of the word beginnings that learnt insults may have
INSULT_LIMIT = 5_000  # learnt insults, the most frequent first
ADDED = ("votes", "likely_good", "score", "insults", "keep")

LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"*$#%&@|~^=<>{}[]_\\/+!"
NOT_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def vote(value: float, good: float, bad: float) -> str:
    """Good at ``good`` and beyond, bad at ``bad`` and beyond, silent in between."""
    if good > bad:
        return GOOD if value >= good else BAD if value <= bad else SILENT
    return GOOD if value <= good else BAD if value >= bad else SILENT


def judge(text: bytes | None) -> str:
    """The rules' votes; an empty or null text is bad by every rule."""
    words = text.split() if text else []
    if not words:
        return BAD * 6
    share = lambda kind: (len(text) - len(text.translate(None, kind))) / len(text)
    letters = share(LETTERS)
    repeated = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    votes = (
        vote(letters, 0.76, 0.65),
        vote(share(CAPITALS) / max(letters, 1e-9), 0.08, 0.3),
        vote(share(SYMBOLS), 0.005, 0.04),
        vote(repeated, 0.01, 0.1),
        vote(len(set(words)) / len(words), 0.5, 0.3) if len(words) < 5000 else SILENT,
        vote(len(set(lines)) / len(lines), 0.9, 0.5) if len(lines) > 3 else SILENT,
    )
    return "".join(votes)


def letter_words(text: bytes | None) -> list[bytes]:
    return text.lower().translate(NOT_LETTERS).split() if text else []


def count_insults(text: bytes | None, stems: frozenset[bytes], starts: frozenset[bytes]) -> int:
    """Words that are listed insults or begin with a learnt one; ``starts`` holds the first bytes of both."""
    likely = [w for w in letter_words(text) if w[: STEM[0]] in starts]
    return sum(w in INSULTS or any(w[:n] in stems for n in STEM) for w in likely)


def learn_insults(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", sample: int = SAMPLE, least: int = 5, share: float = 0.9) -> list[bytes]:
    """Word beginnings typical of toxic texts, for ``score_quality``.

    ``labels`` has ``id_column`` and ``toxic`` (1 or 0; null rows don't count, and
    one 1 makes a text toxic).  Learns from the ``sample`` labelled rows whose ids
    hash lowest.  A beginning counts if at least ``least`` of the texts that hold
    it are toxic, and these are ``share`` of them.  Without labels the list is empty.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_column).isNotNull()).groupBy(id_column).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = known.orderBy(F.xxhash64(id_column), id_column).limit(sample)
    texts = docs.select(id_column, "text").join(F.broadcast(known), id_column).select("text", "toxic")

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.text_slices(batches, 1 << 22):
            texts_with, toxic_with = Counter(), Counter()
            for text, toxic in zip(W.text_bytes(part.column("text")), part.column("toxic").to_pylist()):
                found = {w[:n] for w in set(letter_words(text)) for n in STEM if n <= len(w)}
                texts_with.update(found)
                if toxic:
                    toxic_with.update(found)
            counts = [pa.array(texts_with, pa.binary()), pa.array(texts_with.values(), pa.int64()), pa.array([toxic_with[k] for k in texts_with], pa.int64())]
            yield pa.RecordBatch.from_arrays(counts, names=["stem", "n", "toxic"])

    counted = texts.mapInArrow(beginnings, "stem binary, n long, toxic long").groupBy("stem").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    typical = counted.where((F.col("toxic") >= least) & (F.col("toxic") >= share * F.col("n")))
    return [bytes(r.stem) for r in typical.orderBy(F.desc("toxic"), "stem").limit(INSULT_LIMIT).collect()]


def likely_good(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability that texts with each vote pattern are good, by expectation-maximisation."""
    names = sorted(patterns)
    if not names:
        return {}
    votes = np.array([["+-0".index(v) for v in name] for name in names])
    count = np.array([patterns[n] for n in names], float)
    # Most rules are better than chance: start from their majority.
    good = (1 + (votes == 0).sum(axis=1)) / (2 + (votes < 2).sum(axis=1))
    for _ in range(rounds):
        log = []
        for belief in (good, 1 - good):
            weight = belief * count
            rates = np.stack([np.bincount(v, weight, minlength=3) + 1 for v in votes.T])
            rates /= rates.sum(axis=1, keepdims=True)
            log.append(np.log(rates[np.arange(votes.shape[1]), votes]).sum(axis=1) + np.log((weight.sum() + 1) / (count.sum() + 2)))
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return dict(zip(names, good.tolist()))


def features(texts: list[bytes | None]) -> np.ndarray:
    """Hashed letter triples of each text, case and marks included: square roots of shares, so each row has length 1."""
    data = np.frombuffer(b"".join(b"\0\0" + (t or b"") for t in texts) + b"\0\0", np.uint8).astype(np.uint32)
    triple = ((data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
    size = np.array([len(t or b"") + 2 for t in texts])
    row = np.repeat(np.arange(len(texts)), size)
    counts = np.bincount(row << FEATURE_BITS | triple, minlength=len(texts) << FEATURE_BITS).reshape(len(texts), -1)
    return np.sqrt(counts / size[:, None]).astype(np.float32)


def fit_scorer(x: np.ndarray, good: np.ndarray, rounds: int = 300, rate: float = 8.0, penalty: float = 1e-5) -> np.ndarray:
    """Logistic regression on probabilities instead of labels; both sides weigh the same.  The last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    weight = (weight / weight.sum()).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= rate * (x.T @ (weight * (guess - good)).astype(np.float32) + penalty * w)
    return w


def score_quality(docs: DataFrame, id_column: str = "doc_id", threshold: float = 0.5, insult_rate: float = 0.001, insults: Iterable[bytes] = ()) -> DataFrame:
    """All rows and columns of ``docs`` with a quality score from 0 to 1.

    Adds ``votes`` (one character per rule), ``likely_good`` (what the votes say
    together), ``score`` (the scorer's), ``insults`` (how many) and ``keep``: the
    mean of both probabilities is at least ``threshold`` and insults are at most
    ``insult_rate`` of the words.  ``insults`` takes what ``learn_insults`` found.
    Null and empty texts aren't kept.  Votes are counted over all rows; the scorer
    is fitted on the ``SAMPLE`` rows whose ids hash lowest.  Input columns of these
    names are replaced.
    """
    docs = docs.drop(*ADDED)
    stems = frozenset(insults)
    starts = frozenset(w[: STEM[0]] for w in stems | INSULTS)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([judge(t) for t in W.text_bytes(part.column("text"))], pa.string())], names=["votes"])

    patterns = {r.votes: r.n for r in docs.select("text").mapInArrow(judged, "votes string").groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    belief = likely_good(patterns)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.text_slices(batches, 1 << 20):
            texts = W.text_bytes(part.column("text"))
            rows = [x.tobytes() for x in features(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array([belief[judge(t)] for t in texts])], names=["x", "good"])

    lowest = docs.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(SAMPLE).agg(F.max(F.xxhash64(id_column))).first()[0]
    sample = docs.where(F.xxhash64(id_column) <= F.lit(lowest)).select("text").limit(SAMPLE).mapInArrow(featured, "x binary, good double").toArrow()
    x = np.frombuffer(b"".join(sample.column("x").to_pylist()), np.float32).reshape(-1, 1 << FEATURE_BITS)
    weights = fit_scorer(x, np.asarray(sample.column("good"), np.float64))
    kinds = (T.StringType(), T.DoubleType(), T.DoubleType(), T.LongType(), T.BooleanType())
    schema = T.StructType([*docs.schema.fields, *map(T.StructField, ADDED, kinds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.text_slices(batches, 1 << 20):
            texts = W.text_bytes(part.column("text"))
            votes = [judge(t) for t in texts]
            rude = np.array([count_insults(t, stems, starts) for t in texts], np.int64)
            prior = np.array([belief[v] for v in votes])
            score = 1 / (1 + np.exp(-np.clip(features(texts) @ weights[:-1] + weights[-1], -30, 30).astype(np.float64)))
            spaces = np.array([len(t.split()) if t else 0 for t in texts])
            keep = (spaces > 0) & ((prior + score) / 2 >= threshold) & (rude <= insult_rate * spaces)
            added = [pa.array(votes), pa.array(prior), pa.array(score), pa.array(rude), pa.array(keep)]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], names=schema.names)

    return docs.mapInArrow(run, schema)
