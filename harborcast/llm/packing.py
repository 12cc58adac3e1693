"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a plan, and there are no
more lengths than a sequence has tokens.  So Spark counts the lengths, a small
plan is made for the counts, and every piece then finds its place in the plan
by its number among the pieces of its length.

The plan is large-item matching.  At most two pieces longer than a third of a
sequence fit together: the longest takes the longest partner that fits.  Then
shorter pieces, longest first, go where the least space is left.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from harborcast.llm import words as W
from harborcast.session import ensure_checkpoint_dir

CACHED_WORDS = 1_000_000  # word encodings that a Python worker keeps
SPREAD = 1024  # tasks among which the pieces of one length can be numbered
END = b"\0\0\0\0"


class WordIds(dict):
    """Token ids (little-endian, 4 bytes each) of lower-cased words, encoded once per Python worker.

    White space ends every token, so a text's ids are those of its words, one
    after the other.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.closes = np.zeros(tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that are letters only: each is one token run, so many can be encoded as one text."""
        out = []
        for i in range(0, len(words), 2000):
            part = words[i : i + 2000]
            ids = self.encode([b" ".join(part)])[0]
            ends = 4 * (np.flatnonzero(self.closes[np.frombuffer(ids, "<u4")]) + 1)
            cuts = [0, *ends.tolist()]
            # A letter that folds to several characters can break a word up.
            out += [ids[a:b] for a, b in zip(cuts, cuts[1:])] if len(ends) == len(part) else self.encode(part)
        return out

    def learn(self, new: set[bytes]) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
        # A full stop or comma after a letter is a token of its own.
        stems = {w: w[:-1] for w in new if len(w) > 1 and w[-1] in b".," and 97 <= w[-2] <= 122}
        plain = [w for w in {*new, *stems.values(), b".", b","} if w not in stems and w not in self]
        letters = [w for w in plain if w.decode("utf-8", "replace").isalpha()]
        self.update(zip(letters, self.encode_words(letters)))
        others = [w for w in plain if w not in self]
        self.update(zip(others, self.encode(others)))
        self.update({w: self[stem] + self[w[-1:]] for w, stem in stems.items()})

    def of(self, texts: list[bytes | None]) -> Iterator[bytes]:
        for text in texts:
            if text and b"<|" in text:  # special tokens may be written out; the tokenizer then has to see all of the text
                yield self.encode([text])[0]
                continue
            words = text.lower().split() if text else []
            ids = list(map(self.get, words))
            if None in ids:
                self.learn({w for w, known in zip(words, ids) if known is None})
                ids = [known or self[w] for w, known in zip(words, ids)]
            yield b"".join(ids)


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    return WordIds(Tokenizer.from_str(definition))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_column: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: id, piece, start, length, ids_crc32 (and ids).

    A document is its token ids and a closing 0; null and empty texts are just
    the 0.  Only documents longer than a sequence are cut.  The tokenizer must
    fold case and drop white space, as the word-level BPE files do.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.select(id_column, "text")
    fields = [kept.schema[0], T.StructField("piece", T.IntegerType()), *(T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32"))]
    schema = T.StructType([*fields, *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        encoder = word_ids(definition.value)
        for part in W.text_slices(batches, 1 << 20):
            rows = []
            for row, ids in enumerate(encoder.of(W.text_bytes(part.column("text")))):
                ids += END
                for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((row, i, at // 4, len(own) // 4, zlib.crc32(own), own))
            row, piece, start, length, crc, own = zip(*rows)
            out = [part.column(id_column).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            if with_ids:
                out.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), pa.array(np.frombuffer(b"".join(own), "<i4"))))
            yield pa.RecordBatch.from_arrays(out, names=schema.names)

    return kept.mapInArrow(run, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Each row (length, first, sequence, each, offset) places the pieces of a
    length from number ``first`` on: ``each`` of them side by side in every
    sequence from ``sequence`` on, beginning at ``offset``.
    """
    left, used, plan, sequences = dict(counts), defaultdict(int), [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, how many)

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, used[length], sequence, each, offset))
        used[length] += n

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for a in large:
        for b in [x for x in large if x <= min(a, capacity - a)]:
            n = left[a] // 2 if a == b else min(left[a], left[b])
            if n:
                place(a, n, sequences, 1, 0)
                place(b, n, sequences, 1, a)
                left[a] -= n
                left[b] -= n
                gaps[capacity - a - b].append((sequences, n))
                sequences += n
        if left[a]:
            place(a, left[a], sequences, 1, 0)
            gaps[capacity - a].append((sequences, left[a]))
            sequences += left[a]
            left[a] = 0
    for s in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        for gap in range(s, capacity):
            if not left[s]:
                break
            open_now, gaps[gap] = gaps[gap], []
            for first, n in open_now:
                each = gap // s
                full = min(n, left[s] // each)
                if full:
                    place(s, full * each, first, each, capacity - gap)
                    gaps[gap - each * s].append((first, full))
                    left[s] -= full * each
                    first, n = first + full, n - full
                if n and left[s]:
                    place(s, left[s], first, left[s], capacity - gap)
                    gaps[gap - left[s] * s].append((first, 1))
                    left[s] = 0
                    first, n = first + 1, n - 1
                if n:
                    gaps[gap].append((first, n))
        each = capacity // s
        for n, bins in ((left[s] // each * each, left[s] // each), (left[s] % each, 1)):
            if n:
                place(s, n, sequences, n // bins, 0)
                gaps[capacity - n // bins * s].append((sequences, bins))
                sequences += bins
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, id_column: str = "doc_id") -> DataFrame:
    """All rows and columns of ``pieces`` with ``sequence_id`` and ``offset``: where each piece goes.

    Sequences are filled from offset 0 without gaps.  Rows are told apart by
    id, piece and checksum; equal rows are interchangeable.  An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").withColumn("_part", F.pmod(F.xxhash64(id_column, "piece"), F.lit(SPREAD)).cast("int")).checkpoint()
    sizes = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row per token of a sequence
    plan = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    steps = plan[:, 0] << 44 | plan[:, 1]
    before = sizes.select("length", "_part", (F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")).alias("_before"))
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy(id_column, "piece", "ids_crc32"))
    numbered = pieces.withColumn("_own", own).join(before, ["length", "_part"]).withColumn("_number", F.col("_before") + F.col("_own") - 1)
    kept = [c for c in pieces.columns if c != "_part"]
    schema = T.StructType([*(pieces.schema[c] for c in kept), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (np.asarray(batch.column(c)).astype(np.int64) for c in ("length", "_number"))
            _, first, sequence, each, offset = plan[np.searchsorted(steps, length << 44 | number, side="right") - 1].T
            at = number - first
            added = [pa.array(sequence + at // each), pa.array(offset + at % each * length)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], names=schema.names)

    return numbered.select(*kept, "_number").mapInArrow(run, schema)
