"""Language identification with error-correcting output codes.

Every language gets a codeword; a binary classifier over byte trigrams predicts
each bit.  With ``m`` bits to number the languages, the ``2**m - 1`` parities
of those bits form a code in which any two languages differ in ``2**(m - 1)``
places, so a few wrong classifiers don't change the answer.  A text gets the
language whose codeword costs the least logistic loss, which weighs each
classifier by how sure it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborcast.llm import words as W

BUCKET_BITS = 16
SMOOTHING = 0.5
OVERLAP = 3.0  # a letter is part of three trigrams, so their evidence is divided by three
UNKNOWN = "und"
ADDED = ("lang_pred", "score", "ambiguous")
LETTER = re.compile(rb"[A-Za-z]")

# Lower-case letters and all bytes beyond ASCII stay; everything else counts as a space.
FOLD = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Labels, their codewords (1 or -1, one row per label) and each trigram bucket's log-odds per bit."""

    labels: list[str]
    codes: np.ndarray
    weights: np.ndarray


def codewords(n: int) -> np.ndarray:
    """A row of +1/-1 bits for each of ``n`` languages, any two differing in just over half of them."""
    width = n.bit_length()
    return np.array([[1 if (i & bits).bit_count() % 2 else -1 for bits in range(1, 1 << width)] for i in range(1, n + 1)]).reshape(n, (1 << width) - 1)


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram at each byte of all texts, and where each text begins; bucket 0 says nothing."""
    data = FOLD[np.frombuffer(b" " + b"  ".join(texts) + b"   ", np.uint8)].astype(np.uint32)
    a, b, c = data[:-2], data[1:-1], data[2:]
    bucket = ((a | b << np.uint32(8) | c << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    bucket[(a == 32) & (b == 32)] = 0
    starts = np.concatenate([[0], np.cumsum([len(t) + 2 for t in texts])[:-1]]).astype(np.int64)
    return bucket, starts


def fit_languages(docs: DataFrame, label_column: str = "lang") -> LanguageModel:
    """Learns from every row whose label isn't null; null texts add nothing.

    Only the trigram counts of each label come to the driver: 65,536 for each
    language, however large the table is.
    """
    rows = docs.select(F.col(label_column).alias("lang"), "text").where("lang IS NOT NULL AND text IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in W.text_slices(batches, 1 << 19):
            langs, texts = part.column("lang").to_pylist(), W.text_bytes(part.column("text"))
            for lang in set(langs):
                bucket, _ = trigrams([t for t, x in zip(texts, langs) if x == lang])
                own = np.bincount(bucket, minlength=1 << BUCKET_BITS)
                total[lang] = total[lang] + own if lang in total else own
        for lang, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(counts[seen].astype(np.int64))], names=["lang", "bucket", "n"])

    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    labels = sorted(set(counts.column("lang").to_pylist()))
    place = np.array([labels.index(x) for x in counts.column("lang").to_pylist()], np.int64)
    table = np.zeros((len(labels), 1 << BUCKET_BITS))
    table[place, np.asarray(counts.column("bucket"))] = np.asarray(counts.column("n"))
    table[:, 0] = 0
    table += SMOOTHING
    table /= table.sum(axis=1, keepdims=True)
    codes = codewords(len(labels))
    weights = np.zeros((1 << BUCKET_BITS, codes.shape[1]), np.float32)
    for j in range(codes.shape[1]):
        yes = codes[:, j] > 0
        if yes.any() and not yes.all():  # languages count alike, whatever their share of the rows
            weights[:, j] = np.log(table[yes].mean(axis=0)) - np.log(table[~yes].mean(axis=0))
    weights[0] = 0
    return LanguageModel(labels, codes, weights)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (LETTER.search(text) is not None or any(map(str.isalpha, text.decode("utf-8", "ignore"))))


def decode(margins: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Each language's share of belief for each row of bit margins."""
    loss = np.stack([np.logaddexp(0, -margins * code).sum(axis=1) for code in codes], axis=1)
    belief = np.exp((loss.min(axis=1, keepdims=True) - loss) * 2 / (codes.shape[1] + 1))
    return belief / belief.sum(axis=1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.6) -> DataFrame:
    """All rows and columns with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (the score is under ``least_score``).

    Null texts and texts without any letter get ``und``, score 0 and count as
    ambiguous, as does every text if the model knows no language.  Equal
    beliefs go to the label that sorts first.  Input columns of the three new
    names are replaced.
    """
    docs = docs.drop(*ADDED)
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.text_slices(batches, 1 << 18):
            texts = W.text_bytes(part.column("text"))
            known = np.array([has_letter(t) for t in texts]) if model.labels else np.zeros(len(texts), bool)
            label, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                bucket, starts = trigrams([t for t, k in zip(texts, known) if k])
                margins = np.stack([np.add.reduceat(np.take(w, bucket), starts) for w in model.weights.T], axis=1) / OVERLAP
                belief = decode(margins.astype(np.float64), model.codes)
                best = belief.argmax(axis=1)
                label[known] = np.array(model.labels, object)[best]
                score[known] = belief[np.arange(len(best)), best]
            added = [pa.array(label, pa.string()), pa.array(score), pa.array(score < least_score)]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], names=schema.names)

    return docs.mapInArrow(run, schema)
