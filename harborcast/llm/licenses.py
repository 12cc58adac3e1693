"""Search for licence texts in documents by an exact set-similarity join.

A text block matches a notice if it holds at least a given share of the
notice's distinct words.  Blocks are stretches of twice the notice's length that
overlap by half, so that every place as long as the notice lies wholly in one,
however its lines are broken.  Words are put in order of how many texts of the
corpus hold them, rarest first.  A block that holds ``k`` of a notice's ``n``
words must hold one of its ``n - k + 1`` rarest, so texts without any of these
are passed over (prefix filter), as are blocks with fewer than ``k`` distinct
words (length filter).  Counting the overlap stops as soon as the words left
can't make up ``k`` (positional filter).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harborcast.llm import words as W

#: Notices as their licences word them, by SPDX-like label.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "the Apache License",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "the MIT License",
    ),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "gpl-notice": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "cc-by-sa": ("This work is licensed under the Creative Commons Attribution-ShareAlike License.",),
}
#: Phrases that name a licence wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
ADDED = ("n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score")
# A word is a run of letters, digits and characters beyond ASCII.
BREAK = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.lower().translate(BREAK).split()


def word_order(docs: DataFrame, templates: dict[str, tuple[str, ...]]) -> dict[bytes, int]:
    """In how many texts of the corpus each word of the notices occurs."""
    vocabulary = sorted({w for notices in templates.values() for t in notices for w in plain_words(t.encode())})
    wanted = frozenset(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in W.text_bytes(batch.column("text")):
                total.update(wanted.intersection(plain_words(text or b"")))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return dict.fromkeys(vocabulary, 0) | {bytes(r.word): r.n for r in counts}


@dataclass(frozen=True)
class Notice:
    """A notice's distinct words, rarest first, how many of them a block needs, and the notice's length in words."""

    label: str
    words: list[bytes]
    needed: int
    length: int

    def share(self, block: frozenset[bytes]) -> float:
        """The share of the notice's words that the block holds; 0 if it holds too few."""
        if len(block) < self.needed:
            return 0.0
        spare = len(self.words) - self.needed
        for word in self.words:
            spare -= word not in block
            if spare < 0:
                return 0.0
        return (self.needed + spare) / len(self.words)


class NoticeIndex:
    """Notices by their rarest words."""

    def __init__(self, templates: dict[str, tuple[str, ...]], order: dict[bytes, int], threshold: float):
        self.by_word: dict[bytes, list[Notice]] = {}
        for label, notices in templates.items():
            for given in (plain_words(t.encode()) for t in notices):
                own = sorted(set(given), key=lambda w: (order[w], w))
                needed = max(1, math.ceil(threshold * len(own) - 1e-9))
                notice = Notice(label, own, needed, len(given))
                for word in own[: len(own) - needed + 1]:
                    self.by_word.setdefault(word, []).append(notice)
        self.rare = frozenset(self.by_word)

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """The best share of each label with a matching block."""
        found: dict[str, float] = {}
        for notice in {id(n): n for w in self.rare.intersection(words) for n in self.by_word[w]}.values():
            for start in range(0, max(len(words) - notice.length, 1), notice.length):
                share = notice.share(frozenset(words[start : start + 2 * notice.length]))
                if share:
                    found[notice.label] = max(share, found.get(notice.label, 0.0))
        return found


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, phrases: dict[str, str] | None = None, threshold: float = 0.8) -> DataFrame:
    """All rows and columns of ``docs`` with the licences that each text names or quotes.

    Adds ``n_words``; ``n_phrases``, the places where a phrase's words stand
    next to each other, and ``first_word`` and ``last_word``, the smallest and
    largest of them (words from 0; null if none); ``phrase_labels`` and
    ``labels`` (with those of matching notices), distinct, sorted and joined
    by commas, empty if none; and ``score``: 1 for a phrase, else the best
    notice's share.  Null and empty texts have no words and no labels.  Input
    columns of these names are replaced.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    index = NoticeIndex(templates, word_order(docs, templates), threshold)
    docs = docs.drop(*ADDED)
    kinds = (T.LongType(), T.LongType(), T.LongType(), T.LongType(), T.StringType(), T.StringType(), T.DoubleType())
    schema = T.StructType([*docs.schema.fields, *map(T.StructField, ADDED, kinds)])
    wanted = {b" " + b" ".join(plain_words(p.encode())) + b" ": label for p, label in phrases.items()}

    def scan(text: bytes | None) -> tuple:
        words = plain_words(text or b"")
        joined = b" " + b" ".join(words) + b" "
        places, labels = [], set()
        for phrase, label in wanted.items():
            place, counted, at = 0, 0, joined.find(phrase)
            while at >= 0:
                place, counted = place + joined.count(b" ", counted, at), at
                places.append(place)
                labels.add(label)
                at = joined.find(phrase, at + 1)
        found = index.matches(words)
        score = 1.0 if places else max(found.values(), default=0.0)
        return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)), ",".join(sorted(labels | set(found))), score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.text_slices(batches):
            values = zip(*map(scan, W.text_bytes(part.column("text"))))
            added = [pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], names=schema.names)

    return docs.mapInArrow(run, schema)
