"""Packing: ids as the tokenizer gives them, no gaps, and few sequences."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from harborcast.llm.packing import pack_pieces, plan_sequences, token_pieces


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(spark, docs, rows, tokenizer_file):
    more = spark.createDataFrame([(1000, "a <|endoftext|> b İstanbul İİ x.", 0.0)], docs.schema)
    packed = pack_pieces(token_pieces(docs.unionByName(more), tokenizer_file, 256, with_ids=True), 256).collect()
    tokenizer, expected = Tokenizer.from_file(tokenizer_file), []
    for i, text, *_ in [*rows, *more.collect()]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(i, p, p * 256, ids[p * 256 : (p + 1) * 256]) for p in range(-(-len(ids) // 256))]
    assert sorted((r.doc_id, r.piece, r.start, r.ids) for r in packed) == sorted(expected)
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in packed)
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (a, at, n), (b, start, _) in zip(places, places[1:]):
        assert start == (at + n if a == b else 0) and at + n <= 256


def test_plan_places_every_piece_once_in_few_sequences():
    rng = random.Random(1)
    for capacity, top in ((100, 100), (60, 30), (50, 7)):
        counts = Counter(rng.randint(1, top) for _ in range(5000))
        plan, filled, placed = plan_sequences(counts, capacity), {}, Counter()
        for length, n in counts.items():
            steps = sorted(map(tuple, plan[plan[:, 0] == length].tolist()), key=lambda r: r[1])
            for (_, first, sequence, each, offset), end in zip(steps, [s[1] for s in steps[1:]] + [n]):
                for j in range(end - first):
                    filled.setdefault(sequence + j // each, []).append((offset + j % each * length, length))
                    placed[length] += 1
        assert placed == counts
        for own in filled.values():
            own.sort()
            assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= capacity
        assert len(filled) <= 1.02 * sum(k * n for k, n in counts.items()) / capacity + 2


def test_empty_table(docs, tokenizer_file):
    assert pack_pieces(token_pieces(docs.limit(0), tokenizer_file)).collect() == []
