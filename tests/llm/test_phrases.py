"""Phrase mining against a direct count of every phrase."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from harborcast.llm.phrases import mine_phrases
from tests.llm.conftest import prose


def direct(rows, longest, least, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {}
    for (lang, p), a in count.items():
        if len(p) > 1 and a >= least:
            cuts = [(1000 * a * total[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found[lang, p] = (lang, " ".join(p), a, count[lang, p[:k]], count[lang, p[k:]], total[lang], score)
    inside = {(lang, p[i:j]) for lang, p in found for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and count[lang, p] >= count[lang, p[i:j]]}
    out = []
    for lang in total:
        own = sorted((v for k, v in found.items() if k[0] == lang and k not in inside), key=lambda v: (-v[6], -v[2], v[1].encode()))
        out += [(v[0], i, *v[1:]) for i, v in enumerate(own[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: phrases across breaks, control characters, a repeated line, copies and null columns."""
    rows = [("en", prose(i, 400, 30)) for i in range(8)] + [(None, prose(3, 200, 20).upper())] * 2 + [("fr", None), (None, ""), ("fr", " \t\n")]
    rows += [("en", "w1 w2, w3\tw4 É É\x0bw1 w2  w3! \x00 w2 ÿ " * 30), ("fr", "no " * 90), ("de", "one line only\n" * 50 + "\x1c a\x1cb"), ("a,b", "x y. x y")]
    return rows


@pytest.mark.parametrize("budget", [40, 2_000_000])
def test_phrases_are_those_of_a_direct_count(spark, texts, budget):
    docs = spark.createDataFrame([(lang, text, 7) for lang, text in texts], "lang string, text string, n int")
    got = sorted(tuple(r) for r in mine_phrases(docs, longest=5, least=12, top=60, budget=budget).collect())
    want = direct(texts, 5, 12, 60)
    assert {r[0] for r in want} == {"en", "fr", "de", "und"}
    assert got == want


def test_words_that_are_language_codes_are_counted_by_language(spark):
    """Made-up texts in which each language's code is a word of the other one and of its own."""
    texts = [("de", "es gibt es de gibt . " * 20), ("es", "de la de es la . " * 30), ("fr", "fr la fr de . " * 15)]
    docs = spark.createDataFrame(texts, "lang string, text string")
    got = sorted(tuple(r) for r in mine_phrases(docs, longest=5, least=12, top=60).collect())
    assert got == direct(texts, 5, 12, 60)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert mine_phrases(docs).collect() == []
    assert mine_phrases(spark.createDataFrame([("en", None)], "lang string, text string")).collect() == []
