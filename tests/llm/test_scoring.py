"""Languages, quality and text probabilities: held-out accuracy, odd rows and direct counts."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from harborcast.llm import blocks, language_model, languages, quality

# Letters of made-up languages.
SOUNDS = {"aa": "ka lo mi nu", "bb": "sch eit ung ver", "cc": "eau oi tre ç", "dd": "ción ez ado ñ", "ee": "ka ung oi ez"}


def text(lang: str, seed: int, n: int = 40) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang].split(), k=3)) for _ in range(n))


def test_codewords_differ_in_many_places():
    for n in (1, 2, 4, 9):
        codes = languages.codewords(n)
        assert all((codes[i] != codes[j]).sum() * 2 > codes.shape[1] for i in range(n) for j in range(i))


def test_held_out_texts_get_their_language(spark):
    rows = [(i, text(lang, i), lang if i % 3 else None, lang) for lang in SOUNDS for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = languages.identify_languages(docs, languages.fit_languages(docs))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score", "ambiguous"]
    right = sum(r.lang_pred == dict((t, x) for _, t, _, x in rows)[r.text] for r in found.where("lang IS NULL").collect())
    assert right >= 0.95 * 50


def test_texts_without_letters_have_no_language(spark, docs):
    labelled = docs.withColumn("lang", F.lit("aa"))
    for model in (languages.fit_languages(labelled), languages.fit_languages(labelled.limit(0))):
        rows = languages.identify_languages(labelled, model).collect()
        assert len(rows) == labelled.count() and all(0 <= r.score <= 1 for r in rows)
        assert all(r.lang_pred == "und" for r in rows if not any(map(str.isalpha, r.text or "")) or not model.labels)


def test_em_finds_the_rule_that_is_wrong():
    rng, patterns = random.Random(1), Counter()
    for _ in range(20_000):
        good = rng.random() < 0.7
        patterns["".join("+-"[(rng.random() < right) != good] for right in (0.95, 0.9, 0.9, 0.5))] += 1
    belief = quality.likely_good(patterns)
    assert belief["+++-"] > 0.95 and belief["---+"] < 0.05 and abs(belief["++++"] - belief["+++-"]) < 0.05


def test_noise_and_insults_go_and_prose_stays(spark, docs):
    clean = [(i, text("aa", i, 80).capitalize() + ".") for i in range(200)]
    bad = [(1000 + i, text("aa", i, 80).replace(" ", "*** ")) for i in range(40)] + [(2000 + i, text("aa", i, 80).upper().replace(" ", "!! ")) for i in range(20)]
    rude = [(3000, text("aa", 1, 80) + " idiot moron")]
    given = spark.createDataFrame([*clean, *bad, *rude, (4000, None), (4001, "")], "doc_id long, text string")
    keep = {r.doc_id: r.keep for r in quality.score_quality(given).collect()}
    assert sum(keep[i] for i, _ in clean) >= 195 and not any(keep[i] for i in keep if i >= 1000)
    assert quality.score_quality(docs).count() == docs.count()
    assert quality.score_quality(docs.limit(0)).collect() == []


def test_insults_are_learnt_from_labels(spark):
    # "zorgblat" and its endings are insults made up for this test.
    rude = lambda i: f"{text('bb', i, 60)} Zorgblat{'en er ung'.split()[i % 3]} {text('bb', -i - 1, 9)}"
    given = [(i, rude(i) if i % 4 == 0 else text("bb", i, 70)) for i in range(200)] + [(200, None), (None, "x"), (0, rude(0))]
    docs = spark.createDataFrame(given, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(0, 1), (1, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    learnt = quality.learn_insults(docs, labels)
    assert b"zorgblat" in learnt and quality.learn_insults(docs, labels.limit(0)) == []
    found = {r.doc_id: r.insults for r in quality.score_quality(docs, insults=learnt).collect()}
    assert all((found[i] > 0) == (i % 4 == 0) for i in range(200))


def test_base_scores_are_direct_counts_and_context_helps(spark, docs, rows):
    more = [(100 + i, text(lang, i), 0.0) for i in range(40) for lang in SOUNDS]
    given = docs.unionByName(spark.createDataFrame(more, docs.schema))
    found = language_model.score_texts(given, F.col("doc_id") % 4 != 0, blocks=3).collect()
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    counts = Counter(w for i, t, *_ in [*rows, *more] if i % 4 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(rows) + len(more)
    for r in found:
        own = tokens(r.text)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    held = [r for r in found if r.doc_id % 4 == 0 and r.doc_id >= 100]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


DISCOUNTS = (0.7, 0.5, 0.4)


def full_seating(customers: np.ndarray, kinds: list[int]) -> language_model.Seating:
    """Every word (row) in every context (column); ``kinds`` are the contexts' classes, in order."""
    words, contexts = customers.shape
    names = np.array([(k << language_model.NAME_BITS) + i for i, k in enumerate(kinds)], np.uint64)
    return language_model.Seating(np.repeat(np.arange(words), contexts), np.tile(names, words), customers.ravel(), np.random.default_rng(5))


def inform(s: language_model.Seating) -> None:
    found = language_model.Totals.of(s.shared_totals())
    s.know(replace(found, discounts=DISCOUNTS), *s.totals_of_contexts())


def test_probabilities_of_each_context_add_up_to_one():
    customers = np.random.default_rng(1).integers(0, 9, (300, 5)) * np.random.default_rng(2).integers(0, 2, (300, 5))
    s = full_seating(customers, [0, 1, 1, 2, 2])
    for _ in range(3):
        inform(s)
        s.sweep()
    inform(s)
    # A word that no training text has, seated nowhere, takes what the others leave.
    t = s.totals
    unseen = s.root_fresh / (1 + t.tables.sum())
    known = s.customers.reshape(300, 5).sum(axis=1) > 0
    root = s.root_probability()[known].sum() + unseen * (t.vocabulary + 1 - known.sum())
    assert abs(root - 1) < 1e-9
    by_class = 1 + DISCOUNTS[1] * t.tables
    new = by_class[[0, 1, 1, 2, 2]] * unseen / (1 + t.customers[[0, 1, 1, 2, 2]])
    new *= (1 + DISCOUNTS[0] * s.totals_of_contexts()[1]) / (1 + customers.sum(axis=0))
    assert np.allclose(s.probability().reshape(300, 5)[known].sum(axis=0) + new, 1)


class Restaurant:
    """Seats one customer at a time, as the model is defined."""

    def __init__(self, discount, parent, words):
        self.discount, self.parent, self.words = discount, parent, words
        self.tables = [[] for _ in range(words)]
        self.guests = self.count = 0

    def above(self, w):
        return self.parent.probability(w) if self.parent else 1 / (self.words + 1)

    def probability(self, w):
        fresh = (1 + self.discount * self.count) * self.above(w)
        return (sum(self.tables[w]) - self.discount * len(self.tables[w]) + fresh) / (1 + self.guests)

    def add(self, w, rng):
        weights = [n - self.discount for n in self.tables[w]] + [(1 + self.discount * self.count) * self.above(w)]
        i = rng.choices(range(len(weights)), weights)[0]
        self.guests += 1
        if i < len(self.tables[w]):
            self.tables[w][i] += 1
            return
        self.tables[w].append(1)
        self.count += 1
        if self.parent:
            self.parent.add(w, rng)

    def remove(self, w, rng):
        i = rng.choices(range(len(self.tables[w])), self.tables[w])[0]
        self.tables[w][i] -= 1
        self.guests -= 1
        if not self.tables[w][i]:
            del self.tables[w][i]
            self.count -= 1
            if self.parent:
                self.parent.remove(w, rng)


@pytest.mark.parametrize("kinds", [[1], [1, 1, 2, 2]])
def test_tables_match_sampling_of_single_customers(kinds):
    customers = np.random.default_rng(4).zipf(1.6, (100, len(kinds))).clip(0, 60)
    s, drawn = full_seating(customers, kinds), []
    for _ in range(400):
        inform(s)
        s.sweep()
        drawn.append(s.tables.sum())
    rng, words = random.Random(1), len(customers)
    root = Restaurant(DISCOUNTS[2], None, words)
    classes = {k: Restaurant(DISCOUNTS[1], root, words) for k in kinds}
    houses = [Restaurant(DISCOUNTS[0], classes[k], words) for k in kinds]
    guests = [(houses[c], w) for w in range(words) for c in range(len(kinds)) for _ in range(customers[w, c])]
    for house, w in guests:
        house.add(w, rng)
    single = []
    for _ in range(200):
        for house, w in guests:
            house.remove(w, rng)
            house.add(w, rng)
        single.append(sum(h.count for h in houses))
    assert abs(np.mean(drawn[50:]) / np.mean(single[30:]) - 1) < 0.03


def test_numbers_survive_packing():
    for values in ([], [0], [1, 2**64 - 1, 255, 256], range(70_000)):
        given = np.array(values, np.uint64)
        assert (blocks.unpacked_numbers(blocks.packed_numbers(given)) == given).all()


def test_clashing_names_and_null_ids_are_kept(spark):
    given = spark.createDataFrame([(None, "a b", 1, 2), (None, None, 3, 4), (1, "a b", 5, 6), (1, "a b", 5, 6)], "doc_id string, text string, block int, Training int")
    found = language_model.score_texts(given, F.lit(True), blocks=2)
    assert found.columns[:4] == given.columns
    assert sorted(map(str, found.select(*given.columns).collect())) == sorted(map(str, given.collect()))


def test_tables_follow_their_exact_distribution():
    rng = np.random.default_rng(3)
    for discount, cases in ((0.8, [(2, 0.5), (100, 1.0), (2000, 10.0), (2000, 900.0)]), (0.4, [(30, 4.0), (700, 2.0), (2000, 60.0)])):
        for customers, pull in cases:
            weight, tables = np.array([0.0, 1.0]), np.arange(customers + 1)
            for n in range(1, customers):
                weight = np.append(weight * (n - discount * tables[: n + 1]), 0) + pull * np.append(0, weight)
                weight /= weight.sum()
            mean = weight @ tables
            spread = math.sqrt(weight @ (tables - mean) ** 2)
            drawn = language_model.seat(np.full(20_000, customers), np.full(20_000, pull), discount, rng)
            assert abs(drawn.mean() - mean) < 0.02 * mean and abs(drawn.std() - spread) < 0.05 * spread
            assert drawn.min() >= 1 and drawn.max() <= customers


def test_empty_table(docs):
    assert language_model.score_texts(docs.limit(0), F.lit(True)).collect() == []
