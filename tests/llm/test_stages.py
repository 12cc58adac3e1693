"""Stages of the corpus pipeline on small tables with odd ids and labels."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d, e = (prose(i, 80) for i in range(100, 105))
    given = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, d), (None, c), (3, e), (3, e), (4, e.upper())]
    docs = spark.createDataFrame(given, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(kept, key=lambda r: r.text) == sorted([(None, a), (None, b), (1, c), (1, d), (3, e)], key=lambda r: r[1])


def test_only_texts_without_letters_have_no_language(spark):
    texts = [None, "", " \n", "12 + 3 = 15 !", "one", "É", "3 слова", "漢字", prose(1, 30)]
    for labels in ([None], ["und"], ["und", "aa", None]):
        given = [(i, t, labels[i % len(labels)]) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(given, "doc_id long, text string, lang string")
        assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [4, 5, 6, 7, 8]
