"""Readers and writers on small files written here."""

from __future__ import annotations

import os
import tempfile

import pytest

from harborcast.operators import markov
from harborcast.sources.tables import SourceSet, csv_preamble_scan, csv_scan, period_file_scan, write_table


def test_csv_scan_normalises_headers(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "ports.csv")
    with open(path, "w") as fh:
        fh.write('Port Name,Shape__Area,"Notes"\nAlpha,1.5,"a, quoted"\nBeta,,x\n')
    df = csv_scan(spark, path)
    assert df.columns == ["portname", "shape_area", "notes"]
    assert [tuple(r) for r in df.orderBy("portname").collect()] == [("Alpha", "1.5", "a, quoted"), ("Beta", None, "x")]


def test_csv_preamble_scan_skips_four_lines(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "wide.csv")
    with open(path, "w") as fh:
        fh.write('"Data Source","Indicators"\n\n"Last Updated","2024"\n\n"Country Name","Country Code","2019","2020",\n"Aland","ALD","10","12",\n"Bero","BRO","","7",\n')
    df = csv_preamble_scan(spark, path, skip_lines=4)
    assert df.columns[:4] == ["countryname", "countrycode", "2019", "2020"]
    assert [r["countrycode"] for r in df.orderBy("countrycode").collect()] == ["ALD", "BRO"]


def test_period_file_scan_ignores_revisions(spark):
    df = spark.createDataFrame([("lsbci_2021q1.csv", 1), ("lsbci_2020q2_rev.csv", 2), ("notes.txt", 3)], "source_file string, v int")
    out = period_file_scan(df).collect()
    assert [(r["v"], r["year"], r["quarter"], r["period"]) for r in out] == [(1, 2021, 1, "2021 Q1")]


def test_table_round_trip_and_aliases(spark):
    d = tempfile.mkdtemp(prefix="tables-")
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    write_table(df, os.path.join(d, "second_name.parquet"))
    src = SourceSet(spark, d)
    assert src.first_of("first_name", "second_name") is not None
    assert src.get("first_name") is None
    back = src.first_of("first_name", "second_name")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_markov_single_series(spark):
    train = spark.createDataFrame([(i, s) for i, s in enumerate([0, 0, 1, 1, 0, 1])], "position long, state int")
    test = spark.createDataFrame([(i, s) for i, s in enumerate([1, 1, 0], start=6)], "position long, state int")
    trans, bench = markov.markov_single_series(train, test)
    p = {(r["from_state"], r["to_state"]): r["n"] for r in trans.collect()}
    assert p == {(0, 0): 1, (0, 1): 2, (1, 0): 1, (1, 1): 1}
    b = bench.first()
    # g(0) = 1 (3/5 > 2/5); g(1) = 0 on the 2/4 tie.  Previous states 1, 1, 1 -> predictions 0, 0, 0.
    assert (b["tp"], b["fp"], b["fn"], b["tn"]) == (0, 0, 2, 1)
    assert b["accuracy"] == pytest.approx(1 / 3)
