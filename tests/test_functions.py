"""Column expressions: header, number, date, quarter, clock and coordinate rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harborcast.functions import (
    clock_24h,
    coerce_numeric,
    decode_coordinates,
    normalize_headers,
    parse_date_text,
    quarter_period,
)


def test_normalize_headers():
    assert normalize_headers(["Country Name", "Shape__Area", "_x_"]) == ["countryname", "shape_area", "x"]
    with pytest.raises(ValueError):
        normalize_headers(["a b", "ab"])


def test_coerce_numeric_half_even_and_fill(spark):
    df = spark.createDataFrame([("2.5",), ("3.5",), ("x",), (None,), ("NaN",)], "v string")
    got = [r[0] for r in df.select(coerce_numeric("v", to="int")).collect()]
    assert got == [2, 4, 0, 0, 0]


def test_rounding_follows_binary_value(spark):
    # Rounding scales the double and rounds half to even, as NumPy does:
    # 0.5075 sits just below the half; 0.0125 * 1000 is exactly 12.5.
    import numpy as np

    df = spark.createDataFrame([(0.5075,), (0.0125,), (None,)], "v double")
    got = [r[0] for r in df.select(coerce_numeric("v", digits=3)).collect()]
    assert got == [float(np.round(0.5075, 3)), float(np.round(0.0125, 3)), 0.0]


def test_parse_date_layouts(spark):
    rows = [
        ("2021-03-04", dt.date(2021, 3, 4)),
        ("2020/01/02 00:00:00+00", dt.date(2020, 1, 2)),
        ("2022-01-29T19:00:00Z", dt.date(2022, 1, 29)),
        ("03/22/2020", dt.date(2020, 3, 22)),
        ("4 Sep 2021", dt.date(2021, 9, 4)),
        ("04 Sep 2021", dt.date(2021, 9, 4)),
        ("2021-02-30", None),
        ("2021/2/3 10:00", None),
        ("2021-02-03 10:00", None),
        ("13/01/2020", None),
        ("TBD", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_date_text("s")).collect()]
    assert got == [r[1] for r in rows]


def test_quarter_period(spark):
    df = spark.createDataFrame([("Q2 2020",), ("2020 Q3",), ("2020",), ("soon",), ("Q5 2020",)], "s string")
    got = [tuple(r[0]) for r in df.select(quarter_period("s")).collect()]
    assert got == [
        (2020, 2, dt.date(2020, 6, 30)),
        (2020, 3, dt.date(2020, 9, 30)),
        (2020, 4, dt.date(2020, 12, 31)),
        (None, None, None),
        (None, None, None),
    ]


def test_clock_24h(spark):
    df = spark.createDataFrame([("1:23pm",), ("12:05AM",), ("1:23 pm",), ("unknown",), ("NaN",), (None,), (" 12:30pm ",), ("night",)], "s string")
    got = [r[0] for r in df.select(clock_24h("s")).collect()]
    assert got == ["13:23", "00:05", "1:23 pm", None, None, None, "12:30", "night"]


def test_decode_coordinates(spark):
    df = spark.createDataFrame([("5130N 00007W",), ("Unknown",), ("0102S 12345E extra",), ("51N 7W",), (None,)], "s string")
    got = [tuple(r[0]) for r in df.select(decode_coordinates(F.col("s"))).collect()]
    assert got == [(51.30, -0.07), (None, None), (-1.02, 123.45), (None, None), (None, None)]
