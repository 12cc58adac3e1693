"""Exposure, traffic, event impact and lagged panels on small tables with hand-worked answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harborcast.operators import panel, rollups

MASTER = "join_key string, port_id string, country string"


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame([("a", "p1", " Aland "), ("b", "p2", "ALAND"), ("c", "p3", "Beland"), ("d", "p4", None), ("e", "p5", "")], MASTER)


@pytest.fixture(scope="module")
def metadata(spark):
    rows = [("B2", "Aland", "South", "Low"), ("A1", "aland ", "North", None), ("C1", "Celand", None, "High"), (None, "Beland", "East", "Low"), ("X", None, "West", "Low")]
    return spark.createDataFrame(rows, "country_code string, tablename string, region string, incomegroup string")


def test_traffic_is_matched_by_name(spark, master):
    rows = [("A ", "2020/01/05 00:00:00+00", 1.0), ("a", "2020-06-01", 2.0), ("a", "TBD", 4.0), ("zz", "2020-06-01", 8.0), ("b", "2021-06-01", None)]
    traffic = spark.createDataFrame(rows, "portname string, date string, container_teu double")
    assert sorted(map(tuple, rollups.traffic_yearly(traffic, master).collect())) == [("a", 2020, 3.0), ("b", 2021, 0.0)]


def test_lagged_columns_hold_the_year_before(spark):
    rows = [("a", 2020, 5.0, 1, 7.0), ("a", 2021, 6.0, 0, 8.0), ("b", 2020, 9.0, 1, 1.0)]
    given = spark.createDataFrame(rows, "join_key string, year int, events__n_events double, events__disrupted_flag int, activity__x double")
    lagged = panel.lag_panel(given)
    assert lagged.schema.simpleString() == given.schema.simpleString()
    assert sorted(map(tuple, lagged.collect())) == [("a", 2020, 0.0, 0, 7.0), ("a", 2021, 5.0, 1, 8.0), ("b", 2020, 0.0, 0, 1.0)]
    assert lagged.where(F.col("year").isNull()).count() == 0
