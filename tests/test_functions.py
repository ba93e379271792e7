"""Parsers, calendar attributes and the distance formula on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from velolake.functions.calendar import time_attributes
from velolake.functions.geo import great_circle_km
from velolake.functions.parsing import TOLERANT_LAYOUTS, parse_int, parse_leading_date, parse_wallclock


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strict_time_parse(spark):
    values = [
        "25/03/2012 01:30",  # inside the London clock-change gap: kept as written
        "31/02/2012 10:00",
        "01/01/2012 24:00",
        " 14/05/2012 19:00",
        "14/05/2012 19:00:00",
        "6/6/2012 8:18",
        "2012-02-05 17:00",
        "not a date",
        None,
    ]
    got = _one_col(spark, values, parse_wallclock)
    assert got[0] == dt.datetime(2012, 3, 25, 1, 30)
    assert got[1:] == [None] * 8


def test_tolerant_time_parse(spark):
    values = ["6/6/2012 8:18", " 14/05/2012 19:00", "14/05/2012 19:00:59", "2012-02-05 17:00", "20-01-2012 11:40",
              "31/06/2012 10:00", "31/12/2011 10:41:00.000000"]
    got = _one_col(spark, values, lambda c: parse_wallclock(c, TOLERANT_LAYOUTS, trim=True))
    assert got == [
        dt.datetime(2012, 6, 6, 8, 18),
        dt.datetime(2012, 5, 14, 19, 0),
        dt.datetime(2012, 5, 14, 19, 0, 59),
        dt.datetime(2012, 2, 5, 17, 0),
        dt.datetime(2012, 1, 20, 11, 40),
        None,
        None,
    ]


def test_duration_parse(spark):
    values = ["600", "+433", "-12", "007", "123.0", "1,234", " 598", "783 ", "NaN", "abc", "", "2147483648", None]
    assert _one_col(spark, values, parse_int) == [600, 433, -12, 7] + [None] * 9


def test_leading_date(spark):
    values = ["2012-06-03", "2012-06-03T00:00:00", "2012-06-03 10:00", "2012-13-01", "2012-6-3", "x", None]
    got = _one_col(spark, values, parse_leading_date)
    assert got == [dt.date(2012, 6, 3)] * 3 + [None] * 4


def test_time_attributes(spark):
    df = spark.createDataFrame(
        [("2012-01-01 08:00:00",), ("2012-12-31 23:59:00",), ("2012-02-29 07:00:00",)], "s string"
    ).select(F.col("s").cast("timestamp_ntz").alias("rental_start_date"))
    sunday_first = {r[0]: r for r in df.select(*time_attributes()).collect()}
    monday_first = {r[0]: r for r in df.select(*time_attributes(monday_first=True)).collect()}
    jan1 = dt.datetime(2012, 1, 1, 8, 0)
    dec31 = dt.datetime(2012, 12, 31, 23, 59)
    assert (sunday_first[jan1]["weekday"], sunday_first[jan1]["week"], sunday_first[jan1]["year"]) == (1, 52, 2012)
    assert (sunday_first[dec31]["weekday"], sunday_first[dec31]["week"], sunday_first[dec31]["year"]) == (2, 1, 2012)
    assert monday_first[jan1]["weekday"] == 7 and monday_first[dec31]["weekday"] == 1
    assert sunday_first[dt.datetime(2012, 2, 29, 7, 0)]["day"] == 29


def test_great_circle(spark):
    rows = [
        (51.5, -0.1, 51.5, -0.1),
        (51.5, -0.1, 51.5000001, -0.1),
        (0.0, 0.0, 0.0, 180.0),
        (51.5, -0.1, None, -0.1),
        (51.50, -0.10, 51.52, -0.10),
        (51.52, -0.10, 51.50, -0.10),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    null_same = [r[0] for r in df.select(great_circle_km("a", "b", "c", "d")).collect()]
    zero_same = [r[0] for r in df.select(great_circle_km("a", "b", "c", "d", same_point_km=0.0)).collect()]
    assert null_same[0] is None and zero_same[0] == 0.0
    assert null_same[1] == 0.0
    assert abs(null_same[2] - math.pi * 6371.01) < 0.01
    assert null_same[3] is None and zero_same[3] is None
    assert null_same[4] == null_same[5] == 2.22
