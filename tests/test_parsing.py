"""Point, time and number rules on odd text, against hand-written answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geoheat.functions.parsing import parse_number, parse_point, parse_time


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers(spark):
    got = _one(spark, parse_number, [" 1.5 ", "-2", "+.5", "1e3", "1.", "NaN", "Infinity", "0x10", "1.0d", "", None, "1,5"])
    assert got == [1.5, -2.0, 0.5, 1000.0, 1.0, None, None, None, None, None, None, None]


def test_points(spark):
    got = _one(
        spark,
        parse_point,
        ["(-73.9, 40.7)", "-73.9,40.7,5", " -73.9 , 40.7 ", "(-73.9)", "a,b", "((1,2))", None, "1e400,2"],
    )
    pairs = [None if p is None else (p["lon"], p["lat"]) for p in got]
    assert pairs == [(-73.9, 40.7), (-73.9, 40.7), (-73.9, 40.7), None, None, (1.0, 2.0), None, None]


def test_times(spark):
    got = _one(
        spark,
        parse_time,
        [
            "2009-01-15 08:30:00",
            " 2009-01-15T08:30:00.25 ",
            "2009-02-30 00:00:00",
            "2009-1-15 08:30:00",
            "2009-01-15 24:00:00",
            "2012-02-29 23:59:59",
            "2009-01-15",
            None,
        ],
    )
    assert got == [
        dt.datetime(2009, 1, 15, 8, 30),
        dt.datetime(2009, 1, 15, 8, 30, 0, 250000),
        None,
        None,
        None,
        dt.datetime(2012, 2, 29, 23, 59, 59),
        None,
        None,
    ]
