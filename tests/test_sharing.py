"""Trips that can share a taxi, against DuckDB and a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from geoheat.operators.sharing import sharing_partners
from geoheat.plans import fleet_jobs
from tests.helpers import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_partners_equal_those_of_sql(spark, tables_root, scale):
    tables_dir = os.path.join(tables_root, scale)
    columns, got = spark_rows(fleet_jobs.shareable_trips_job(spark, tables_dir))
    wanted_columns, want = duck_rows(tables_dir, fleet_jobs.SHAREABLE_TRIPS_SQL)
    assert columns == wanted_columns
    assert_same_rows(got, want)


def test_best_partners_where_trips_are_dense(spark):
    # Made-up trips around two stands, many with equal ends, some far apart from all others.
    draw, start = random.Random(4), dt.datetime(2010, 1, 31, 23, 0)
    rows = []
    for i in range(500):
        spread = draw.choice([0, 0.0001, 0.003, 0.05])
        ends = [c + draw.uniform(-spread, spread) for c in (-73.98, 40.75, draw.choice([-73.8, -73.96]), 40.64)]
        rows.append((i, start + dt.timedelta(seconds=draw.randrange(0, 7200)), *ends))
    rows.append((500, rows[0][1] + dt.timedelta(days=3), *rows[0][2:]))
    placed = spark.createDataFrame(rows, "trip_id long, at timestamp_ntz, from_lon double, from_lat double, to_lon double, to_lat double")
    want = {}
    for a in rows:
        near = [
            (math.sqrt((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2) + math.sqrt((a[4] - b[4]) ** 2 + (a[5] - b[5]) ** 2), b[0])
            for b in rows
            if a[0] != b[0] and abs((a[1] - b[1]).total_seconds()) <= 900 and all(abs(p - q) <= 0.02 for p, q in zip(a[2:], b[2:]))
        ]
        if near:
            want[a[0]] = min(near)
    got = {r.trip_id: (r.distance, r.partner_id) for r in sharing_partners(placed).collect()}
    assert got.keys() == want.keys() and 500 not in got
    assert all(got[i][1] == want[i][1] and got[i][0] == pytest.approx(want[i][0]) for i in want)


def test_no_trips_give_no_partners(spark):
    placed = spark.createDataFrame([], "trip_id long, at timestamp_ntz, from_lon double, from_lat double, to_lon double, to_lat double")
    assert sharing_partners(placed).collect() == []


def test_trips_are_shuffled_once(spark):
    placed = spark.createDataFrame([], "trip_id long, at timestamp_ntz, from_lon double, from_lat double, to_lon double, to_lat double")
    plan = sharing_partners(placed.union(placed.selectExpr("trip_id + 1", "at", "from_lon", "from_lat", "to_lon", "to_lat")))
    assert plan._jdf.queryExecution().sparkPlan().toString().count("FlatMapGroupsInArrow") == 1
    assert "Join" not in plan._jdf.queryExecution().sparkPlan().toString()
