"""Trend patterns, next-day forecasts and k-means on built series and points."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from geoheat.operators.forecast import forecast_next_day
from geoheat.operators.trends import hot_spot_trends
from geoheat.plans.analytics import pickup_kmeans


def _mk_s(v):
    return sum((v[j] > v[i]) - (v[j] < v[i]) for i in range(len(v)) for j in range(i + 1, len(v)))


def test_trend_patterns(spark):
    T = 20
    series = {
        (0, 0): [0.0] * (T - 1) + [3.0],                     # new
        (1, 0): [2.0 + 0.1 * t for t in range(T)],           # intensifying
        (2, 0): [5.0 - 0.1 * t for t in range(T)],           # diminishing
        (3, 0): [2.5 + (0.3 if t % 2 else -0.3) for t in range(T)],  # persistent
        (4, 0): [3.0] * (T - 1) + [0.0],                     # historical
        (5, 0): [0.0] * (T - 3) + [2.0, 2.5, 3.0],           # consecutive
        (6, 0): [3.0 if t % 3 == 0 else 0.0 for t in range(T - 1)] + [3.0],  # sporadic
        (7, 0): [0.5] * T,                                   # none
    }
    rows = [(x, y, t + 1, v) for (x, y), vs in series.items() for t, v in enumerate(vs)]
    random.Random(1).shuffle(rows)
    cube = spark.createDataFrame(rows, "x long, y long, t long, score double")
    got = {(r.x, r.y): r for r in hot_spot_trends(cube).collect()}
    assert {k: r.pattern for k, r in got.items()} == {
        (0, 0): "new",
        (1, 0): "intensifying",
        (2, 0): "diminishing",
        (3, 0): "persistent",
        (4, 0): "historical",
        (5, 0): "consecutive",
        (6, 0): "sporadic",
        (7, 0): "none",
    }
    for k, vs in series.items():
        assert got[k].steps == T
        s = _mk_s(vs)
        var = T * (T - 1) * (2 * T + 5) / 18
        z = (s - (s > 0) + (s < 0)) / var**0.5
        assert abs(got[k].trend_z - z) < 1e-9


def _daily(spark, days, counts_of):
    start = dt.date(2010, 1, 4)  # a Monday
    rows = []
    for d in range(days):
        day = start + dt.timedelta(days=d)
        for cell, f in counts_of.items():
            c = f(day)
            if c:
                rows.append((day, cell[0], cell[1], c))
    return spark.createDataFrame(rows, "pickup_date date, x long, y long, point_count long"), start


def test_forecast_beats_naive_on_held_out_day(spark):
    rng = random.Random(4)
    pattern = [10, 12, 11, 13, 30, 40, 5]  # Monday .. Sunday
    cells = {
        (0, 0): lambda d: pattern[d.weekday()] + rng.randint(-2, 2),
        (1, 0): lambda d: 2 * pattern[d.weekday()] + rng.randint(-3, 3),
        (2, 0): lambda d: rng.choice([0, 0, 1]),
    }
    daily, start = _daily(spark, 7 * 12, cells)
    errors, naive = 0.0, 0.0
    for held in range(7 * 10, 7 * 12):
        as_of = start + dt.timedelta(days=held - 1)
        target = as_of + dt.timedelta(days=1)
        truth = {
            (r.x, r.y): r.point_count for r in daily.where(F.col("pickup_date") == F.lit(target)).collect()
        }
        before = {(r.x, r.y): r.point_count for r in daily.where(F.col("pickup_date") == F.lit(as_of)).collect()}
        fc = {(r.x, r.y): r for r in forecast_next_day(daily, as_of=as_of).collect()}
        assert all(r.forecast_date == target for r in fc.values())
        for cell in cells:
            errors += abs(fc[cell].forecast - truth.get(cell, 0)) if cell in fc else truth.get(cell, 0)
            naive += abs(before.get(cell, 0) - truth.get(cell, 0))
    assert errors < 0.6 * naive


def test_kmeans_finds_separated_groups(spark):
    rng = random.Random(9)
    centres = [(-73.99, 40.75), (-73.80, 40.65), (-73.95, 40.85)]
    pts = [(cx + rng.gauss(0, 0.003), cy + rng.gauss(0, 0.003)) for cx, cy in centres for _ in range(200)]
    got = pickup_kmeans(spark.createDataFrame(pts, "lon double, lat double"), k=3).collect()
    assert sorted(r.point_count for r in got) == [200, 200, 200]
    for cx, cy in centres:
        assert min(abs(r.center_lon - cx) + abs(r.center_lat - cy) for r in got) < 0.002
