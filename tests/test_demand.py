"""Surges, steady periods, zone choices and stored summaries against plain Python."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from geoheat.operators import periods, surges
from geoheat.operators.coverage import plan_coverage, zone_shortlist
from geoheat.operators.prepare import valid_pickups
from geoheat.operators.rangejoin import zone_boxes
from geoheat.plans import demand_jobs, zone_jobs
from geoheat.sources import tables


def _every_box(counts, widest):
    total, found = int(counts.sum()), []
    spans = [[(a, b) for a in range(n) for b in range(a + 1, min(n, a + w) + 1)] for n, w in zip(counts.shape, widest)]
    for (x, x2), (y, y2), (z, z2) in itertools.product(*spans):
        c = int(counts[x:x2, y:y2, z:z2].sum())
        e = int(counts[x:x2, y:y2].sum()) * int(counts[:, :, z:z2].sum()) / total if total else 0
        if c > e:
            score = c * math.log(c / e) + (total - c) * math.log((total - c) / (total - e))
            found.append((-score, (x2 - x) * (y2 - y) * (z2 - z), z, x, y, z2 - 1, x2 - 1, y2 - 1, c, e))
    return min(found, default=None)


@pytest.mark.parametrize("rate", [0, 0.004, 0.02, 0.5, 30])
def test_strongest_box_is_the_best_of_all_boxes(rate):
    for seed in range(6):
        counts = np.random.default_rng(seed).poisson(rate, size=(7, 6, 8))
        got, want = surges.strongest_box(counts, (4, 3, 5)), _every_box(counts, (4, 3, 5))
        if want is None:
            assert got is None
            continue
        score, _, z, x, y, z2, x2, y2, c, e = want
        assert got == (x, x2, y, y2, z, z2, c, pytest.approx(e), pytest.approx(-score))


def test_surges_are_found_per_month(spark):
    # Made-up counts: an even spread, and a burst on two days in one cell of the second month.
    rows = [(m, x, y, z, 2) for m in ("2010-01", "2010-02") for x in (-7400, -7390) for y in (4060, 4070) for z in range(1, 29)]
    rows += [("2010-02", -7380, 4080, z, 50) for z in (9, 10)] + [("2010-03", -7400, 4060, 1, 5)]
    counts = spark.createDataFrame(rows, "period string, x long, y long, z long, point_count long")
    got = {r.period: tuple(r)[1:8] for r in surges.strongest_surges(counts, "period").collect()}
    assert got == {"2010-02": (-7380, -7380, 4080, 4080, 9, 10, 100)}


def _cheapest(daily):
    """The same choice by trying every segmentation."""
    n, found = len(daily), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            ends = list(zip((0, *cuts), (*cuts, n)))
            sums = [int(daily[a:b].sum()) for a, b in ends]
            cost = sum(periods.SEGMENT_COST - (s * math.log(s / (b - a)) if s else 0) for s, (a, b) in zip(sums, ends))
            found.append((round(cost, 6), k, cuts, ends))
    return min(found)[3]


def test_segments_are_the_cheapest_of_all(monkeypatch):
    monkeypatch.setattr(periods, "SEGMENT_COST", 2.0)
    draw = np.random.default_rng(1)
    series = [draw.poisson(np.repeat(draw.integers(0, 12, 3), 4)) for _ in range(25)]
    for daily in [*series, np.zeros(9, int), np.eye(9, dtype=int)[4] * 9, np.array([9, 0, 0, 9, 0, 0, 9]), np.array([3])]:
        assert periods.steady_segments(daily) == _cheapest(daily)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_periods_hold_every_pickup_of_their_zone(spark, tables_root, scale):
    tables_dir = os.path.join(tables_root, scale)
    first, last = np.datetime64("2009-01-01"), np.datetime64("2012-12-31")
    want = Counter()
    for r in zone_jobs.zone_daily_counts_job(spark, tables_dir).collect():
        if first <= np.datetime64(r.pickup_date) <= last:
            want[r.rectangle] += r.point_count
    got = defaultdict(list)
    for r in demand_jobs.demand_change_points_job(spark, tables_dir).collect():
        got[r.rectangle].append((np.datetime64(r.from_date), np.datetime64(r.to_date), r.point_count))
    assert {k: sum(s for *_, s in v) for k, v in got.items()} == dict(want)
    for found in got.values():
        found.sort()
        assert found[0][0] == first and found[-1][1] == last
        assert all(b[0] - a[1] == np.timedelta64(1, "D") for a, b in zip(found, found[1:]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_chosen_zone_adds_the_most(spark, tables_root, scale):
    tables_dir = os.path.join(tables_root, scale)
    points = np.array([(r.lon, r.lat) for r in zone_jobs.valid_points(tables.trips(spark, tables_dir)).select("lon", "lat").collect()])
    boxes = {r.rectangle: r for r in zone_boxes(tables.zone_rects(spark, tables_dir)).collect()}
    held = {t: (points >= (b.min_lon, b.min_lat)).all(axis=1) & (points <= (b.max_lon, b.max_lat)).all(axis=1) for t, b in boxes.items()}
    free, want = np.ones(len(points), bool), []
    for rank in range(1, 21):
        gains = {t: int((inside & free).sum()) for t, inside in held.items()}
        best = min(gains, key=lambda t: (-gains[t], t))
        if not gains[best]:
            break
        free &= ~held[best]
        want.append((rank, best, gains[best], int((~free).sum())))
    assert [tuple(r) for r in demand_jobs.zone_shortlist_job(spark, tables_dir).orderBy("rank").collect()] == want


def test_no_zone_is_chosen_where_none_holds_a_point(spark):
    points = spark.createDataFrame([(0.5, 0.5)], "lon double, lat double")
    zones = zone_boxes(spark.createDataFrame([(1, "2,2,3,3"), (2, None)], "line_no long, rectangle string"))
    assert zone_shortlist(points, zones).collect() == []
    assert zone_shortlist(points, zones.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ranges_of_months_are_answered_closely(spark, tables_root, scale):
    tables_dir = os.path.join(tables_root, scale)
    months = defaultdict(list)
    for r in valid_pickups(tables.trips(spark, tables_dir).select("pickup_point", "pickup_time", "fare")).collect():
        months[f"{r.pickup_ts:%Y-%m}"].append(((r.lon, r.lat), r.fare))
    got = demand_jobs.daily_sketches_job(spark, tables_dir).collect()
    assert len({(r.from_period, r.to_period) for r in got}) == len(got) == 1176
    close = 0
    for r in got:
        rows = [t for m, found in months.items() if r.from_period <= m <= r.to_period for t in found]
        exact = len({p for p, _ in rows})
        close += abs(r.distinct_points - exact) <= 0.05 * exact
        fares = np.array([f for _, f in rows if f is not None and not math.isnan(f)])
        if not len(fares):
            assert r.median_fare is None
        else:
            assert (fares <= r.median_fare).mean() >= 0.48 and (fares >= r.median_fare).mean() >= 0.48
    assert close >= 0.95 * 1176


def test_plan_coverage_stores_no_pair_of_plan_and_position(spark):
    draw = random.Random(5)
    points = [(round(draw.uniform(0, 0.03), 3), round(draw.uniform(0, 0.03), 3)) for _ in range(400)] + [(1e12, -1e12)]
    boxes = [(-1e300, -1e300, 1e300, 1e300, 1), (0.005, 0.005, 0.01, 0.01, 2), (0.005, 0.005, 0.01, 0.01, 2), (5.0, 5.0, 6.0, 6.0, 3)]
    for plan in (1, 2):
        boxes += [(x, y, x + 0.007, y + 0.012, plan) for x, y in ((draw.uniform(0, 0.03), draw.uniform(0, 0.03)) for _ in range(15))]
    zones = spark.createDataFrame([(*b, str(b[:4])) for b in boxes], "min_lon double, min_lat double, max_lon double, max_lat double, plan_id long, rectangle string")
    result = plan_coverage(spark.createDataFrame(points, "lon double, lat double"), zones)
    want = set()
    for plan in (1, 2, 3):
        own = [b for b in boxes if b[4] == plan]
        held = [sum(b[0] <= x <= b[2] and b[1] <= y <= b[3] for b in own) for x, y in points]
        want.add((plan, len(set(own)), sum(map(bool, held)), sum(held)))
    assert {tuple(r) for r in result.collect()} == want
    steps = result._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[plan_id#\d+L?, lon#", steps)
