"""Revised hot cells and groups of overlapping zones against plain Python over the same tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geoheat.functions.parsing import month_index
from geoheat.operators.nearest import nearest_rectangles
from geoheat.operators.rangejoin import zone_boxes
from geoheat.plans import cell_jobs, fleet_jobs
from geoheat.sources import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overlap_groups_join_whatever_touches(spark, tables_root, scale):
    tables_dir = os.path.join(tables_root, scale)
    plans = defaultdict(dict)
    for r in zone_boxes(tables.zone_plans(spark, tables_dir)).collect():
        plans[r.plan_id][r.rectangle] = (r.min_lon, r.min_lat, r.max_lon, r.max_lat)
    want = set()
    for plan, boxes in plans.items():
        group = {t: t for t in boxes}

        def root(t):
            while group[t] != t:
                t = group[t]
            return t

        for a, p in boxes.items():
            for b, q in boxes.items():
                if a < b and p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3]:
                    x, y = sorted((root(a), root(b)))
                    group[y] = x
        sizes = Counter(map(root, boxes))
        want |= {(plan, t, root(t), sizes[root(t)]) for t in boxes if sizes[root(t)] > 1}
    got = [tuple(r) for r in fleet_jobs.zone_overlap_groups_job(spark, tables_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_revisions_hold_both_results_of_every_month(spark, tables_root, tmp_path):
    tables_dir = os.path.join(tables_root, "odd")
    trips = tables.trips(spark, tables_dir)
    late = month_index("ingested_at") >= month_index(F.to_timestamp_ntz(F.regexp_extract("pickup_time", "[0-9]{4}-[0-9]{2}", 0), F.lit("yyyy-MM"))) + 2
    trips.where(F.regexp_like("pickup_time", F.lit("[0-9]{4}-(0[1-9]|1[0-2])-"))).where(~late).write.parquet(f"{tmp_path}/trips.parquet")

    def top(folder):
        return {(r.period, r.x, r.y, r.z): (r["rank"], r.score) for r in cell_jobs.hot_cells_by_month_job(spark, folder).collect()}

    first, final = top(str(tmp_path)), top(tables_dir)
    got = {(r.period, r.x, r.y, r.z): r for r in fleet_jobs.hot_cell_revisions_job(spark, tables_dir).collect()}
    assert got.keys() == first.keys() | final.keys()
    for cell, r in got.items():
        assert (r.first_rank, r.final_rank) == (first.get(cell, (None,))[0], final.get(cell, (None,))[0])
        assert r.final_score == pytest.approx(final.get(cell, (None, None))[1]) and r.first_score == pytest.approx(first.get(cell, (None, None))[1])


def test_nearest_rectangles_may_lie_far_away(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.005, 0.0), (3, 0.5, 0.0)], "trip_id long, lon double, lat double")

    def nearest(texts):
        zones = zone_boxes(spark.createDataFrame([(t,) for t in texts], "rectangle string"))
        return sorted((r.trip_id, r.rectangle, round(r.distance, 6)) for r in nearest_rectangles(points, zones).collect())

    assert nearest([]) == []
    assert nearest(["900,0,901,1", "-900,0,-899,1"]) == [(1, "-900,0,-899,1", 899.0), (2, "-900,0,-899,1", 899.005), (3, "-900,0,-899,1", 899.5)]
    assert nearest(["3,4,5,6", "3,4,7,7", "1e300,0,2e300,1"]) == [(1, "3,4,5,6", 5.0), (2, "3,4,5,6", 4.997002), (3, "3,4,5,6", 4.716991)]
    assert {d for _, _, d in nearest(["1e300,0,2e300,1"])} == {1e300}
