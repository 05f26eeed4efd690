"""The tiled range joins against a brute-force nested loop on built rows."""

from __future__ import annotations

import random

from geoheat.operators.zones import distinct_zone_texts
from geoheat.operators.rangejoin import TileSpec, points_in_zones, points_outside_zones, zone_boxes, zone_overlaps


def _zones(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    return zone_boxes(spark.createDataFrame(rows, "line_no bigint, rectangle string"))


def _box(text):
    a = [float(v) for v in text.split(",")[:4]]
    return min(a[0], a[2]), min(a[1], a[3]), max(a[0], a[2]), max(a[1], a[3])


ZONES = [
    "-73.99,40.75,-73.98,40.76",      # ordinary
    "-73.98,40.76,-73.99,40.75",      # same box, corners swapped
    "-73.99,40.75,-73.98,40.76",      # repeated text
    "-74.5,40.5,-73.7,40.9",          # covers the whole city
    "-180,-90,180,90",                # the whole world
    "-1.7e308,0,1.7e308,1",           # wider than the largest number
    "-73.985,40.755,-73.985,40.755",  # a single point
    "-73.97,40.70,-73.90,40.70",      # a zero-height line
    "-73.95,40.71,-73.94,40.72,9,9",  # extra fields ignored
]

POINTS = [
    (1, -73.99, 40.75),    # on a corner
    (2, -73.985, 40.755),  # on the single-point zone
    (3, -73.98, 40.76),    # opposite corner
    (4, -73.93, 40.70),    # on the zero-height line
    (5, 10.0, 10.0),       # only in the world zone
    (6, -73.945, 40.715),
    (7, -73.945, 40.715),  # repeated point
    (8, -0.0, 0.0),
]


def test_points_in_zones_matches_nested_loop(spark):
    zones = _zones(spark, ZONES)
    rng = random.Random(3)
    pts = POINTS + [(100 + i, rng.uniform(-74.6, -73.6), rng.uniform(40.4, 41.0)) for i in range(400)]
    points = spark.createDataFrame(pts, "trip_id bigint, lon double, lat double")
    got = sorted(
        (r.trip_id, r.line_no)
        for r in points_in_zones(points, zones.select("line_no", "min_lon", "min_lat", "max_lon", "max_lat")).collect()
    )
    want = sorted(
        (tid, i)
        for tid, lon, lat in pts
        for i, t in enumerate(ZONES)
        for (x1, y1, x2, y2) in [_box(t)]
        if x1 <= lon <= x2 and y1 <= lat <= y2
    )
    assert got == want


def test_small_tiles_and_no_broadcast_give_the_same_pairs(spark):
    zones = _zones(spark, ZONES).select("line_no", "min_lon", "min_lat", "max_lon", "max_lat")
    points = spark.createDataFrame(POINTS, "trip_id bigint, lon double, lat double")
    base = sorted(tuple(r) for r in points_in_zones(points, zones).select("trip_id", "line_no").collect())
    other = TileSpec(base=0.001, max_span=2, broadcast_max_rows=0)
    alt = sorted(tuple(r) for r in points_in_zones(points, zones, other).select("trip_id", "line_no").collect())
    assert base == alt


def test_points_outside_zones(spark):
    zones = _zones(spark, ZONES[:3] + ZONES[6:]).select("line_no", "min_lon", "min_lat", "max_lon", "max_lat")
    points = spark.createDataFrame(POINTS, "trip_id bigint, lon double, lat double")
    got = sorted(r.trip_id for r in points_outside_zones(points, zones).collect())
    assert got == [5, 8]


def test_zone_overlaps_matches_all_pairs(spark):
    zones = distinct_zone_texts(_zones(spark, ZONES))
    got = sorted(tuple(r) for r in zone_overlaps(zones).collect())
    texts = sorted(set(ZONES))
    want = []
    for a in texts:
        for b in texts:
            if a < b:
                ax1, ay1, ax2, ay2 = _box(a)
                bx1, by1, bx2, by2 = _box(b)
                if ax1 <= bx2 and bx1 <= ax2 and ay1 <= by2 and by1 <= ay2:
                    want.append((a, b))
    assert got == sorted(want)


def test_invalid_rectangles_are_dropped(spark):
    # made-up broken zone lines for the test
    zones = _zones(spark, ["1,2,3", "a,b,c,d", "NaN,1,2,3", "1,2,Infinity,4", None, " 1 , 2 , 3 , 4 "])
    assert [tuple(r) for r in zones.select("line_no", *("min_lon", "min_lat", "max_lon", "max_lat")).collect()] == [
        (5, 1.0, 2.0, 3.0, 4.0)
    ]


def test_a_rectangle_as_wide_as_numbers_go_is_a_zone(spark):
    zones = _zones(spark, ["-1.7e308,0,1.7e308,1", "5,5,6,6"]).select("line_no", "min_lon", "min_lat", "max_lon", "max_lat")
    points = spark.createDataFrame([(1, -1e300, 0.5), (2, 3.0, 1.0), (3, 3.0, 1.5), (4, 5.0, 6.0)], "trip_id bigint, lon double, lat double")
    assert sorted((r.trip_id, r.line_no) for r in points_in_zones(points, zones).collect()) == [(1, 0), (2, 0), (4, 1)]
    assert [r.trip_id for r in points_outside_zones(points, zones).collect()] == [3]
