"""Analyses that stop at the first value they cannot read instead of skipping it."""

from __future__ import annotations

import pytest

from geoheat.operators.prepare import valid_pickups, valid_points
from geoheat.operators.rangejoin import zone_boxes

GOOD = ("(-73.985,40.755)", "2010-01-05 10:00:00")
LINES = "pickup_point string, pickup_time string"


@pytest.mark.parametrize(
    ("line", "message"),
    [(("(-73.985)", GOOD[1]), "invalid point: \\(-73.985\\)"), ((None, GOOD[1]), "invalid point: NULL"), ((GOOD[0], "2010-02-30 10:00:00"), "invalid time: 2010-02-30")],
)
def test_a_bad_trip_line_stops_the_job(spark, line, message):
    # Made-up trip lines, one of them unreadable.
    lines = spark.createDataFrame([GOOD, line], LINES)
    with pytest.raises(Exception, match=message):
        valid_pickups(lines, strict=True).collect()
    assert valid_pickups(lines).count() == 1


def test_a_bad_zone_line_stops_the_job(spark):
    lines = spark.createDataFrame([("0,0,1,1",), ("0,0,1",)], "rectangle string")
    with pytest.raises(Exception, match="invalid rectangle: 0,0,1"):
        zone_boxes(lines, strict=True).collect()
    assert zone_boxes(lines).count() == 1


def test_good_lines_give_the_same_rows_either_way(spark):
    lines = spark.createDataFrame([GOOD, GOOD], LINES)
    assert valid_pickups(lines, strict=True).collect() == valid_pickups(lines).collect()
    assert valid_points(lines, strict=True).collect() == valid_points(lines).collect()
