"""Hot cells of checked files, and clustering of counts against a dense grid."""

from __future__ import annotations

import numpy as np
import pytest

from geoheat.grid import Grid
from geoheat.operators.autocorrelation import morans_i, neighbour_pair_count
from geoheat.plans.checked_jobs import hot_cells_of_file, hot_cells_of_files, rejected_editions, replace_checked_files
from geoheat.sources import store

LINES = "file_id long, line_no int, pickup_point string, pickup_time string"


def test_a_bad_line_stops_its_file_only(spark):
    # Made-up trip lines: file 2 holds an impossible date and a missing point, file 3 a far-away position only.
    lines = spark.createDataFrame(
        [
            (1, 1, "(-73.985,40.755)", "2010-01-05 10:00:00"),
            (1, 2, "(-73.985,40.755)", "2010-01-05 11:00:00"),
            (2, 1, "(-73.985,40.755)", "2010-01-05 10:00:00"),
            (2, 9, None, "2010-01-05 10:00:00"),
            (2, 4, "(-73.985,40.755)", "2010-02-30 10:00:00"),
            (3, 1, "(10.0,10.0)", "2010-01-05 10:00:00"),
        ],
        LINES,
    )
    assert sorted(map(tuple, hot_cells_of_files(lines).collect())) == [(1, 1, -7399, 4075, 5, None), (2, 0, None, None, None, 4)]
    assert [tuple(r) for r in hot_cells_of_file(lines, 1).collect()] == [(1, -7399, 4075, 5)]
    with pytest.raises(ValueError, match="file 2, line 4"):
        hot_cells_of_file(lines, 2)


def test_morans_i_equals_the_sum_over_all_grid_cells(spark):
    grid = Grid(min_x=0, max_x=5, min_y=0, max_y=3, min_z=1, max_z=4)
    draw = np.random.default_rng(3)
    dense = {"a": draw.poisson(0.4, (6, 4, 4)), "b": np.ones((6, 4, 4), int), "c": np.zeros((6, 4, 4), int)}
    dense["c"][:2, :2, :2] = 7
    rows = [(k, int(x), int(y), int(z) + 1, int(c[x, y, z])) for k, c in dense.items() for x, y, z in np.argwhere(c)]
    counts = spark.createDataFrame(rows, "period string, x long, y long, z long, point_count long")
    got = {r.period: r for r in morans_i(counts, grid, ("period",)).collect()}

    cells = list(np.ndindex(6, 4, 4))
    pairs = [(a, b) for a in cells for b in cells if a != b and max(abs(i - j) for i, j in zip(a, b)) <= 1]
    assert neighbour_pair_count(grid) == len(pairs)
    for period in "ac":
        d = dense[period] - dense[period].mean()
        want = len(cells) / len(pairs) * sum(d[a] * d[b] for a, b in pairs) / (d**2).sum()
        assert got[period].morans_i == pytest.approx(want)
        assert got[period].point_count == dense[period].sum()
    assert got["b"].morans_i is None


def test_each_edition_replaces_its_file_once(spark):
    # Made-up trip lines with one valid place and time.
    here, there, time = "(-73.985,40.755)", "(-73.975,40.755)", "2010-01-05 10:00:00"
    schema = f"trip_id long, {LINES}"
    trips = spark.createDataFrame([(1, 1, 1, here, time), (2, 1, 2, here, time), (3, 2, 1, here, time)], schema)
    first = spark.createDataFrame([(1, 1, 1, there, time), (3, 2, 1, there, time), (4, 2, 2, "NaN", time)], schema)
    later = first.unionByName(spark.createDataFrame([(5, 3, 1, there, time)], schema))
    root = store.new_run_dir(spark, "editions-test")

    def counts(checked):
        return sorted((r.x, r.point_count) for r in replace_checked_files(trips, checked, root).collect())

    assert counts(first) == [(-7399, 1), (-7398, 1)]
    assert counts(first) == [(-7399, 1), (-7398, 1)]
    assert counts(later) == [(-7399, 1), (-7398, 2)]
    assert [tuple(r) for r in rejected_editions(spark, root).collect()] == [(2, 2)]


def test_files_that_arrive_later_count_once(spark):
    # Made-up trip lines with one valid place and time.
    here, there, time = "(-73.985,40.755)", "(-73.975,40.755)", "2010-01-05 10:00:00"
    schema = f"trip_id long, {LINES}"
    delivered = [(1, 1, 1, here, time), (2, 1, 2, here, time), (3, 2, 1, here, time), (4, 3, 1, here, time), (5, 3, 2, here, time)]
    checked = [(1, 1, 1, there, time), (4, 3, 1, there, time), (5, 3, 2, there, time)]

    def counts(root, trips, editions):
        found = replace_checked_files(spark.createDataFrame(trips, schema), spark.createDataFrame(editions, schema), root)
        return sorted((r.x, r.point_count) for r in found.collect())

    fresh = counts(store.new_run_dir(spark, "editions-test"), delivered, checked)
    assert fresh == [(-7399, 1), (-7398, 3)]
    # File 2 arrives later without an edition, file 3 with one, and in the second folder the edition comes last.
    together, apart = (store.new_run_dir(spark, "editions-test") for _ in range(2))
    assert counts(together, delivered[:2], checked[:1]) == [(-7398, 1)]
    assert counts(together, delivered, checked) == fresh
    assert counts(apart, delivered[:2], checked[:1]) == [(-7398, 1)]
    assert counts(apart, delivered, checked[:1]) == [(-7399, 3), (-7398, 1)]
    assert counts(apart, delivered, checked) == fresh
    assert counts(apart, delivered, checked) == fresh
