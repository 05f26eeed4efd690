"""Hot cells per month, week, day of year and grid against plain Python over the same trips."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from geoheat.grid import CITY_GRID, DAY_OF_YEAR_GRID, WEEK_GRID, Grid
from geoheat.plans import analytics, cell_jobs, ingest
from geoheat.plans.sql_rules import PARSED_TRIPS
from helpers import duck_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def city(request, tables_root):
    """The tables folder, and position and time of every valid pickup in it."""
    tables_dir = os.path.join(tables_root, request.param)
    sql = f"WITH {PARSED_TRIPS.strip()} SELECT lon, lat, pickup_ts FROM parsed WHERE lon + lat IS NOT NULL AND pickup_ts IS NOT NULL"
    return tables_dir, duck_rows(tables_dir, sql)[1]


def _scores(pickups, grid, z_of):
    """Gi* of every occupied cell, by its published formula."""
    cells = Counter((math.floor(lon / grid.cell_deg), math.floor(lat / grid.cell_deg), z_of(at)) for lon, lat, at in pickups)
    low, high = (grid.min_x, grid.min_y, grid.min_z), (grid.max_x, grid.max_y, grid.max_z)
    cells = {c: n for c, n in cells.items() if all(a <= v <= b for a, v, b in zip(low, c, high))}
    mean = sum(cells.values()) / grid.n
    deviation = math.sqrt(sum(n * n for n in cells.values()) / grid.n - mean * mean)
    scores = {}
    for x, y, z in cells:
        held = sum(cells.get((x + i, y + j, z + k), 0) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1))
        weight = math.prod(min(v + 1, b) - max(v - 1, a) + 1 for a, v, b in zip(low, (x, y, z), high))
        scores[x, y, z] = (held - mean * weight) / (deviation * math.sqrt((grid.n * weight - weight * weight) / (grid.n - 1)))
    return scores


def _top(scores):
    return sorted((-round(s, 9), *cell) for cell, s in scores.items())[:50]


def _got(rows):
    return [(-round(r.score, 9), r.x, r.y, r.z) for r in sorted(rows, key=lambda r: r["rank"])]


def _by(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[r[key]].append(r)
    return {k: _got(v) for k, v in groups.items()}


def test_hot_cells_of_each_month(spark, city):
    tables_dir, pickups = city
    months = defaultdict(list)
    for p in pickups:
        months[f"{p[2]:%Y-%m}"].append(p)
    on_map = {m: [p for p in v if -7450 <= math.floor(p[0] / 0.01) <= -7370 and 4050 <= math.floor(p[1] / 0.01) <= 4090] for m, v in months.items()}
    want = {m: _top(_scores(v, CITY_GRID, lambda at: at.day)) for m, v in on_map.items() if v}
    assert _by(cell_jobs.hot_cells_by_month_job(spark, tables_dir).collect(), "period") == want


@pytest.mark.parametrize(
    ("job", "grid", "z_of"),
    [
        (cell_jobs.hot_cells_by_week_job, WEEK_GRID, lambda at: (at.timetuple().tm_yday - 1) // 7 + 1),
        (cell_jobs.hot_cells_by_day_of_year_job, DAY_OF_YEAR_GRID, lambda at: at.timetuple().tm_yday),
    ],
)
def test_hot_cells_with_years_folded_together(spark, city, job, grid, z_of):
    tables_dir, pickups = city
    assert _got(job(spark, tables_dir).collect()) == _top(_scores(pickups, grid, z_of))


def test_hot_cells_of_each_grid(spark, city):
    tables_dir, pickups = city
    want = {}
    for g in spark.read.parquet(f"{tables_dir}/grids.parquet").collect():
        grid = Grid(g.cell_deg, g.min_x, g.max_x, g.min_y, g.max_y, g.min_z, g.max_z)
        want[g.grid_name] = _top(_scores(pickups, grid, lambda at: at.day))
    assert _by(cell_jobs.hot_cells_on_grid_job(spark, tables_dir).collect(), "grid_name") == want


def test_significant_cells_and_their_clusters(spark, city):
    tables_dir, pickups = city
    scores = _scores(pickups, CITY_GRID, lambda at: at.day)
    got = {(r.x, r.y, r.z): r for r in cell_jobs.significant_cells_job(spark, tables_dir).collect()}
    assert got.keys() == {c for c, s in scores.items() if abs(s) >= 1.96}
    for cell, r in got.items():
        assert r.score == pytest.approx(scores[cell]) and r.kind == ("hot" if scores[cell] > 0 else "cold")
        assert r.p_value == pytest.approx(math.erfc(abs(scores[cell]) / math.sqrt(2)), abs=1e-6)

    hot, want = {c for c, s in scores.items() if s >= 1.96}, set()
    while hot:
        group, edge = set(), [min(hot)]
        while edge:
            x, y, z = cell = edge.pop()
            if cell in hot:
                hot.remove(cell)
                group.add(cell)
                edge += [(x + i, y + j, z + k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
        days = [z for _, _, z in group]
        want.add((*min(group), len(group), max(days) - min(days) + 1, round(max(scores[c] for c in group), 6)))
    rows = analytics.cluster_summary_job(spark, tables_dir).collect()
    assert {(r.cluster_x, r.cluster_y, r.cluster_z, r.cluster_size, r.span_days, round(r.peak_score, 6)) for r in rows} == want


def test_zone_table_keeps_every_line(spark, city):
    tables_dir, _ = city
    lines = spark.read.parquet(f"{tables_dir}/zone_rects.parquet").collect()
    got = {r.line_no: r for r in ingest.ingest_zone_file_job(spark, tables_dir).collect()}
    assert len(got) == len(lines)
    for line in lines:
        try:
            corners = [float(v) for v in line.rectangle.split(",")[:4]]
        except (AttributeError, ValueError):
            corners = []
        r = got[line.line_no]
        assert r.rectangle == line.rectangle and r.valid == (len(corners) == 4 and all(map(math.isfinite, corners)))
        box = (min(corners[::2]), min(corners[1::2]), max(corners[::2]), max(corners[1::2])) if r.valid else (None,) * 4
        assert (r.min_lon, r.min_lat, r.max_lon, r.max_lat) == box
