"""Gi* scores, clusters and permutation p-values against brute force on built counts."""

from __future__ import annotations

import math
import random

from geoheat.grid import Grid
from geoheat.operators import gistar as G
from geoheat.operators.clusters import connected_cells
from geoheat.operators.permutation import permutation_pvalues

SMALL = Grid(cell_deg=0.01, min_x=0, max_x=5, min_y=0, max_y=4, min_z=1, max_z=3)


def _counts(spark, cells):
    return spark.createDataFrame([(x, y, z, c) for (x, y, z), c in cells.items()], "x long, y long, z long, point_count long")


def _brute_scores(cells, grid, variant="standard"):
    n = grid.n
    total = sum(cells.values())
    mean = total / n
    sd = math.sqrt(max(0.0, sum(c * c for c in cells.values()) / n - mean * mean))
    out = {}
    for (x, y, z) in cells:
        S, W = 0, 0
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for dz in (-1, 0, 1):
                    a, b, c = x + dx, y + dy, z + dz
                    if grid.min_x <= a <= grid.max_x and grid.min_y <= b <= grid.max_y and grid.min_z <= c <= grid.max_z:
                        W += 1
                        S += cells.get((a, b, c), 0)
        den = sd * math.sqrt((n * W - W * W) / (n - 1))
        out[(x, y, z)] = (S, W, (S - mean * W) / den if den else None)
    return out


def _random_cells(seed, k=40):
    rng = random.Random(seed)
    cells = {}
    for _ in range(k):
        key = (rng.randint(0, 5), rng.randint(0, 4), rng.randint(1, 3))
        cells[key] = cells.get(key, 0) + rng.choice([1, 1, 2, 5, 30])
    return cells


def test_scores_match_brute_force(spark):
    cells = _random_cells(1)
    got = {(r.x, r.y, r.z): (r.block_sum, r.weight, r.score) for r in G.gi_star_scores(_counts(spark, cells), SMALL).collect()}
    want = _brute_scores(cells, SMALL)
    assert got.keys() == want.keys()
    for k, (S, W, s) in want.items():
        assert got[k][:2] == (S, W)
        assert math.isclose(got[k][2], s, rel_tol=1e-9)


def test_single_cell_has_null_scores_nowhere_else(spark):
    # one busy cell: sd > 0, so every score is defined
    got = G.gi_star_scores(_counts(spark, {(0, 0, 1): 7}), SMALL).collect()
    assert len(got) == 1 and got[0].score is not None


def test_all_cells_scores_every_grid_cell(spark):
    cells = _random_cells(2)
    got = G.gi_star_all_cells(_counts(spark, cells), SMALL).collect()
    assert len(got) == SMALL.n
    want = _brute_scores(cells, SMALL)
    for r in got:
        if (r.x, r.y, r.z) in want:
            assert math.isclose(r.score, want[(r.x, r.y, r.z)][2], rel_tol=1e-9)


def test_connected_cells_match_union_find(spark):
    rng = random.Random(5)
    cells = {(rng.randint(0, 12), rng.randint(0, 12), rng.randint(0, 3)) for _ in range(150)}
    # a long diagonal chain, to need several rounds
    cells |= {(20 + i, 20 + i, i % 2) for i in range(40)}
    df = spark.createDataFrame(sorted(cells), "x long, y long, z long")
    got = {(r.x, r.y, r.z): ((r.cluster_x, r.cluster_y, r.cluster_z), r.cluster_size) for r in connected_cells(df).collect()}
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for (x, y, z) in cells:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for dz in (-1, 0, 1):
                    o = (x + dx, y + dy, z + dz)
                    if o in cells:
                        a, b = find((x, y, z)), find(o)
                        if a != b:
                            parent[max(a, b)] = min(a, b)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    want = {c: (min(m), len(m)) for m in groups.values() for c in m}
    assert got == want


def test_permutation_pvalues_flag_the_planted_hot_spot(spark):
    cells = {(x, y, z): 1 for x in range(6) for y in range(5) for z in (1, 2, 3) if (x + y + z) % 3 == 0}
    for dx in (0, 1):
        for dy in (0, 1):
            cells[(2 + dx, 2 + dy, 2)] = 40
    got = {(r.x, r.y, r.z): r for r in permutation_pvalues(_counts(spark, cells), SMALL, replicates=199).collect()}
    assert got.keys() == cells.keys()
    hot = got[(2, 2, 2)]
    # the same randomisation in plain Python: own count plus W - 1 distinct other cells
    rng = random.Random(0)
    n, values = SMALL.n, list(cells.items())
    others = [c for k, c in values if k != (2, 2, 2)] + [0] * (n - len(values))
    reps = 20000
    at_least = sum(40 + sum(rng.sample(others, 26)) >= hot.block_sum for _ in range(reps))
    expected = (1 + at_least * 199 / reps) / 200
    assert hot.score > 1.96 and abs(hot.p_value - expected) < 0.03
    again = {(r.x, r.y, r.z): r.p_value for r in permutation_pvalues(_counts(spark, cells), SMALL, replicates=199).collect()}
    assert again == {k: r.p_value for k, r in got.items()}
    for r in got.values():
        assert 1 / 200 <= r.p_high <= 1 and 1 / 200 <= r.p_low <= 1
