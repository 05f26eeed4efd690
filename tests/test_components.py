"""Connected components and the jobs built on them, on graphs with long detours."""

from __future__ import annotations

import random

from geoheat.operators.clusters import connected_cells
from geoheat.operators.components import connected_components


def _plain(edges):
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in parent}


def test_components_match_a_plain_union_find(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(120), draw.randrange(120)) for _ in range(70)]
    edges += [(n, n + 1) for n in range(1000, 1200)] + [(2000, n) for n in range(2001, 2050)] + [(5000, 5000)]
    df = spark.createDataFrame([*edges, edges[0], (None, 4)], "a bigint, b bigint")
    got = [tuple(r) for r in connected_components(df).collect()]
    assert len(got) == len(dict(got)) and dict(got) == _plain(edges)


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_winding_cluster_is_one_cluster(spark):
    cells = [(x, y, 1) for x in range(80) for y in (0, 4)] + [(79, y, 1) for y in (1, 2, 3)] + [(200, 200, 1)]
    got = connected_cells(spark.createDataFrame(cells, "x bigint, y bigint, z bigint")).collect()
    assert {(r.cluster_x, r.cluster_y, r.cluster_size) for r in got} == {(0, 0, 163), (200, 200, 1)}
    assert len(got) == len(cells)
