"""Moran's I of cell counts: how strongly counts cluster over the whole grid.

With ``d = c − mean`` the index is ``(n / A) · Σ d·d' / Σ d²``, the first sum
running over the ``A`` ordered pairs of neighbouring cells. Written out in
counts, empty cells drop out of every sum, so only occupied cells are read::

    Σ d·d' = Σ c·c' − 2 · mean · Σ c·neighbours + mean² · A
    Σ d²   = Σ c² − (Σ c)² / n
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID, Grid
from geoheat.operators.gistar import neighbourhood_sums, weight_column


def neighbour_pair_count(grid: Grid) -> int:
    """Ordered pairs of different grid cells at most one step apart on every axis."""
    sides = (grid.max_x - grid.min_x + 1, grid.max_y - grid.min_y + 1, grid.max_z - grid.min_z + 1)
    return (3 * sides[0] - 2) * (3 * sides[1] - 2) * (3 * sides[2] - 2) - grid.n


def morans_i(counts: DataFrame, grid: Grid = CITY_GRID, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., point_count, morans_i``, one row per key group of ``counts`` (clipped to the grid).

    The index is NULL when all cells of the grid hold the same count.
    """
    c = F.col("point_count").cast("double")
    sums = neighbourhood_sums(counts, keys).groupBy(*keys).agg(
        F.sum("point_count").alias("point_count"),
        F.sum(c * c).alias("squares"),
        F.sum(c * (F.col("block_sum") - c)).alias("products"),
        F.sum(c * (weight_column(grid) - 1)).alias("neighbours"),
    )
    pairs = neighbour_pair_count(grid)
    mean = F.col("point_count") / grid.n
    together = F.col("products") - 2 * mean * F.col("neighbours") + mean * mean * pairs
    alone = F.col("squares") - c * c / grid.n
    return sums.select(*keys, "point_count", F.when(alone != 0, grid.n / pairs * together / alone).alias("morans_i"))
