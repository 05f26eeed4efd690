"""Bin points into grid cells and count them.

Cell counts are the hand-off point of the hot-cell analysis: however large the
trip input, the counts table has at most one row per grid cell, and the
``groupBy`` that builds it combines map-side, so a hot position (a taxi stand
holding a large share of all rows) costs one partial-aggregate entry per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID, Grid, GridBounds

TIME_AXES = {
    "day_of_month": lambda ts: F.dayofmonth(ts),
    "day_of_year": lambda ts: F.dayofyear(ts),
}


def cell_index(coord: Column, cell_deg: Column | float) -> Column:
    """``floor(coord / cell_deg)`` in binary doubles (latitude 40.76 → 4075)."""
    step = cell_deg if isinstance(cell_deg, Column) else F.lit(float(cell_deg))
    return F.floor(coord / step)


def assign_cells(
    points: DataFrame,
    grid: Grid = CITY_GRID,
    time_axis: str | Column = "day_of_month",
    ts_col: str = "pickup_ts",
    cell_deg: Column | None = None,
) -> DataFrame:
    """Add cell indices ``x, y, z`` to points with ``lon, lat`` and a timestamp.

    ``time_axis`` picks z: the day of month (default), the day of year, or any
    Column expression. No clipping is done here.
    """
    step = cell_deg if cell_deg is not None else F.lit(float(grid.cell_deg))
    z = time_axis if isinstance(time_axis, Column) else TIME_AXES[time_axis](F.col(ts_col))
    return points.withColumns(
        {
            "x": cell_index(F.col("lon"), step),
            "y": cell_index(F.col("lat"), step),
            "z": z.cast("bigint"),
        }
    )


def in_bounds(b: GridBounds, with_z: bool = True) -> Column:
    cond = F.col("x").between(b.min_x, b.max_x) & F.col("y").between(b.min_y, b.max_y)
    if with_z:
        cond = cond & F.col("z").between(b.min_z, b.max_z)
    return cond


def clip_cells(df: DataFrame, grid: Grid | GridBounds = CITY_GRID, with_z: bool = True) -> DataFrame:
    """Keep rows whose cell lies inside the grid, bounds inclusive."""
    b = grid.bounds() if isinstance(grid, Grid) else grid
    return df.where(in_bounds(b, with_z))


def envelope_filter(grid: Grid) -> Column:
    """A coordinate pre-filter implied by the grid bounds, padded by one cell.

    It is a plain comparison on ``lon``/``lat``, so it can run before the cell
    expressions and keeps off-grid rows out of every later stage; the exact
    test on cell indices still follows it.
    """
    d = grid.cell_deg
    return F.col("lon").between((grid.min_x - 1) * d, (grid.max_x + 2) * d) & F.col("lat").between(
        (grid.min_y - 1) * d, (grid.max_y + 2) * d
    )


def cell_counts(cells: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per occupied cell (per key group) with ``point_count``."""
    return cells.groupBy(*keys, "x", "y", "z").agg(F.count(F.lit(1)).alias("point_count"))


def sort_cells(counts: DataFrame) -> DataFrame:
    """Counts in grid order: by ``z``, then ``y``, then ``x``."""
    return counts.orderBy("z", "y", "x")


def daily_cell_counts(points: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Pickups per (calendar date, x, y) on the grid's map area, months not folded."""
    cells = assign_cells(points, grid).withColumn("pickup_date", F.to_date("pickup_ts"))
    return (
        clip_cells(cells, grid, with_z=False)
        .groupBy("pickup_date", "x", "y")
        .agg(F.count(F.lit(1)).alias("point_count"))
    )
