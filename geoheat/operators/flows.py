"""Trips between map cells: how many run from each cell to each other one, and how long they take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID, Grid
from geoheat.operators.cells import cell_index, clip_cells
from geoheat.operators.prepare import staged_parse, valid_points


def add_map_cell(trips: DataFrame, point_col: str, prefix: str, grid: Grid) -> DataFrame:
    """Trips whose point lies on the grid's map area, with the cell as ``<prefix>_x, <prefix>_y``."""
    points = valid_points(trips, point_col).withColumns({a: cell_index(F.col(c), grid.cell_deg) for a, c in (("x", "lon"), ("y", "lat"))})
    return clip_cells(points, grid, with_z=False).withColumnsRenamed({"x": f"{prefix}_x", "y": f"{prefix}_y"}).drop("lon", "lat", point_col)


def trip_flows(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """One row per pickup cell and drop-off cell: ``trip_count`` and ``median_seconds``.

    Every trip row with both points on the map area counts. The median is exact
    and covers the trips with both times valid that do not end before they
    start; it is NULL when there are none. Its aggregate keeps one entry per
    distinct duration, so a busy pair of cells stays small.
    """
    trips = trips.select("pickup_point", "dropoff_point", "pickup_time", "dropoff_time")
    placed = add_map_cell(add_map_cell(trips, "pickup_point", "from", grid), "dropoff_point", "to", grid)
    started = staged_parse(placed, time_col="pickup_time").withColumnRenamed("pickup_ts", "started")
    timed = staged_parse(started, time_col="dropoff_time").withColumnRenamed("pickup_ts", "ended")
    # Wall-clock times: the difference knows no time zone.
    seconds = (F.col("ended") - F.col("started")).cast("interval second").cast("decimal(18,6)").cast("double")
    return timed.groupBy("from_x", "from_y", "to_x", "to_y").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.median(F.when(F.col("ended") >= F.col("started"), seconds)).alias("median_seconds"),
    )
