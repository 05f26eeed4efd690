"""The analysis grid: cell size and inclusive integer bounds of the cell indices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A longitude × latitude × time grid of cells.

    A point at (lon, lat) lies in cell ``x = floor(lon / cell_deg)``,
    ``y = floor(lat / cell_deg)``, computed in binary doubles; ``z`` is a time
    index (by default the day of the month). Bounds are inclusive.
    """

    cell_deg: float = 0.01
    min_x: int = -7450
    max_x: int = -7370
    min_y: int = 4050
    max_y: int = 4090
    min_z: int = 1
    max_z: int = 31

    @property
    def n(self) -> int:
        """Number of cells, empty ones included."""
        return (
            (self.max_x - self.min_x + 1)
            * (self.max_y - self.min_y + 1)
            * (self.max_z - self.min_z + 1)
        )

    def with_z(self, min_z: int, max_z: int) -> "Grid":
        return Grid(self.cell_deg, self.min_x, self.max_x, self.min_y, self.max_y, min_z, max_z)

    def bounds(self) -> "GridBounds":
        return GridBounds(
            *(F.lit(v) for v in (self.min_x, self.max_x, self.min_y, self.max_y, self.min_z, self.max_z)),
            cell_deg=F.lit(self.cell_deg),
            n=F.lit(self.n),
        )


# The standard city grid: 0.01° cells, x -7450..-7370 (longitude -74.50..-73.70),
# y 4050..4090 (latitude 40.50..40.90), z = day of month 1..31; 102,951 cells.
CITY_GRID = Grid()

# The same area with the day of the year (1..366) as the time axis.
DAY_OF_YEAR_GRID = CITY_GRID.with_z(1, 366)

# The same area with the week of the year (1..53, counted from 1 January) as the time axis.
WEEK_GRID = CITY_GRID.with_z(1, 53)


@dataclass(frozen=True)
class GridBounds:
    """Grid bounds as Column expressions.

    For a single grid these are literals; when several grids are analysed in one
    plan they are looked up per row from the row's grid key.
    """

    min_x: Column
    max_x: Column
    min_y: Column
    max_y: Column
    min_z: Column
    max_z: Column
    cell_deg: Column
    n: Column


def grids_lookup(grids: list[dict], key: Column) -> GridBounds:
    """Per-row bounds for several grids, looked up by grid name from a literal map.

    ``grids`` holds grid definitions (name, cell_deg and the six bounds); it is a
    handful of configuration rows, never data.
    """
    entries = []
    for g in grids:
        n = (g["max_x"] - g["min_x"] + 1) * (g["max_y"] - g["min_y"] + 1) * (g["max_z"] - g["min_z"] + 1)
        entries += [
            F.lit(g["grid_name"]),
            F.struct(
                F.lit(float(g["cell_deg"])).alias("cell_deg"),
                *(F.lit(int(g[k])).cast("bigint").alias(k) for k in ("min_x", "max_x", "min_y", "max_y", "min_z", "max_z")),
                F.lit(int(n)).cast("bigint").alias("n"),
            ),
        ]
    spec = F.create_map(*entries)[key]
    return GridBounds(
        spec["min_x"], spec["max_x"], spec["min_y"], spec["max_y"],
        spec["min_z"], spec["max_z"], spec["cell_deg"], spec["n"],
    )
