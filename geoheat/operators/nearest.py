"""Nearest rectangle for every point, without comparing every point with every rectangle.

Points are first taken together by small cells. Around each cell, rings of growing
radius are searched for rectangles with the tiled range join. The farthest that any
point of the cell can be from the best rectangle found bounds the search: once a
ring reaches that far, only rectangles that come closer than the bound to the cell
can be nearest to one of its points. The exact distances are then taken between
points and the few rectangles kept for their cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.operators.cells import cell_index
from geoheat.operators.rangejoin import BOX, points_in_zones
from geoheat.sources.store import stage

#: Factor by which a ring grows when it did not reach far enough.
_GROWTH = 4.0
_LARGEST = 1.7976931348623157e308


def _distance(low: tuple[Column, Column], high: tuple[Column, Column]) -> Column:
    """Length of the gaps between ``low``/``high`` corners (lon, lat) and the rectangle of a row; 0 where they overlap."""
    lon = F.greatest(F.col("min_lon") - high[0], low[0] - F.col("max_lon"), F.lit(0.0))
    lat = F.greatest(F.col("min_lat") - high[1], low[1] - F.col("max_lat"), F.lit(0.0))
    return F.hypot(lon, lat)


def _grown(rectangles: DataFrame, reach: float) -> DataFrame:
    """Rectangles grown by ``reach`` on each side, their own corners kept in ``own``."""
    sides = {"min_lon": -reach, "min_lat": -reach, "max_lon": reach, "max_lat": reach}
    moved = {c: F.greatest(F.least(F.col(c) + by, F.lit(_LARGEST)), F.lit(-_LARGEST)) for c, by in sides.items()}
    return rectangles.withColumn("own", F.struct(*BOX)).withColumns(moved)


def nearest_by_cell(cells: DataFrame, rectangles: DataFrame, reach: float) -> DataFrame:
    """The rectangles that can be nearest to a point of each cell.

    ``cells`` holds ``x, y`` and the corners ``west, south, east, north`` of the points
    in it, ``rectangles`` a text and its corners. Returns ``x, y`` and the columns of
    ``rectangles``.
    """
    label = [c for c in rectangles.columns if c not in BOX]
    west, south, east, north = (F.col(c) for c in ("west", "south", "east", "north"))
    kept = []
    while True:
        area = cells.agg(F.min("west"), F.min("south"), F.max("east"), F.max("north")).first()
        if area[0] is None:
            break
        corners = [F.lit(v) for v in area]
        # Rings smaller than the way to the nearest rectangle of all would find nothing.
        gap = rectangles.agg(F.min(_distance(tuple(corners[:2]), tuple(corners[2:])))).first()[0]
        if gap is None:
            break
        reach = min(max(reach, gap), _LARGEST)
        centres = cells.withColumns({"lon": west / 2 + east / 2, "lat": south / 2 + north / 2})
        met = points_in_zones(centres, _grown(rectangles, reach)).drop(*BOX).select("*", "own.*")
        met = met.withColumns({"least": _distance((west, south), (east, north)), "most": _distance((east, north), (west, south))})
        met = stage(met.select("x", "y", *label, *BOX, "least", "most"), "rectangles-near-cells")
        # A cell is settled if its ring took in all that lies within its bound.
        half = F.greatest(east - west, north - south) / 2
        bounds = met.groupBy("x", "y").agg((F.min("most") * (1 + 1e-9)).alias("bound"))
        settled = stage(cells.join(bounds, ["x", "y"]).where((F.col("bound") + half <= reach) | F.lit(reach >= _LARGEST)).select("x", "y", "bound"), "settled-cells")
        kept.append(met.join(settled, ["x", "y"]).where("least <= bound").select("x", "y", *label, *BOX))
        cells = stage(cells.join(settled, ["x", "y"], "left_anti"), "open-cells")
        reach *= _GROWTH
    if not kept:
        return cells.select("x", "y").limit(0).join(rectangles, F.lit(True))
    return reduce(DataFrame.unionByName, kept)


def nearest_rectangles(points: DataFrame, rectangles: DataFrame, key: str = "trip_id", label: str = "rectangle", cell: float = 0.01) -> DataFrame:
    """``key, label, distance``: the nearest rectangle of every point, ties to the smallest text.

    ``points`` needs ``lon, lat`` and a key, ``rectangles`` a text and its corners.
    The distance runs to the closest point of a rectangle and is 0 inside it. Of
    several points with one key the closest counts; repeated rectangles change
    nothing, and without rectangles there are no rows.
    """
    rectangles = stage(rectangles.select(label, *BOX).distinct(), "rectangles")
    points = stage(points.select(key, "lon", "lat", cell_index(F.col("lon"), cell).alias("x"), cell_index(F.col("lat"), cell).alias("y")), "points")
    cells = points.groupBy("x", "y").agg(F.min("lon").alias("west"), F.min("lat").alias("south"), F.max("lon").alias("east"), F.max("lat").alias("north"))
    near = nearest_by_cell(stage(cells, "point-cells"), rectangles, cell)
    place = F.col("lon"), F.col("lat")
    # Best candidate first per task: one row per point is shuffled, however many rectangles its cell kept.
    best = points.join(near, ["x", "y"]).groupBy(key).agg(F.min(F.struct(_distance(place, place).alias("distance"), F.col(label))).alias("best"))
    return best.select(key, F.col(f"best.{label}").alias(label), "best.distance")
