"""The two end-to-end analyses, from delimited trip and zone files to CSV results.

* :func:`hot_zone_analysis` counts the pickups inside every zone rectangle and
  lists the zones by rectangle text.
* :func:`hot_cell_analysis` ranks the cells of the longitude × latitude × day
  grid by their Getis-Ord Gi* score and keeps the top 50.

Each returns its result as a lazy DataFrame and, given an output path, writes
it there as headerless CSV. With ``strict=True`` an invalid point, time or
rectangle fails the job instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoheat.grid import CITY_GRID, Grid
from geoheat.operators import cells as C
from geoheat.operators import gistar as G
from geoheat.operators import zones as Z
from geoheat.operators.prepare import valid_pickups, valid_points
from geoheat.operators.rangejoin import TileSpec, zone_boxes
from geoheat.sources.text import scan_trips, scan_zones, write_result


def hot_zones_from_text(
    spark: SparkSession,
    points_path: str,
    zones_path: str,
    include_empty: bool = False,
    strict: bool = False,
    spec: TileSpec = TileSpec(),
) -> DataFrame:
    """``rectangle, point_count`` ordered by rectangle text, from text inputs."""
    points = valid_points(scan_trips(spark, points_path), strict=strict).select("lon", "lat")
    zones = zone_boxes(scan_zones(spark, zones_path), strict=strict)
    return Z.hot_zones(points, zones, include_empty=include_empty, spec=spec)


def hot_zone_analysis(
    spark: SparkSession,
    points_path: str,
    zones_path: str,
    output_path: str | None = None,
    include_empty: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Zone hotness: pickups per zone rectangle, written as CSV when a path is given."""
    result = hot_zones_from_text(spark, points_path, zones_path, include_empty, strict)
    if output_path is not None:
        result = result.persist()  # a bounded list, computed once for the file and the caller
        write_result(result, output_path)
    return result


def hot_cells_from_text(
    spark: SparkSession,
    points_path: str,
    k: int | None = 50,
    variant: str = "standard",
    strict: bool = False,
    grid: Grid = CITY_GRID,
) -> DataFrame:
    """``x, y, z, score`` of the ``k`` top cells, best first, from trip text."""
    pts = valid_pickups(scan_trips(spark, points_path), strict=strict)
    counts = C.cell_counts(C.clip_cells(C.assign_cells(pts, grid), grid))
    scores = G.gi_star_scores(counts, grid, variant)
    return G.top_cells(scores, k, with_rank=False).select("x", "y", "z", "score")


def hot_cell_analysis(
    spark: SparkSession,
    points_path: str,
    output_path: str | None = None,
    with_score: bool = False,
    variant: str = "standard",
    strict: bool = False,
) -> DataFrame:
    """Hot cells: the 50 top cells by Gi*, written as CSV when a path is given."""
    result = hot_cells_from_text(spark, points_path, 50, variant, strict)
    if not with_score:
        result = result.select("x", "y", "z")
    if output_path is not None:
        result = result.persist()  # a bounded list, computed once for the file and the caller
        write_result(result, output_path)
    return result
