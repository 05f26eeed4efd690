"""How well sets of zones cover the pickups, and which few zones cover most."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators.rangejoin import BOX, TileSpec, points_in_zones
from geoheat.sources.store import stage

#: Side of the tiles, in degrees, in which zone plans are counted.
TILE = 0.005


def _positions(points: DataFrame) -> DataFrame:
    """Each position once with its number of points, so that a busy stand is joined once."""
    return points.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n"))


def _count_in_tile(key: tuple, positions: pa.Table, lines: pa.Table) -> pa.Table:
    """Covered points and matches of every plan among the positions of one tile."""
    plan = lines.column_names[-1]
    order = np.argsort(positions["lon"].to_numpy(), kind="stable")
    lon, lat, n = (positions[c].to_numpy()[order] for c in ("lon", "lat", "n"))
    lines = lines.sort_by(plan)
    plans, copies = lines[plan].to_pylist(), lines["copies"].to_pylist()
    west, south, east, north = (lines[f"zone_{c}"].to_numpy() for c in BOX)
    first, last = np.searchsorted(lon, west, "left"), np.searchsorted(lon, east, "right")
    found = []
    for same, rows in groupby(range(len(plans)), plans.__getitem__):
        held, matches = np.zeros(len(n), bool), 0
        for i in rows:
            span = slice(first[i], last[i])
            inside = (lat[span] >= south[i]) & (lat[span] <= north[i])
            held[span] |= inside
            matches += copies[i] * int(n[span][inside].sum())
        if matches:
            found.append((same, int(n[held].sum()), matches))
    columns = zip(*found) if found else ((), (), ())
    return pa.table({c: pa.array(v, pa.int64()) for c, v in zip((plan, "covered_points", "point_count"), columns)})


def plan_coverage(points: DataFrame, zones: DataFrame, plan: str = "plan_id") -> DataFrame:
    """Distinct zones, covered points and (zone line, point) matches of every plan.

    ``zones`` holds the valid zone lines of all plans, ``plan`` a whole number. A plan
    without matches has zeros. Zone lines meet the positions tile by tile, and each tile
    gives two sums per plan: no (plan, position) pair is ever stored or shuffled.
    """
    lines = zones.groupBy(plan, "rectangle", *BOX).agg(F.count(F.lit(1)).alias("copies"))
    positions = _positions(points).withColumns({"tile_x": F.floor(F.col("lon") / TILE), "tile_y": F.floor(F.col("lat") / TILE)})
    # In tile numbers, an occupied tile is a point and a zone line the box of its tiles.
    occupied = positions.select(F.col("tile_x").cast("double").alias("lon"), F.col("tile_y").cast("double").alias("lat"), F.col("tile_x").alias("met_x"), F.col("tile_y").alias("met_y")).distinct()
    spans = lines.select("copies", *[F.col(c).alias(f"zone_{c}") for c in BOX], *[F.floor(F.col(c) / TILE).cast("double").alias(c) for c in BOX], plan)
    met = points_in_zones(occupied, spans, TileSpec(base=4.0)).select("met_x", "met_y", "copies", *[f"zone_{c}" for c in BOX], plan)
    tiles = positions.groupBy("tile_x", "tile_y").cogroup(met.groupBy("met_x", "met_y"))
    sums = tiles.applyInArrow(_count_in_tile, f"{plan} bigint, covered_points bigint, point_count bigint")
    covered = sums.groupBy(plan).agg(*[F.sum(c).alias(c) for c in ("covered_points", "point_count")])
    sizes = lines.groupBy(plan).agg(F.count(F.lit(1)).alias("zone_count"))
    return sizes.join(covered, plan, "left").na.fill(0, ["covered_points", "point_count"]).select(plan, "zone_count", "covered_points", "point_count")


def zone_shortlist(points: DataFrame, zones: DataFrame, most: int = 20) -> DataFrame:
    """Up to ``most`` zones, each adding the most points that the earlier ones don't hold.

    Points inside the same set of zones are alike to every choice, so they are
    counted once per set. The choices then work on those sets, whose number depends
    on how the zones overlap and not on the points. Ties go to the smaller text.
    """
    texts = zones.groupBy("rectangle", *BOX).agg(F.min("line_no").alias("zone"))
    matches = points_in_zones(_positions(points), texts.drop("rectangle"))
    held = matches.groupBy("lon", "lat").agg(F.first("n").alias("n"), F.array_sort(F.collect_set("zone")).alias("zones"))
    left = stage(held.groupBy("zones").agg(F.sum("n").alias("n")), "zone-sets")
    names = texts.select("zone", "rectangle")
    chosen, covered = [], 0
    for rank in range(1, most + 1):
        gains = left.select(F.explode("zones").alias("zone"), "n").groupBy("zone").agg(F.sum("n").alias("n"))
        best = gains.join(names, "zone").orderBy(F.desc("n"), "rectangle").first()
        if best is None:
            break
        covered += best.n
        chosen.append((rank, best.rectangle, best.n, covered))
        left = left.where(~F.array_contains("zones", best.zone))
    return points.sparkSession.createDataFrame(chosen, "rank int, rectangle string, new_points bigint, covered_points bigint")
