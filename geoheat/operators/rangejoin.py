"""Point-in-rectangle and rectangle-overlap joins as equi-joins on tiles.

Spark plans a join whose only condition is a range test as a nested loop, which
compares every point with every zone. Here both sides are mapped onto a
multi-level tile index and joined on the tile key; the exact inclusive test
then runs only on candidates that share a tile (partition-based spatial join,
Patel and DeWitt, SIGMOD 1996, with levels as in a quadtree).

* A zone gets the coarsest-needed *level* ``L`` at which it spans at most
  ``max_span`` tiles per axis, tile side ``base · 2^L``, and is expanded to those
  tiles only. No zone, however large, expands to more than about
  ``max_span²`` rows, and no zone is ever dropped or capped.
* A point gets exactly one tile per level in use, ``floor(coord / side)``. The
  same expression on both sides keeps every match (``floor`` is monotonic), and
  because the point has one tile per level and the zone one level, each
  (point, zone) match appears once, with no de-duplication step.

The tile table is small (bounded by ``max_span² ×`` the zone count); its exact
row count is checked with one job over the zones, and it is broadcast only
under ``broadcast_max_rows``. Beyond that the join is a shuffle join on the tile
key, where adaptive execution splits skewed tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.operators.prepare import valid_zones

BOX = ("min_lon", "min_lat", "max_lon", "max_lat")


@dataclass(frozen=True)
class TileSpec:
    """Tile index parameters.

    ``base`` is the finest tile side in degrees; ``max_span`` bounds the tiles a
    zone covers per axis; ``broadcast_max_rows`` bounds the tile table that is
    shipped to every task.
    """

    base: float = 0.01
    max_span: int = 4
    broadcast_max_rows: int = 2_000_000


def zone_boxes(zone_lines: DataFrame, rect_col: str = "rectangle", strict: bool = False) -> DataFrame:
    """Valid zone lines with their normalised box; invalid lines drop (or fail when strict)."""
    return valid_zones(zone_lines, rect_col, strict=strict)


def _level(spec: TileSpec) -> Column:
    # Corners are halved first: the extent of a box between opposite ends of the number range is no double.
    half = F.greatest(F.col("max_lon") / 2 - F.col("min_lon") / 2, F.col("max_lat") / 2 - F.col("min_lat") / 2)
    raw = F.ceil(F.log2(half) + 1 - F.log2(F.lit(spec.base * (spec.max_span - 1))))
    return F.greatest(F.coalesce(raw, F.lit(0)), F.lit(0)).cast("int")


def _side(level: Column, spec: TileSpec) -> Column:
    return F.lit(spec.base) * F.pow(F.lit(2.0), level)


def _tile(coord: Column, side: Column) -> Column:
    return F.floor(coord / side)


def _zone_tiles(zones: DataFrame, spec: TileSpec, level_col: str = "level") -> DataFrame:
    side = _side(F.col(level_col), spec)
    return zones.withColumn(
        "tx", F.explode(F.sequence(_tile(F.col("min_lon"), side), _tile(F.col("max_lon"), side)))
    ).withColumn("ty", F.explode(F.sequence(_tile(F.col("min_lat"), side), _tile(F.col("max_lat"), side))))


def _tile_count(zones: DataFrame, spec: TileSpec, level_col: str = "level") -> Column:
    side = _side(F.col(level_col), spec)

    def span(lo: str, hi: str) -> Column:
        return _tile(F.col(hi), side) - _tile(F.col(lo), side) + 1

    return span("min_lon", "max_lon") * span("min_lat", "max_lat")


def _plan_tiles(zones: DataFrame, spec: TileSpec) -> tuple[DataFrame, list[int], bool]:
    """Tile table, levels in use, and whether the tile table may be broadcast.

    Runs one small job over the zones to learn the levels and the exact tile
    count.
    """
    z = zones.withColumn("level", _level(spec))
    stats = z.groupBy("level").agg(F.sum(_tile_count(z, spec)).alias("tiles")).collect()
    levels = sorted(int(r["level"]) for r in stats)
    total = sum(int(r["tiles"]) for r in stats)
    return _zone_tiles(z, spec), levels, total <= spec.broadcast_max_rows


def _inside(p: str, z: str) -> Column:
    lon, lat = F.col(f"{p}.lon"), F.col(f"{p}.lat")
    return lon.between(F.col(f"{z}.min_lon"), F.col(f"{z}.max_lon")) & lat.between(
        F.col(f"{z}.min_lat"), F.col(f"{z}.max_lat")
    )


def points_in_zones(
    points: DataFrame, zones: DataFrame, spec: TileSpec = TileSpec(), keys: tuple[str, ...] = ()
) -> DataFrame:
    """Inner range join: one row per (point row, zone row) with the point in the box.

    ``points`` needs non-NULL ``lon, lat``; ``zones`` needs the four box columns.
    Edges and corners count as inside. Every other column of both sides is kept
    (names must not clash). A point in several zones gives several rows;
    repeated zone rows and repeated point rows each give rows. With ``keys``,
    a point only meets zones with equal key columns (kept once, from the point).
    """
    tiles, levels, small = _plan_tiles(zones, spec)
    if not levels:
        return _empty_join(points, zones.drop(*keys))
    pcols, zcols = points.columns, zones.columns
    pt = points.withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels])))
    side = _side(F.col("level"), spec)
    pt = pt.withColumns({"tx": _tile(F.col("lon"), side), "ty": _tile(F.col("lat"), side)})
    zt = F.broadcast(tiles) if small else tiles
    cond = (
        (F.col("p.level") == F.col("z.level"))
        & (F.col("p.tx") == F.col("z.tx"))
        & (F.col("p.ty") == F.col("z.ty"))
        & _inside("p", "z")
    )
    for k in keys:
        cond = cond & (F.col(f"p.{k}") == F.col(f"z.{k}"))
    return pt.alias("p").join(zt.alias("z"), cond).select(
        *[F.col(f"p.{c}") for c in pcols], *[F.col(f"z.{c}") for c in zcols if c not in keys]
    )


def _empty_join(points: DataFrame, zones: DataFrame) -> DataFrame:
    """No valid zone: an empty result with the joined schema, without running a join."""
    spark = points.sparkSession
    schema = points.schema
    for f in zones.schema.fields:
        schema = schema.add(f)
    return spark.createDataFrame([], schema)


def points_outside_zones(points: DataFrame, zones: DataFrame, spec: TileSpec = TileSpec()) -> DataFrame:
    """Point rows that lie in no zone: one anti-join per tile level in use."""
    tiles, levels, small = _plan_tiles(zones, spec)
    out = points
    for level in levels:
        side = _side(F.lit(level), spec)
        pt = out.withColumns({"__tx": _tile(F.col("lon"), side), "__ty": _tile(F.col("lat"), side)})
        zl = tiles.where(F.col("level") == level).select("tx", "ty", *BOX)
        zl = F.broadcast(zl) if small else zl
        cond = (F.col("p.__tx") == F.col("z.tx")) & (F.col("p.__ty") == F.col("z.ty")) & _inside("p", "z")
        out = pt.alias("p").join(zl.alias("z"), cond, "left_anti").drop("__tx", "__ty")
    return out


def zone_overlaps(zones: DataFrame, spec: TileSpec = TileSpec(), key: str = "rectangle", within: str | None = None) -> DataFrame:
    """Pairs of distinct zones (``key_a < key_b``) whose closed boxes intersect.

    With ``within``, only zones that agree in that column are paired.

    Each zone is expanded at its own level and, for the join, at every coarser
    level in use. A pair is looked for only at the coarser of its two levels,
    between the zone *native* there and a zone of that level or finer, so
    candidates are zones that actually share a tile with a zone of at least
    their size. A pair sharing several tiles is kept only in the tile holding
    the lower-left corner of the intersection (the reference-point rule), so
    it appears once.
    """
    z = zones.select(key, *BOX, *([within] if within else [])).withColumn("level", _level(spec))
    levels = sorted(int(r[0]) for r in z.select("level").distinct().collect())
    if not levels:
        return zones.select(F.col(key).alias(f"{key}_a"), F.col(key).alias(f"{key}_b")).limit(0)
    native = _zone_tiles(z.withColumn("at", F.col("level")), spec, "at")
    lv = F.array(*[F.lit(v) for v in levels])
    expanded = _zone_tiles(
        z.withColumn("at", F.explode(F.filter(lv, lambda v: v >= F.col("level")))), spec, "at"
    )
    n_tiles = native.count() + expanded.count()
    if n_tiles <= spec.broadcast_max_rows:
        native = F.broadcast(native)
    a, b = expanded.alias("a"), native.alias("b")
    side = _side(F.col("b.at"), spec)
    ref_x = _tile(F.greatest(F.col("a.min_lon"), F.col("b.min_lon")), side)
    ref_y = _tile(F.greatest(F.col("a.min_lat"), F.col("b.min_lat")), side)
    cond = (
        (F.col("a.at") == F.col("b.at"))
        & (F.col("a.tx") == F.col("b.tx"))
        & (F.col("a.ty") == F.col("b.ty"))
        & (F.col(f"a.{key}") != F.col(f"b.{key}"))
        & ((F.col("a.level") < F.col("b.level")) | (F.col(f"a.{key}") < F.col(f"b.{key}")))
        & (F.col("a.min_lon") <= F.col("b.max_lon"))
        & (F.col("b.min_lon") <= F.col("a.max_lon"))
        & (F.col("a.min_lat") <= F.col("b.max_lat"))
        & (F.col("b.min_lat") <= F.col("a.max_lat"))
        & (ref_x == F.col("b.tx"))
        & (ref_y == F.col("b.ty"))
    )
    if within:
        cond = cond & (F.col(f"a.{within}") == F.col(f"b.{within}"))
    ka, kb = F.col(f"a.{key}"), F.col(f"b.{key}")
    return a.join(b, cond).select(F.least(ka, kb).alias(f"{key}_a"), F.greatest(ka, kb).alias(f"{key}_b"))
