"""Zone hotness: counts of pickups per zone rectangle, and audits of the zone file.

A zone's identity is its rectangle text, verbatim: a text listed on k lines
counts every matching point k times, and equal geometry written differently
stays separate. Matches are first counted per zone *line* (a long key, combined
map-side), and only the small per-line result is joined back to the text and
summed per text, so the large aggregation never hashes strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoheat.operators.rangejoin import BOX, TileSpec, points_in_zones


def zone_line_counts(
    points: DataFrame,
    zones: DataFrame,
    spec: TileSpec = TileSpec(),
    keys: tuple[Column, ...] = (),
) -> DataFrame:
    """Matches per zone line (and per extra key expressions of the point)."""
    p = points.select("lon", "lat", *keys)
    pairs = points_in_zones(p, zones.select("line_no", *BOX), spec)
    key_names = [k for k in p.columns if k not in ("lon", "lat")]
    return pairs.groupBy("line_no", *key_names).agg(F.count(F.lit(1)).alias("point_count"))


def zone_counts(
    points: DataFrame,
    zones: DataFrame,
    spec: TileSpec = TileSpec(),
    keys: tuple[Column, ...] = (),
) -> DataFrame:
    """Matches per distinct rectangle text (and key), unordered, matched zones only.

    Zones without a ``line_no`` (read from a text file) are counted by their
    text directly.
    """
    if "line_no" not in zones.columns:
        p = points.select("lon", "lat", *keys)
        key_names = [k for k in p.columns if k not in ("lon", "lat")]
        pairs = points_in_zones(p, zones.select("rectangle", *BOX), spec)
        return pairs.groupBy("rectangle", *key_names).agg(F.count(F.lit(1)).alias("point_count"))
    per_line = zone_line_counts(points, zones, spec, keys)
    key_names = [c for c in per_line.columns if c not in ("line_no", "point_count")]
    return (
        per_line.join(zones.select("line_no", "rectangle"), "line_no")
        .groupBy("rectangle", *key_names)
        .agg(F.sum("point_count").cast("bigint").alias("point_count"))
    )


def sort_zones(df: DataFrame, tie: str | None = None) -> DataFrame:
    """Order by rectangle text in code-point order (``-73.9`` before ``-74.1``)."""
    return df.orderBy("rectangle", *([tie] if tie else []))


def hot_zones(
    points: DataFrame,
    zones: DataFrame,
    include_empty: bool = False,
    spec: TileSpec = TileSpec(),
) -> DataFrame:
    """Point count per rectangle text, ordered by the text.

    Zones without a match are left out, unless ``include_empty`` is set, which
    lists every valid rectangle text with 0 when nothing matches.
    """
    counts = zone_counts(points, zones, spec)
    if include_empty:
        texts = zones.select("rectangle").distinct()
        counts = texts.join(counts, "rectangle", "left").select(
            "rectangle", F.coalesce("point_count", F.lit(0)).cast("bigint").alias("point_count")
        )
    return sort_zones(counts)


def top_zones(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest rectangles, ranked; ties by rectangle text."""
    order = [F.col("point_count").desc(), F.col("rectangle").asc()]
    return (
        counts.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        .select("rank", "rectangle", "point_count")
    )


def zone_density(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per square degree for matched zones with positive area."""
    area = (F.col("max_lon") - F.col("min_lon")) * (F.col("max_lat") - F.col("min_lat"))
    boxes = zones.select("rectangle", area.alias("area")).dropDuplicates(["rectangle"])
    return (
        counts.join(boxes, "rectangle")
        .where(F.col("area") > 0)
        .select("rectangle", "point_count", "area", (F.col("point_count") / F.col("area")).alias("density"))
    )


def duplicate_zones(zone_lines: DataFrame) -> DataFrame:
    """Rectangle texts on two or more lines: how many lines, and the first."""
    return (
        zone_lines.where(F.col("rectangle").isNotNull())
        .groupBy("rectangle")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line"))
        .where(F.col("lines") >= 2)
    )


def distinct_zone_texts(zones: DataFrame) -> DataFrame:
    """One box per distinct valid rectangle text (equal text means equal box)."""
    return zones.groupBy("rectangle").agg(*[F.first(c).alias(c) for c in BOX])
