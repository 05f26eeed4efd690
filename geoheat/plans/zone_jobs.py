"""Zone jobs over the stored trip and zone tables.

Each job takes a SparkSession and the tables folder and returns a lazy
DataFrame. Each ``*_SQL`` constant states the same result in plain SQL (range
joins written as ``BETWEEN`` conditions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID
from geoheat.operators import cells as C
from geoheat.operators import zones as Z
from geoheat.operators.prepare import normalize_zones, valid_pickups
from geoheat.operators.prepare import valid_points as _valid_points
from geoheat.operators.rangejoin import TileSpec, points_in_zones, points_outside_zones, zone_boxes, zone_overlaps
from geoheat.plans import sql_rules as R
from geoheat.sources import tables


def valid_points(trips: DataFrame, *extra: str) -> DataFrame:
    """Trip rows with a valid pickup point, with ``lon, lat``."""
    return _valid_points(trips.select("pickup_point", *extra)).drop("pickup_point")


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_boxes(tables.zone_rects(spark, tables_dir))


def _points(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return valid_points(tables.trips(spark, tables_dir), *extra)


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Z.zone_counts(_points(spark, tables_dir), _zones(spark, tables_dir))


def points_in_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (zone line, trip row) pair with the pickup inside the zone."""
    pts = _points(spark, tables_dir, "trip_id")
    zones = _zones(spark, tables_dir).select("line_no", "rectangle", "min_lon", "min_lat", "max_lon", "max_lat")
    return points_in_zones(pts, zones).select("line_no", "rectangle", "trip_id", "lon", "lat")


POINTS_IN_ZONES_SQL = f"""
WITH {R.MATCHES.strip()}
SELECT line_no, rectangle, trip_id, lon, lat FROM matches"""


def zone_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per rectangle text, unordered."""
    return _counts(spark, tables_dir)


ZONE_COUNTS_SQL = f"""
WITH {R.MATCHES.strip()}
SELECT rectangle, count(*)::BIGINT AS point_count FROM matches GROUP BY rectangle"""


def hot_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per rectangle text, ordered by the text."""
    return Z.hot_zones(_points(spark, tables_dir), _zones(spark, tables_dir))


HOT_ZONES_SQL = ZONE_COUNTS_SQL + "\nORDER BY rectangle"


def hot_zones_with_empty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rectangle text with its match count, 0 when none, ordered by text."""
    return Z.hot_zones(_points(spark, tables_dir), _zones(spark, tables_dir), include_empty=True)


HOT_ZONES_WITH_EMPTY_SQL = f"""
WITH {R.MATCHES.strip()},
counted AS (SELECT rectangle, count(*)::BIGINT AS point_count FROM matches GROUP BY rectangle)
SELECT t.rectangle, coalesce(c.point_count, 0)::BIGINT AS point_count
FROM (SELECT DISTINCT rectangle FROM zones) t LEFT JOIN counted c USING (rectangle)
ORDER BY rectangle"""


def sort_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone lines ordered by rectangle text, then line number."""
    z = tables.zone_rects(spark, tables_dir).where(F.col("rectangle").isNotNull())
    return Z.sort_zones(z, tie="line_no").select("line_no", "rectangle")


SORT_ZONES_SQL = """
SELECT line_no, rectangle FROM zone_rects WHERE rectangle IS NOT NULL
ORDER BY rectangle COLLATE "binary", line_no"""


def normalize_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone line with its normalised box (NULL when invalid)."""
    z = normalize_zones(tables.zone_rects(spark, tables_dir))
    return z.select("line_no", "rectangle", "min_lon", "min_lat", "max_lon", "max_lat")


NORMALIZE_ZONES_SQL = f"""
WITH {R.ZONES.strip()}
SELECT r.line_no, r.rectangle, z.min_lon, z.min_lat, z.max_lon, z.max_lat
FROM zone_rects r LEFT JOIN zones z USING (line_no)"""


def top_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest rectangle texts."""
    return Z.top_zones(_counts(spark, tables_dir), 20).select(
        F.col("rank").cast("int"), "rectangle", "point_count"
    )


TOP_ZONES_SQL = f"""
WITH {R.MATCHES.strip()},
counted AS (SELECT rectangle, count(*)::BIGINT AS point_count FROM matches GROUP BY rectangle)
SELECT CAST(row_number() OVER (ORDER BY point_count DESC, rectangle) AS INTEGER) AS rank,
       rectangle, point_count
FROM counted ORDER BY point_count DESC, rectangle LIMIT 20"""


def zone_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per square degree of every matched zone with positive area."""
    zones = _zones(spark, tables_dir)
    return Z.zone_density(Z.zone_counts(_points(spark, tables_dir), zones), zones)


ZONE_DENSITY_SQL = f"""
WITH {R.MATCHES.strip()},
counted AS (SELECT rectangle, count(*)::BIGINT AS point_count FROM matches GROUP BY rectangle),
areas AS (SELECT DISTINCT rectangle, (max_lon - min_lon) * (max_lat - min_lat) AS area FROM zones)
SELECT rectangle, point_count, area, point_count / area AS density
FROM counted JOIN areas USING (rectangle) WHERE area > 0"""


def duplicate_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rectangle texts listed on more than one line."""
    return Z.duplicate_zones(tables.zone_rects(spark, tables_dir))


DUPLICATE_ZONES_SQL = """
SELECT rectangle, count(*)::BIGINT AS lines, min(line_no)::BIGINT AS first_line
FROM zone_rects WHERE rectangle IS NOT NULL GROUP BY rectangle HAVING count(*) >= 2"""


def zone_overlaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct rectangle texts whose closed boxes meet."""
    distinct = Z.distinct_zone_texts(_zones(spark, tables_dir))
    return zone_overlaps(distinct).select(F.col("rectangle_a").alias("rect_a"), F.col("rectangle_b").alias("rect_b"))


ZONE_OVERLAPS_SQL = f"""
WITH {R.ZONES.strip()},
d AS (SELECT DISTINCT rectangle, min_lon, min_lat, max_lon, max_lat FROM zones)
SELECT a.rectangle AS rect_a, b.rectangle AS rect_b
FROM d a JOIN d b ON a.rectangle < b.rectangle COLLATE "binary"
 AND a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon
 AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat"""


def uncovered_pickups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per map cell of the grid, the pickups that lie in no zone."""
    g = CITY_GRID
    pts = _points(spark, tables_dir).withColumns(
        {"x": C.cell_index(F.col("lon"), g.cell_deg), "y": C.cell_index(F.col("lat"), g.cell_deg)}
    )
    pts = C.clip_cells(pts, g, with_z=False)
    outside = points_outside_zones(pts, _zones(spark, tables_dir))
    return outside.groupBy("x", "y").agg(F.count(F.lit(1)).alias("uncovered_count"))


UNCOVERED_PICKUPS_SQL = f"""
WITH {R.PARSED_TRIPS.strip()},
{R.ZONES.strip()},
pts AS (
  SELECT lon, lat, CAST(floor(lon / 0.01::DOUBLE) AS BIGINT) AS x, CAST(floor(lat / 0.01::DOUBLE) AS BIGINT) AS y
  FROM parsed WHERE lon IS NOT NULL AND lat IS NOT NULL
)
SELECT x, y, count(*)::BIGINT AS uncovered_count FROM pts p
WHERE x BETWEEN {R.G.min_x} AND {R.G.max_x} AND y BETWEEN {R.G.min_y} AND {R.G.max_y}
  AND NOT EXISTS (SELECT 1 FROM zones z WHERE p.lon BETWEEN z.min_lon AND z.max_lon
                                         AND p.lat BETWEEN z.min_lat AND z.max_lat)
GROUP BY x, y"""


def _timed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables.trips(spark, tables_dir).select("pickup_point", "pickup_time")
    return valid_pickups(t).select("lon", "lat", "pickup_ts")


def hot_zones_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per (rectangle text, pickup month)."""
    pts = _timed_points(spark, tables_dir)
    period = F.date_format("pickup_ts", "yyyy-MM").alias("period")
    return Z.zone_counts(pts, _zones(spark, tables_dir), keys=(period,)).select("rectangle", "period", "point_count")


HOT_ZONES_BY_MONTH_SQL = f"""
WITH {R.MATCHES.strip()}
SELECT rectangle, strftime(pickup_ts, '%Y-%m') AS period, count(*)::BIGINT AS point_count
FROM matches WHERE pickup_ts IS NOT NULL GROUP BY ALL"""


def zone_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per (rectangle text, pickup date)."""
    pts = _timed_points(spark, tables_dir)
    day = F.to_date("pickup_ts").alias("pickup_date")
    return Z.zone_counts(pts, _zones(spark, tables_dir), keys=(day,)).select("rectangle", "pickup_date", "point_count")


def zone_counts_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per (rectangle text, hour of day), all dates together."""
    hour = F.hour("pickup_ts").alias("hour")
    counts = Z.zone_counts(_timed_points(spark, tables_dir), _zones(spark, tables_dir), keys=(hour,))
    return counts.select("rectangle", "hour", "point_count")


ZONE_COUNTS_BY_HOUR_SQL = f"""
WITH {R.MATCHES.strip()}
SELECT rectangle, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*)::BIGINT AS point_count
FROM matches WHERE pickup_ts IS NOT NULL GROUP BY ALL"""


ZONE_DAILY_COUNTS_SQL = f"""
WITH {R.MATCHES.strip()}
SELECT rectangle, CAST(pickup_ts AS DATE) AS pickup_date, count(*)::BIGINT AS point_count
FROM matches WHERE pickup_ts IS NOT NULL GROUP BY ALL"""


def approx_distinct_points_per_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pickup positions per matched rectangle text (HyperLogLog++)."""
    pts = _points(spark, tables_dir)
    zones = _zones(spark, tables_dir).select("line_no", "rectangle", "min_lon", "min_lat", "max_lon", "max_lat")
    pairs = points_in_zones(pts.select("lon", "lat"), zones)
    return pairs.groupBy("rectangle").agg(
        F.approx_count_distinct(F.struct("lon", "lat"), 0.01).cast("bigint").alias("distinct_points")
    )


APPROX_DISTINCT_POINTS_PER_ZONE_SQL = f"""
WITH {R.MATCHES.strip()}
SELECT rectangle, count(DISTINCT (lon, lat))::BIGINT AS distinct_points FROM matches GROUP BY rectangle"""


def sampled_hot_zones_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Zone counts estimated from a Bernoulli sample of trip rows.

    The sample is drawn before the range join, so the join does 1/fraction
    less work; every row is kept independently with probability ``fraction``.
    """
    sample = tables.trips(spark, tables_dir).select("pickup_point").sample(False, fraction, seed)
    counts = Z.zone_counts(valid_points(sample), _zones(spark, tables_dir))
    return counts.select("rectangle", (F.col("point_count") / F.lit(fraction)).alias("estimate"))
