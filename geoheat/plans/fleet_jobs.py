"""Jobs for planning a fleet: where taxis are free next, how many run at once, and where demand is not covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.functions.parsing import month_index, period_of
from geoheat.grid import CITY_GRID
from geoheat.operators import cells as C
from geoheat.operators import gistar as G
from geoheat.operators import timelines as T
from geoheat.operators.nearest import nearest_rectangles
from geoheat.operators.overlaps import overlap_groups
from geoheat.operators.rangejoin import points_outside_zones, zone_boxes
from geoheat.operators.sharing import placed_trips, sharing_partners
from geoheat.plans import sql_rules as R
from geoheat.plans.cell_jobs import pickup_cells
from geoheat.plans.zone_jobs import valid_points
from geoheat.sources import tables

_ON_MAP = f"x BETWEEN {R.G.min_x} AND {R.G.max_x} AND y BETWEEN {R.G.min_y} AND {R.G.max_y}"


def _placed(name: str, point: str, time: str) -> str:
    """A common table of the cell and time of one end of every trip."""
    return f"""
{name} AS (
  SELECT DISTINCT trip_id, CAST(floor({R.lon_of(point)} / 0.01::DOUBLE) AS BIGINT) AS x,
         CAST(floor({R.lat_of(point)} / 0.01::DOUBLE) AS BIGINT) AS y, {R.time_of(time)} AS at FROM trips
)"""


def nearest_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest zone of every pickup on the map that no zone covers."""
    points = valid_points(tables.trips(spark, tables_dir), "trip_id")
    cells = {a: C.cell_index(F.col(c), CITY_GRID.cell_deg) for a, c in (("x", "lon"), ("y", "lat"))}
    zones = zone_boxes(tables.zone_rects(spark, tables_dir))
    return nearest_rectangles(points_outside_zones(C.clip_cells(points.withColumns(cells), CITY_GRID, with_z=False), zones), zones)


NEAREST_ZONES_SQL = f"""
WITH {R.PARSED_TRIPS.strip()},
{R.ZONES.strip()},
points AS (
  SELECT DISTINCT trip_id, lon, lat, CAST(floor(lon / 0.01::DOUBLE) AS BIGINT) AS x, CAST(floor(lat / 0.01::DOUBLE) AS BIGINT) AS y
  FROM parsed WHERE lon IS NOT NULL AND lat IS NOT NULL
),
distances AS (
  SELECT trip_id, rectangle, sqrt(greatest(min_lon - lon, lon - max_lon, 0) ** 2 + greatest(min_lat - lat, lat - max_lat, 0) ** 2) AS distance
  FROM points, (SELECT DISTINCT rectangle, min_lon, min_lat, max_lon, max_lat FROM zones) WHERE {_ON_MAP}
)
SELECT trip_id, rectangle, distance FROM distances
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY distance, rectangle) = 1 AND distance > 0"""


def next_pickup_after_dropoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every drop-off, the next pickup in the same map cell and the wait until then."""
    return T.next_pickups(tables.trips(spark, tables_dir))


NEXT_PICKUP_AFTER_DROPOFF_SQL = f"""
WITH {_placed('pickups', 'pickup_point', 'pickup_time').strip()},
{_placed('dropoffs', 'dropoff_point', 'dropoff_time').strip()}
SELECT d.trip_id, d.x, d.y, arg_min(p.trip_id, (p.at, p.trip_id)) AS next_trip_id,
       (epoch_us(min(p.at)) - epoch_us(any_value(d.at))) / 1e6 AS wait_seconds
FROM dropoffs d LEFT JOIN pickups p ON p.x = d.x AND p.y = d.y AND p.at >= d.at AND p.trip_id <> d.trip_id
WHERE d.at IS NOT NULL AND d.x BETWEEN {R.G.min_x} AND {R.G.max_x} AND d.y BETWEEN {R.G.min_y} AND {R.G.max_y}
GROUP BY d.trip_id, d.x, d.y"""


def peak_running_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips from each pickup cell that are under way at once, and when."""
    return T.peak_running_trips(tables.trips(spark, tables_dir))


PEAK_RUNNING_TRIPS_SQL = f"""
WITH {_placed('pickups', 'pickup_point', 'pickup_time').strip()},
ends AS (SELECT DISTINCT trip_id, {R.time_of('dropoff_time')} AS until FROM trips),
runs AS (SELECT x, y, p.at AS since, until FROM pickups p JOIN ends USING (trip_id) WHERE until > p.at AND {_ON_MAP}),
moments AS (
  SELECT a.x, a.y, a.since AS peak_at, count(*)::BIGINT AS peak_trips
  FROM (SELECT DISTINCT x, y, since FROM runs) a JOIN runs b ON a.x = b.x AND a.y = b.y AND b.since <= a.since AND b.until > a.since
  GROUP BY a.x, a.y, a.since
)
SELECT x, y, peak_trips, peak_at FROM moments
QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY peak_trips DESC, peak_at) = 1"""


def adaptive_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells that are small where pickups are dense, so that each holds at most 1,000 where possible."""
    return T.adaptive_cells(tables.trips(spark, tables_dir))


ADAPTIVE_CELLS_SQL = f"""
WITH RECURSIVE {R.PARSED_TRIPS.strip()},
points AS MATERIALIZED (
  SELECT lon, lat, CAST(floor(lon / 0.01::DOUBLE) AS BIGINT) AS x, CAST(floor(lat / 0.01::DOUBLE) AS BIGINT) AS y
  FROM parsed WHERE lon IS NOT NULL AND lat IS NOT NULL AND {_ON_MAP}
),
cells AS (
  SELECT CAST(k AS INTEGER) AS level, CAST(floor(lon / (0.64::DOUBLE / 2 ** k)) AS BIGINT) AS x,
         CAST(floor(lat / (0.64::DOUBLE / 2 ** k)) AS BIGINT) AS y, count(*)::BIGINT AS point_count
  FROM points, range(11) levels(k) GROUP BY ALL
),
cut AS (
  SELECT * FROM cells WHERE level = 0
  UNION ALL
  SELECT c.* FROM cut p JOIN cells c ON c.level = p.level + 1 AND floor(c.x / 2) = p.x AND floor(c.y / 2) = p.y AND p.point_count > 1000
)
SELECT level, x, y, point_count FROM cut WHERE point_count <= 1000 OR level = 10"""


def hot_cell_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's hot cells as first published and as they stand now that late files have arrived.

    A month is first published from what had arrived by the end of the month after
    it. Both results come from one count per month, cell and edition.
    """
    pickups = pickup_cells(tables.trips(spark, tables_dir), keep=("ingested_at",))
    on_time = month_index("ingested_at") < month_index("pickup_ts") + 2
    counts = pickups.groupBy(period_of("pickup_ts").alias("period"), "x", "y", "z").agg(
        F.count(F.lit(1)).alias("final"), F.count_if(on_time).alias("first")
    )
    editions = F.array(*[F.struct(F.lit(e).alias("edition"), F.col(e).alias("point_count")) for e in ("first", "final")])
    both = counts.select("period", "x", "y", "z", F.inline(editions)).where("point_count > 0")
    keys = ("edition", "period")
    top = G.top_cells(G.gi_star_scores(both, keys=keys), 50, keys=keys)
    figures = [F.max(F.when(F.col("edition") == e, F.col(c))).cast(t).alias(f"{e}_{c}") for c, t in (("rank", "int"), ("score", "double")) for e in ("first", "final")]
    return top.groupBy("period", "x", "y", "z").agg(*figures)


def zone_overlap_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of overlapping zones in each zone plan."""
    return overlap_groups(zone_boxes(tables.zone_plans(spark, tables_dir)))


def shareable_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every trip, the other trip it can best share a taxi with: similar start, end and pickup time."""
    return sharing_partners(placed_trips(tables.trips(spark, tables_dir)))


SHAREABLE_TRIPS_SQL = f"""
WITH ends AS (
  SELECT DISTINCT trip_id, {R.time_of('pickup_time')} AS since, {R.lon_of('pickup_point')} AS a, {R.lat_of('pickup_point')} AS b,
         {R.lon_of('dropoff_point')} AS c, {R.lat_of('dropoff_point')} AS d
  FROM trips
),
placed AS (
  SELECT * FROM ends
  WHERE since IS NOT NULL AND floor(a / 0.01::DOUBLE) BETWEEN {R.G.min_x} AND {R.G.max_x} AND floor(b / 0.01::DOUBLE) BETWEEN {R.G.min_y} AND {R.G.max_y}
    AND floor(c / 0.01::DOUBLE) BETWEEN {R.G.min_x} AND {R.G.max_x} AND floor(d / 0.01::DOUBLE) BETWEEN {R.G.min_y} AND {R.G.max_y}
),
pairs AS (
  SELECT p.trip_id, q.trip_id AS partner_id, sqrt((p.a - q.a) ** 2 + (p.b - q.b) ** 2) + sqrt((p.c - q.c) ** 2 + (p.d - q.d) ** 2) AS distance
  FROM placed p JOIN placed q ON q.since BETWEEN p.since - INTERVAL 15 MINUTE AND p.since + INTERVAL 15 MINUTE AND p.trip_id <> q.trip_id
  WHERE greatest(abs(p.a - q.a), abs(p.b - q.b), abs(p.c - q.c), abs(p.d - q.d)) <= 0.02::DOUBLE
)
SELECT trip_id, partner_id, distance FROM pairs
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY distance, partner_id) = 1"""
