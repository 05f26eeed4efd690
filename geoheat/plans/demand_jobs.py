"""Jobs on how demand spreads over zones, distances and time: coverage, surges, steady periods and stored summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID
from geoheat.operators import cells as C
from geoheat.operators.coverage import plan_coverage, zone_shortlist
from geoheat.operators.distances import pairs_by_distance
from geoheat.operators.periods import demand_periods
from geoheat.operators.prepare import valid_pickups
from geoheat.operators.rangejoin import zone_boxes
from geoheat.operators.summaries import daily_summaries, month_ranges
from geoheat.operators.surges import strongest_surges
from geoheat.plans import sql_rules as R
from geoheat.plans.cell_jobs import monthly_counts
from geoheat.plans.zone_jobs import valid_points, zone_daily_counts_job
from geoheat.sources import tables
from geoheat.sources.store import stage

#: The years that the trip table covers.
FIRST_YEAR, YEARS = 2009, 4


def compare_zone_plans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups that each zone plan covers, and those that it counts repeatedly."""
    return plan_coverage(valid_points(tables.trips(spark, tables_dir)), zone_boxes(tables.zone_plans(spark, tables_dir)))


COMPARE_ZONE_PLANS_SQL = f"""
WITH {R.PARSED_TRIPS.strip()},
points AS (SELECT lon, lat, count(*) AS n FROM parsed WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY lon, lat),
corners AS (
  SELECT plan_id, zone_id, rectangle, {R.rect_value('rectangle', 1)} AS x1, {R.rect_value('rectangle', 2)} AS y1,
         {R.rect_value('rectangle', 3)} AS x2, {R.rect_value('rectangle', 4)} AS y2
  FROM zone_plans
),
lines AS (SELECT * FROM corners WHERE x1 + y1 + x2 + y2 IS NOT NULL),
held AS (
  SELECT plan_id, lon, lat, n, count(*) AS times
  FROM lines JOIN points ON lon BETWEEN least(x1, x2) AND greatest(x1, x2) AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)
  GROUP BY plan_id, lon, lat, n
),
sums AS (SELECT plan_id, sum(n) AS covered, sum(n * times) AS matches FROM held GROUP BY plan_id)
SELECT plan_id, count(DISTINCT rectangle)::BIGINT AS zone_count, coalesce(any_value(covered), 0)::BIGINT AS covered_points,
       coalesce(any_value(matches), 0)::BIGINT AS point_count
FROM lines LEFT JOIN sums USING (plan_id) GROUP BY plan_id"""


def zone_shortlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty zones, each adding the most pickups that the earlier ones don't cover."""
    return zone_shortlist(valid_points(tables.trips(spark, tables_dir)), zone_boxes(tables.zone_rects(spark, tables_dir)))


def clustering_by_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of pickups at each distance in map cells, against an even spread."""
    points = valid_points(tables.trips(spark, tables_dir))
    cells = points.select(*[C.cell_index(F.col(c), CITY_GRID.cell_deg).alias(a) for a, c in (("x", "lon"), ("y", "lat"))])
    return pairs_by_distance(C.clip_cells(cells, CITY_GRID, with_z=False).groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")))


CLUSTERING_BY_DISTANCE_SQL = f"""
WITH {R.PARSED_TRIPS.strip()},
binned AS (
  SELECT CAST(floor(lon / 0.01::DOUBLE) AS BIGINT) AS x, CAST(floor(lat / 0.01::DOUBLE) AS BIGINT) AS y
  FROM parsed WHERE lon IS NOT NULL AND lat IS NOT NULL
),
occupied AS (SELECT x, y, count(*) AS n FROM binned GROUP BY x, y),
map AS (
  SELECT x, y, coalesce(n, 0) AS n
  FROM (SELECT x, y FROM range({R.G.min_x}, {R.G.max_x + 1}) a(x), range({R.G.min_y}, {R.G.max_y + 1}) b(y)) LEFT JOIN occupied USING (x, y)
),
apart AS (
  SELECT greatest(abs(a.x - b.x), abs(a.y - b.y)) AS distance, sum(a.n * b.n) AS products, count(*) AS cells
  FROM map a, map b GROUP BY 1
),
counted AS (
  SELECT distance, total, cells, (products - CASE WHEN distance = 0 THEN total ELSE 0 END) / 2 AS pairs
  FROM apart, (SELECT sum(n) AS total FROM map)
)
SELECT distance::INTEGER AS distance, pairs::BIGINT AS pair_count, (pairs / (total * (total - 1) / 2)) / (cells / 3321.0 ** 2) AS ratio
FROM counted WHERE total >= 2"""


def space_time_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most unusual local surge of each month: a block of map cells and days."""
    return strongest_surges(monthly_counts(tables.trips(spark, tables_dir)), "period")


def demand_change_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady demand in each zone's daily pickups."""
    span = dt.date(FIRST_YEAR, 1, 1), dt.date(FIRST_YEAR + YEARS - 1, 12, 31)
    return demand_periods(zone_daily_counts_job(spark, tables_dir), "rectangle", *span)


def daily_sketches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pickup positions and median fare of every range of months, from stored daily summaries."""
    pickups = valid_pickups(tables.trips(spark, tables_dir).select("pickup_point", "pickup_time", "fare"))
    return month_ranges(stage(daily_summaries(pickups), "daily-summaries"), FIRST_YEAR, YEARS)
