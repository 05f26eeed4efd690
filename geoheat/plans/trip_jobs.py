"""Feed-quality jobs over the stored trip and file tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoheat.operators import quality as Q
from geoheat.operators.flows import trip_flows
from geoheat.plans import sql_rules as R
from geoheat.sources import store, tables


def deduplicate_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip_id, every column unchanged."""
    return Q.deduplicate_trips(tables.trips(spark, tables_dir))


DEDUPLICATE_TRIPS_SQL = """
SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY line_no) = 1"""


def late_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips delivered in a file of a later month than their pickup."""
    return Q.late_trips(tables.trips(spark, tables_dir), tables.trip_files(spark, tables_dir))


LATE_TRIPS_SQL = f"""
WITH {R.PARSED_TRIPS.strip()},
d AS (SELECT DISTINCT trip_id, file_id, pickup_ts FROM parsed WHERE pickup_ts IS NOT NULL),
j AS (
  SELECT d.trip_id, d.file_id, strftime(d.pickup_ts, '%Y-%m') AS pickup_period, f.period AS file_period,
         CAST((CAST(substr(f.period, 1, 4) AS INTEGER) * 12 + CAST(substr(f.period, 6, 2) AS INTEGER))
              - (year(d.pickup_ts) * 12 + month(d.pickup_ts)) AS INTEGER) AS months_late
  FROM d JOIN trip_files f USING (file_id)
)
SELECT * FROM j WHERE months_late >= 1"""


def trip_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from each map cell to each other one, with their median duration."""
    return trip_flows(tables.trips(spark, tables_dir))


TRIP_FLOWS_SQL = f"""
WITH placed AS (
  SELECT CAST(floor({R.lon_of('pickup_point')} / 0.01::DOUBLE) AS BIGINT) AS from_x,
         CAST(floor({R.lat_of('pickup_point')} / 0.01::DOUBLE) AS BIGINT) AS from_y,
         CAST(floor({R.lon_of('dropoff_point')} / 0.01::DOUBLE) AS BIGINT) AS to_x,
         CAST(floor({R.lat_of('dropoff_point')} / 0.01::DOUBLE) AS BIGINT) AS to_y,
         epoch_us({R.time_of('dropoff_time')}) - epoch_us({R.time_of('pickup_time')}) AS micros
  FROM trips
)
SELECT from_x, from_y, to_x, to_y, count(*)::BIGINT AS trip_count,
       median(CASE WHEN micros >= 0 THEN micros / 1e6 END)::DOUBLE AS median_seconds
FROM placed
WHERE from_x BETWEEN {R.G.min_x} AND {R.G.max_x} AND from_y BETWEEN {R.G.min_y} AND {R.G.max_y}
  AND to_x BETWEEN {R.G.min_x} AND {R.G.max_x} AND to_y BETWEEN {R.G.min_y} AND {R.G.max_y}
GROUP BY from_x, from_y, to_x, to_y"""


def trip_validation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, distinct trips and failed checks."""
    return Q.validation_report(tables.trips(spark, tables_dir), tables.trip_files(spark, tables_dir))


TRIP_VALIDATION_REPORT_SQL = f"""
WITH {R.PARSED_TRIPS.strip()},
flags AS (
  SELECT file_id, trip_id, pickup_ts IS NULL AS bad_time, (lon IS NULL OR lat IS NULL) AS bad_point,
         (pickup_ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND NOT (
            CAST(floor(lon / 0.01::DOUBLE) AS BIGINT) BETWEEN {R.G.min_x} AND {R.G.max_x}
        AND CAST(floor(lat / 0.01::DOUBLE) AS BIGINT) BETWEEN {R.G.min_y} AND {R.G.max_y})) AS off_grid
  FROM parsed
),
per_file AS (
  SELECT file_id, count(*) AS lines, count(DISTINCT trip_id) AS distinct_trips,
         sum(CAST(bad_time AS BIGINT)) AS bad_time, sum(CAST(bad_point AS BIGINT)) AS bad_point,
         sum(CAST(off_grid AS BIGINT)) AS off_grid
  FROM flags GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.period, coalesce(p.lines, 0)::BIGINT AS lines,
       coalesce(p.distinct_trips, 0)::BIGINT AS distinct_trips, coalesce(p.bad_time, 0)::BIGINT AS bad_time,
       coalesce(p.bad_point, 0)::BIGINT AS bad_point, coalesce(p.off_grid, 0)::BIGINT AS off_grid
FROM trip_files f LEFT JOIN per_file p USING (file_id)"""


def quarantine_trip_lines(trips: DataFrame, table_path: str) -> DataFrame:
    """Write the rejected lines to a quarantine table in the new folder ``table_path`` and return it as stored."""
    Q.quarantine_lines(trips).write.partitionBy("reason").parquet(table_path)
    schema = "file_id bigint, line_no int, trip_id bigint, reason string"
    return trips.sparkSession.read.schema(schema).parquet(table_path).select("file_id", "line_no", "trip_id", "reason")


def quarantine_trip_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected trip lines with the reason, stored under a fresh shared folder."""
    path = store.new_run_dir(spark, "quarantine")
    return quarantine_trip_lines(tables.trips(spark, tables_dir), path)


QUARANTINE_TRIP_LINES_SQL = f"""
WITH {R.PARSED_TRIPS.strip()},
bad AS (
  SELECT file_id, line_no, trip_id,
         CASE WHEN pickup_ts IS NULL THEN 'bad_time' ELSE 'bad_point' END AS reason
  FROM parsed WHERE pickup_ts IS NULL OR lon IS NULL OR lat IS NULL
)
SELECT DISTINCT file_id, line_no, trip_id, reason FROM bad"""
