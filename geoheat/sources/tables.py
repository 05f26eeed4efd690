"""Readers for the stored trip, file, zone, request and grid tables.

Each table is one Parquet dataset named ``<name>.parquet`` in a tables folder.
The declared schemas keep reads free of inference, and projections and filters
written against the returned DataFrames reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS_SCHEMA = (
    "trip_id bigint, file_id bigint, line_no int, vendor string, pickup_time string, "
    "dropoff_time string, passengers int, distance double, pickup_point string, "
    "dropoff_point string, payment string, fare double, tip double, total double, "
    "ingested_at timestamp_ntz"
)
CHECKED_TRIPS_SCHEMA = "trip_id bigint, file_id bigint, line_no int, pickup_time string, pickup_point string"
TRIP_FILES_SCHEMA = "file_id bigint, file_name string, period string, arrived_at timestamp_ntz"
ZONE_RECTS_SCHEMA = "line_no bigint, rectangle string"
ZONE_PLANS_SCHEMA = "zone_id bigint, plan_id bigint, rectangle string"
RUN_REQUESTS_SCHEMA = "request_id bigint, submitted_at timestamp_ntz, command_line string"
GRIDS_SCHEMA = (
    "grid_name string, cell_deg double, min_x bigint, max_x bigint, min_y bigint, "
    "max_y bigint, min_z bigint, max_z bigint"
)

#: Inputs up to this size are dealt over all cores after reading.
SMALL_BYTES = 256 << 20

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "checked_trips": CHECKED_TRIPS_SCHEMA,
    "trip_files": TRIP_FILES_SCHEMA,
    "zone_rects": ZONE_RECTS_SCHEMA,
    "zone_plans": ZONE_PLANS_SCHEMA,
    "run_requests": RUN_REQUESTS_SCHEMA,
    "grids": GRIDS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``tables_dir/<name>.parquet``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def deal_small_input(df: DataFrame, paths: str | list[str]) -> DataFrame:
    """Deal the rows of a small input in a few files over all cores.

    A small file is read by one task, and parsing its text is the costly step.
    File sizes alone decide, so no job runs; larger inputs are read in many
    splits already and pass without a shuffle.
    """
    spark = df.sparkSession
    found = []
    for path in [paths] if isinstance(paths, str) else paths:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found += [fs.getContentSummary(status.getPath()) for status in fs.globStatus(p) or []]
    cores = spark.sparkContext.defaultParallelism
    small = sum(s.getLength() for s in found) <= SMALL_BYTES and sum(s.getFileCount() for s in found) < cores
    return df.repartition(cores) if small else df


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_small_input(read_table(spark, tables_dir, "trips"), f"{tables_dir.rstrip('/')}/trips.parquet")


def checked_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deal_small_input(read_table(spark, tables_dir, "checked_trips"), f"{tables_dir.rstrip('/')}/checked_trips.parquet")


def trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_files")


def zone_rects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_rects")


def zone_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_plans")


def run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_requests")


def grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "grids")
