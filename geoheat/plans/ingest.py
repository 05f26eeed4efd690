"""Loading jobs: typed trip table, parsed zone table, incrementally merged cell counts.

All three keep their state in plain Parquet folders under a root the caller
names. Every write goes to a new folder, which counts once it is complete, so a
job stopped at any point can simply be run again and nothing is overwritten:

* Each load writes its trip rows to ``rows/load=<id>`` and then the files it
  took in to ``files/load=<id>``. Readers take the loads whose list of files is
  complete.
* The merged cell-count table is a log of upserts: merging a file adds a row with
  the new count for every cell it changes. The newest complete folder of the log
  holds the whole table, so it stays readable during a merge.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.functions.parsing import period_of
from geoheat.grid import CITY_GRID, Grid
from geoheat.operators import gistar as G
from geoheat.operators.prepare import staged_parse, valid_zones
from geoheat.plans import sql_rules as R
from geoheat.plans.cell_jobs import pickup_cells
from geoheat.sources import store, tables

INGESTED_COLUMNS = (
    "trip_id", "file_id", "period", "pickup_ts", "lon", "lat", "dropoff_ts", "dropoff_lon", "dropoff_lat",
    "vendor", "passengers", "distance", "payment", "fare", "tip", "total", "ingested_at",
)


#: Types of the stored rows, so that folders without any can be read.
ROWS_SCHEMA = (
    "trip_id bigint, file_id bigint, period string, pickup_ts timestamp_ntz, lon double, lat double, "
    "dropoff_ts timestamp_ntz, dropoff_lon double, dropoff_lat double, vendor string, passengers int, "
    "distance double, payment string, fare double, tip double, total double, ingested_at timestamp_ntz, "
    "line_no int, reason string, kind string, pickup_month string"
)
#: A cell's count once the file was merged; without a file, the count before the first file of the folder.
_UPSERTS_SCHEMA = "x bigint, y bigint, z bigint, point_count bigint, arrived_at timestamp_ntz, file_id bigint"
_MERGED_SCHEMA = "merge bigint, arrived_at timestamp_ntz, file_id bigint"


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark has finished writing, in order."""
    fs, base = _fs(spark, path)
    if not fs.exists(base):
        return []
    found = [status.getPath() for status in fs.listStatus(base)]
    return sorted(p.getName() for p in found if fs.exists(p.suffix("/_SUCCESS")))


def parse_trips(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Every trip row with parsed times and positions, its file's period and checks."""

    def whole_point(df: DataFrame) -> DataFrame:
        lon, lat = F.col("lon"), F.col("lat")
        return df.withColumns({"lon": F.when(lat.isNotNull(), lon), "lat": F.when(lon.isNotNull(), lat)})

    ends = whole_point(staged_parse(trips, "dropoff_point", "dropoff_time"))
    ends = ends.withColumnsRenamed({"lon": "dropoff_lon", "lat": "dropoff_lat", "pickup_ts": "dropoff_ts"})
    parsed = whole_point(staged_parse(ends, "pickup_point", "pickup_time"))
    reason = F.when(F.col("pickup_ts").isNull(), "bad_time").when(F.col("lon").isNull(), "bad_point")
    return parsed.withColumn("reason", reason).join(files.select("file_id", "period"), "file_id")


def load_trip_files(
    spark: SparkSession, trips: DataFrame, files: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """Load every delivered file not yet loaded under ``root``; return (trips, quarantine).

    Rows are de-duplicated on ``trip_id`` (a repeated line is an identical row
    of the same file) and parsed once. One write stores both outcomes,
    partitioned by ``kind`` (``trips`` or ``quarantine``) and pickup month: valid
    rows are the trip table, rejected ones carry their reason. A rebalance on
    the partition columns precedes the write, so each task writes few folders,
    while adaptive execution splits a month that holds a large share of all rows
    over many tasks and merges small ones.
    """
    pending = files.select("file_id", "period")
    loads = complete_folders(spark, f"{root}/files")
    if loads:
        loaded = spark.read.schema("file_id bigint").parquet(*[f"{root}/files/{load}" for load in loads])
        pending = pending.join(loaded, "file_id", "left_anti")
    if not pending.isEmpty():
        load = f"load={uuid.uuid4().hex}"
        rows = trips.join(pending.select("file_id"), "file_id", "left_semi").dropDuplicates(["trip_id"])
        kind = F.when(F.col("reason").isNull(), "trips").otherwise("quarantine")
        out = parse_trips(rows, pending).withColumns({"kind": kind, "pickup_month": period_of("pickup_ts")})
        (
            out.select(*INGESTED_COLUMNS, "line_no", "reason", "kind", "pickup_month")
            .hint("rebalance", "kind", "pickup_month")
            .write.partitionBy("kind", "pickup_month")
            .parquet(f"{root}/rows/{load}")
        )
        pending.select("file_id").write.parquet(f"{root}/files/{load}")
    return read_ingested(spark, root), read_quarantine(spark, root)


def _loaded_rows(spark: SparkSession, root: str, kind: str) -> DataFrame:
    loads = complete_folders(spark, f"{root}/files")
    if not loads:
        return spark.createDataFrame([], ROWS_SCHEMA)
    reader = spark.read.schema(ROWS_SCHEMA).option("basePath", f"{root}/rows")
    return reader.parquet(*[f"{root}/rows/{load}" for load in loads]).where(F.col("kind") == kind)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The loaded trip table, columns in their declared order and types."""
    return _loaded_rows(spark, root, "trips").select(*INGESTED_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with their reason."""
    return _loaded_rows(spark, root, "quarantine").select("file_id", "line_no", "trip_id", "reason")


def ingest_trip_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all delivered files into a fresh trip table and return it as stored."""
    root = store.new_run_dir(spark, "ingest")
    loaded, _ = load_trip_files(spark, tables.trips(spark, tables_dir), tables.trip_files(spark, tables_dir), root)
    return loaded


_DROPOFF_LON, _DROPOFF_LAT = R.lon_of("dropoff_point"), R.lat_of("dropoff_point")
INGEST_TRIP_FILES_SQL = f"""
WITH {R.PARSED_TRIPS.strip()}
SELECT DISTINCT trip_id, file_id, period, pickup_ts, lon, lat, {R.time_of('dropoff_time')} AS dropoff_ts,
       CASE WHEN {_DROPOFF_LAT} IS NOT NULL THEN {_DROPOFF_LON} END AS dropoff_lon,
       CASE WHEN {_DROPOFF_LON} IS NOT NULL THEN {_DROPOFF_LAT} END AS dropoff_lat,
       vendor, passengers, distance, payment, fare, tip, total, ingested_at
FROM parsed JOIN trip_files USING (file_id)
WHERE pickup_ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL"""


def ingest_zone_file(zone_lines: DataFrame, path: str) -> DataFrame:
    """Store every zone line with its box and a ``valid`` flag in the new folder ``path``; nothing is dropped."""
    boxes = valid_zones(zone_lines).select("line_no", "min_lon", "min_lat", "max_lon", "max_lat")
    table = zone_lines.select("line_no", "rectangle").join(boxes, "line_no", "left").withColumn(
        "valid", F.col("min_lon").isNotNull()
    )
    table.write.parquet(path)
    return zone_lines.sparkSession.read.parquet(path)


def ingest_zone_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed zone table, stored under a fresh shared folder."""
    return ingest_zone_file(tables.zone_rects(spark, tables_dir), store.new_run_dir(spark, "zones"))


# ------------------------------------------------------------ incremental cell counts


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _merged_files(spark: SparkSession, root: str) -> DataFrame:
    """Every merged file with the number of the folder that holds its upserts."""
    done = complete_folders(spark, f"{root}/merged")
    if not done:
        return spark.createDataFrame([], _MERGED_SCHEMA)
    return spark.read.schema(_MERGED_SCHEMA).parquet(*[f"{root}/merged/{name}" for name in done])


def merged_versions(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """The merged files as ``(version, file_id)``, oldest first."""
    files = _merged_files(spark, root).orderBy("merge", "arrived_at", "file_id").collect()
    return [(version, row["file_id"]) for version, row in enumerate(files)]


def current_counts(spark: SparkSession, root: str, after: int | None = None) -> DataFrame | None:
    """The stored cell counts, or None before any merge; with ``after``, as they were once that file was merged."""
    done = complete_folders(spark, f"{root}/merged")
    if not done:
        return None
    order = F.struct("arrived_at", "file_id")
    if after is None:
        upserts = spark.read.schema(_UPSERTS_SCHEMA).parquet(f"{root}/counts/{done[-1]}")
    else:
        file = _merged_files(spark, root).where(F.col("file_id") == after)
        upserts = spark.read.schema(_UPSERTS_SCHEMA).parquet(f"{root}/counts/{done[file.first()['merge']]}")
        last = file.select(order.alias("last"))
        upserts = upserts.join(F.broadcast(last), order <= F.col("last"))
    return upserts.groupBy("x", "y", "z").agg(F.max_by("point_count", order).alias("point_count"))


def incremental_cell_counts(
    spark: SparkSession, trips: DataFrame, files: DataFrame, root: str, grid: Grid = CITY_GRID
) -> DataFrame:
    """Merge every file not yet merged, in arrival order, into the stored counts at ``root``.

    Each file upserts the cells it has pickups in: their counts so far plus its own,
    a running sum over the files in arrival order. So all new files are merged by one
    Spark job, however many they are. The upserts are written first and then the
    list of merged files, which makes them valid; a call that was stopped is
    simply repeated.
    """
    done = complete_folders(spark, f"{root}/merged")
    pending = files.join(_merged_files(spark, root), "file_id", "left_anti").groupBy("file_id").agg(F.min("arrived_at").alias("arrived_at"))
    if not pending.isEmpty():
        name = f"v{len(done):06d}-{uuid.uuid4().hex[:12]}"
        per_file = pickup_cells(trips.join(pending.select("file_id"), "file_id", "left_semi"), grid, keep=("file_id",))
        per_file = per_file.groupBy("file_id", "x", "y", "z").agg(F.count(F.lit(1)).alias("point_count"))
        changes = per_file.join(pending, "file_id").select("x", "y", "z", "point_count", "arrived_at", "file_id")
        if done:
            before = current_counts(spark, root).withColumns({"arrived_at": F.lit(None).cast("timestamp_ntz"), "file_id": F.lit(None).cast("bigint")})
            changes = before.unionByName(changes)
        so_far = Window.partitionBy("x", "y", "z").orderBy("arrived_at", "file_id").rowsBetween(Window.unboundedPreceding, 0)
        changes.withColumn("point_count", F.sum("point_count").over(so_far)).write.parquet(f"{root}/counts/{name}")
        pending.select(F.lit(len(done)).cast("bigint").alias("merge"), "arrived_at", "file_id").write.parquet(f"{root}/merged/{name}")
    result = current_counts(spark, root)
    if result is None:
        return spark.createDataFrame([], "x bigint, y bigint, z bigint, point_count bigint")
    return result


def incremental_cell_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cell counts built by merging each delivered file in turn."""
    root = store.new_run_dir(spark, "cell-counts")
    return incremental_cell_counts(spark, tables.trips(spark, tables_dir), tables.trip_files(spark, tables_dir), root)


def hot_cells_from_counts(counts: DataFrame, grid: Grid = CITY_GRID, k: int = 50) -> DataFrame:
    """The ``k`` top cells from a stored per-cell count table, without the trips."""
    scores = G.gi_star_scores(counts.select("x", "y", "z", "point_count"), grid)
    return G.top_cells(scores, k, with_rank=False).select("x", "y", "z", "score")


def hot_cells_from_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 50 cells recomputed from the incrementally merged count table."""
    return hot_cells_from_counts(incremental_cell_counts_job(spark, tables_dir))

