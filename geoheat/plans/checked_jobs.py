"""Jobs over checked trip files: editions of delivered files that were gone through again.

A checked file should hold readable points and times only. Here a line that does
not is an error of its file, not a line to skip.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID, Grid
from geoheat.operators import cells as C
from geoheat.operators import gistar as G
from geoheat.operators.prepare import staged_parse
from geoheat.plans import sql_rules as R
from geoheat.plans.cell_jobs import grid_counts
from geoheat.plans.ingest import complete_folders
from geoheat.sources import store, tables


_REJECTED = "file_id bigint, bad_line int"


def first_invalid_lines(checked: DataFrame) -> DataFrame:
    """``file_id, bad_line``: the first line with an invalid point or time of every file that has one."""
    parsed = staged_parse(checked.select("file_id", "line_no", "pickup_point", "pickup_time"), "pickup_point", "pickup_time")
    invalid = F.col("lon").isNull() | F.col("lat").isNull() | F.col("pickup_ts").isNull()
    first = parsed.groupBy("file_id").agg(F.min(F.when(invalid, F.col("line_no"))).alias("bad_line"))
    return first.where(F.col("bad_line").isNotNull())


def hot_cells_of_files(checked: DataFrame, k: int = 50, grid: Grid = CITY_GRID) -> DataFrame:
    """The ``k`` top cells of every file, each file a data set of its own; a file with an invalid line gives that line instead.

    Returns ``file_id, rank, x, y, z, bad_line``. A failed file has one row, of
    rank 0 and without a cell. All files are read and scored together, and the
    counts hold one row per file and occupied cell however large a file is.
    """
    parsed = staged_parse(checked.select("file_id", "line_no", "pickup_point", "pickup_time"), "pickup_point", "pickup_time")
    valid = F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("pickup_ts").isNotNull()
    placed = C.assign_cells(parsed.withColumn("valid", valid), grid)
    # Lines off the grid and invalid ones share the group without a cell, which carries the first bad line.
    on_grid = F.col("valid") & C.in_bounds(grid.bounds())
    counts = placed.groupBy("file_id", *[F.when(on_grid, F.col(a)).alias(a) for a in ("x", "y", "z")]).agg(
        F.count(F.lit(1)).alias("point_count"), F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("bad_line")
    )
    failed = counts.where(F.col("bad_line").isNotNull()).select("file_id", "bad_line")
    sound = counts.where(F.col("x").isNotNull()).drop("bad_line").join(failed, "file_id", "left_anti")
    top = G.top_cells(G.gi_star_scores(sound, grid, keys=("file_id",)), k, keys=("file_id",))
    nothing = F.lit(None)
    return top.select("file_id", F.col("rank").cast("int"), "x", "y", "z", nothing.cast("int").alias("bad_line")).unionByName(
        failed.select("file_id", F.lit(0).alias("rank"), *[nothing.cast("bigint").alias(a) for a in ("x", "y", "z")], "bad_line")
    )


def hot_cells_of_file(checked: DataFrame, file_id: int, k: int = 50, grid: Grid = CITY_GRID) -> DataFrame:
    """The ``k`` top cells of one file; raises ``ValueError``, naming file and line, if a line is invalid."""
    lines = checked.where(F.col("file_id") == file_id)
    bad = first_invalid_lines(lines).first()
    if bad:
        raise ValueError(f"file {file_id}, line {bad.bad_line}: invalid pickup point or time")
    return hot_cells_of_files(lines, k, grid).select("rank", "x", "y", "z")


def hot_cells_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 top cells of every checked file, or the first invalid line of a file that has one."""
    return hot_cells_of_files(tables.checked_trips(spark, tables_dir))


HOT_CELLS_STRICT_SQL = f"""
WITH parsed AS (
  SELECT file_id, line_no, {R.lon_of('pickup_point')} AS lon, {R.lat_of('pickup_point')} AS lat,
         {R.time_of('pickup_time')} AS pickup_ts
  FROM checked_trips
),
failed AS (
  SELECT file_id, min(line_no) AS bad_line FROM parsed
  WHERE lon IS NULL OR lat IS NULL OR pickup_ts IS NULL GROUP BY file_id
),
binned AS (
  SELECT file_id, CAST(floor(lon / {R.G.cell_deg}::DOUBLE) AS BIGINT) AS x,
         CAST(floor(lat / {R.G.cell_deg}::DOUBLE) AS BIGINT) AS y, CAST(day(pickup_ts) AS BIGINT) AS z
  FROM parsed WHERE file_id NOT IN (SELECT file_id FROM failed)
),
counts AS (
  SELECT file_id, x, y, z, count(*)::BIGINT AS point_count FROM binned
  WHERE x BETWEEN {R.G.min_x} AND {R.G.max_x} AND y BETWEEN {R.G.min_y} AND {R.G.max_y} GROUP BY ALL
),
stats AS (
  SELECT file_id, {R.G.n}::BIGINT AS n, sum(point_count) / {R.G.n} AS mean,
         sqrt(greatest(sum(point_count * point_count) / {R.G.n} - (sum(point_count) / {R.G.n}) ** 2, 0.0)) AS sd
  FROM counts GROUP BY file_id
),
blocks AS (
  SELECT a.file_id, a.x, a.y, a.z, sum(b.point_count)::BIGINT AS block_sum
  FROM counts a JOIN counts b ON a.file_id = b.file_id AND b.x BETWEEN a.x - 1 AND a.x + 1
   AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.z BETWEEN a.z - 1 AND a.z + 1
  GROUP BY ALL
),
weighted AS (SELECT *, {R.weight_sql()} AS weight FROM blocks),
scores AS (SELECT file_id, x, y, z, {R.score_sql()} AS score FROM weighted JOIN stats USING (file_id)),
ranked AS (
  SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY score DESC NULLS LAST, x, y, z) AS INTEGER) AS rank, x, y, z
  FROM scores
)
SELECT *, CAST(NULL AS INTEGER) AS bad_line FROM ranked WHERE rank <= 50
UNION ALL SELECT file_id, 0, NULL, NULL, NULL, bad_line FROM failed"""


def replace_checked_files(trips: DataFrame, checked: DataFrame, root: str, grid: Grid = CITY_GRID) -> DataFrame:
    """Bring the cell counts stored at ``root`` up to date with delivered files and their checked editions; returns them.

    ``trips`` holds the delivered lines, ``checked`` the editions that replace
    them; either may have grown since the last call. An edition with an invalid line
    is rejected whole and its delivered file stands; :func:`rejected_editions` lists
    these. Each update is a new version: first the files it adds or replaces, then
    the counts, which make it valid. So a file is counted once, whenever it and its
    edition arrive, and an update that was stopped is simply repeated. Only lines of
    files that change are read again.
    """
    spark = trips.sparkSession
    counts_schema, files_schema = "x bigint, y bigint, z bigint, point_count bigint", "file_id bigint, checked boolean"
    done = complete_folders(spark, f"{root}/counts")

    rejected = f"{root}/rejected/{_version(len(complete_folders(spark, f'{root}/rejected')))}"
    first_invalid_lines(checked).write.parquet(rejected)
    invalid = spark.read.schema(_REJECTED).parquet(rejected)
    counted = spark.createDataFrame([], files_schema)
    if done:
        counted = spark.read.schema(files_schema).parquet(*[f"{root}/files/{v}" for v in done])
    editions = checked.select("file_id").distinct().join(invalid, "file_id", "left_anti")
    editions = editions.join(counted.where("checked"), "file_id", "left_anti")
    delivered = trips.select("file_id").distinct().join(counted, "file_id", "left_anti").join(editions, "file_id", "left_anti")

    new = _version(len(done))
    changes = editions.withColumn("checked", F.lit(True)).unionByName(delivered.withColumn("checked", F.lit(False)))
    changes.write.parquet(f"{root}/files/{new}")
    changes = spark.read.schema(files_schema).parquet(f"{root}/files/{new}")
    if changes.isEmpty() and done:
        return spark.read.schema(counts_schema).parquet(f"{root}/counts/{done[-1]}")
    replaced = changes.where("checked").join(counted.where("NOT checked"), "file_id", "left_semi")
    parts = [
        grid_counts(checked.join(changes.where("checked"), "file_id", "left_semi"), grid),
        grid_counts(trips.join(changes.where("NOT checked"), "file_id", "left_semi"), grid),
    ]
    if done:
        parts.append(grid_counts(trips.join(replaced, "file_id", "left_semi"), grid).withColumn("point_count", -F.col("point_count")))
        parts.append(spark.read.schema(counts_schema).parquet(f"{root}/counts/{done[-1]}"))
    changed = reduce(DataFrame.unionByName, parts).groupBy("x", "y", "z").agg(F.sum("point_count").alias("point_count"))
    changed.where("point_count > 0").write.parquet(f"{root}/counts/{new}")
    return spark.read.schema(counts_schema).parquet(f"{root}/counts/{new}")


def _version(number: int) -> str:
    return f"v{number:06d}-{uuid.uuid4().hex[:12]}"


def rejected_editions(spark: SparkSession, root: str) -> DataFrame:
    """``file_id, bad_line``: the editions that the last update at ``root`` rejected, with their first invalid line."""
    return spark.read.schema(_REJECTED).parquet(f"{root}/rejected/{complete_folders(spark, f'{root}/rejected')[-1]}")


def replace_checked_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per grid cell after every sound checked edition has replaced its delivered file."""
    root = store.new_run_dir(spark, "checked-files")
    return replace_checked_files(tables.trips(spark, tables_dir), tables.checked_trips(spark, tables_dir), root)


REPLACE_CHECKED_FILES_SQL = f"""
WITH lines AS (
  SELECT 'delivered' AS edition, file_id, pickup_point, pickup_time FROM trips
  UNION ALL SELECT 'checked', file_id, pickup_point, pickup_time FROM checked_trips
),
parsed AS (
  SELECT edition, file_id, {R.lon_of('pickup_point')} AS lon, {R.lat_of('pickup_point')} AS lat,
         {R.time_of('pickup_time')} AS pickup_ts
  FROM lines
),
accepted AS (
  SELECT file_id FROM parsed WHERE edition = 'checked' GROUP BY file_id
  HAVING bool_and(lon IS NOT NULL AND lat IS NOT NULL AND pickup_ts IS NOT NULL)
),
binned AS (
  SELECT CAST(floor(lon / {R.G.cell_deg}::DOUBLE) AS BIGINT) AS x,
         CAST(floor(lat / {R.G.cell_deg}::DOUBLE) AS BIGINT) AS y, CAST(day(pickup_ts) AS BIGINT) AS z
  FROM parsed WHERE (edition = 'checked') = (file_id IN (SELECT file_id FROM accepted)) AND pickup_ts IS NOT NULL
)
SELECT x, y, z, count(*)::BIGINT AS point_count FROM binned
WHERE x BETWEEN {R.G.min_x} AND {R.G.max_x} AND y BETWEEN {R.G.min_y} AND {R.G.max_y}
GROUP BY x, y, z"""
