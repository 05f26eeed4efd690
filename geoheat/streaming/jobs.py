"""Structured Streaming versions of the analyses, fed by arriving trip files.

Every job reads trip lines as a stream, keeps its running state in the
checkpoint under ``root``, and publishes after each micro-batch. Restarting a
job with the same ``root`` resumes from the checkpoint: processed files are not
read again and no counted row is lost.

Publication is idempotent. A batch's result goes to
``root/snapshots/epoch=<batch id>`` (overwritten if the batch is replayed after
a failure) and counts as published once Spark's ``_SUCCESS`` marker is there;
readers take the newest published snapshot, so they never see a half-written
result.

The aggregations run in complete mode because their state is bounded by
fixed dimensions, not by the trip volume: zone lines, grid cells, or calendar
dates × map cells of the grid. Ingestion, whose output does grow with the
data, writes each batch's rows once, into a folder named by the batch id, and de-duplicates against
what earlier batches stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoheat.functions.parsing import period_of
from geoheat.grid import CITY_GRID, Grid
from geoheat.operators import cells as C
from geoheat.operators import gistar as G
from geoheat.operators.prepare import valid_pickups, valid_points
from geoheat.operators.rangejoin import TileSpec, points_in_zones
from geoheat.sources.store import stage
from geoheat.sources.tables import TRIPS_SCHEMA


def trip_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Trip lines arriving as Parquet files under ``path``, oldest file first."""
    return (
        spark.readStream.schema(TRIPS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def publish(df: DataFrame, root: str, epoch: int) -> None:
    """Write one batch's result as snapshot ``epoch`` (replays overwrite it)."""
    df.write.mode("overwrite").parquet(f"{root}/snapshots/epoch={epoch:012d}")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest fully written snapshot under ``root``, or None."""
    fs, base = _fs(spark, f"{root}/snapshots")
    if not fs.exists(base):
        return None
    done = [
        s.getPath().getName()
        for s in fs.listStatus(base)
        if s.getPath().getName().startswith("epoch=") and fs.exists(s.getPath().suffix("/_SUCCESS"))
    ]
    if not done:
        return None
    return spark.read.parquet(f"{root}/snapshots/{max(done)}")


def _start(df: DataFrame, root: str, handler, mode: str = "complete", until_done: bool = True) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="10 seconds")
    return writer.start()


def zone_counts_stream(
    trips: DataFrame, zones: DataFrame, root: str, spec: TileSpec = TileSpec(), until_done: bool = True
) -> StreamingQuery:
    """Keep matches per rectangle text current as trip lines arrive.

    The stream joins the static zone tile table, counts per zone line in the
    state store, and each batch publishes the per-text totals.
    """
    zone_text = zones.select("line_no", "rectangle")
    pts = valid_points(trips.select("pickup_point"))
    pairs = points_in_zones(pts.select("lon", "lat"), zones.select("line_no", "min_lon", "min_lat", "max_lon", "max_lat"), spec)
    per_line = pairs.groupBy("line_no").agg(F.count(F.lit(1)).alias("point_count"))

    def handle(batch: DataFrame, epoch: int) -> None:
        totals = batch.join(zone_text, "line_no").groupBy("rectangle").agg(
            F.sum("point_count").cast("bigint").alias("point_count")
        )
        publish(totals, root, epoch)

    return _start(per_line, root, handle, until_done=until_done)


def daily_cell_counts_stream(
    trips: DataFrame, root: str, grid: Grid = CITY_GRID, until_done: bool = True
) -> StreamingQuery:
    """Per (pickup date, x, y) counts; a late row updates its own, earlier date."""
    pts = valid_pickups(trips.select("pickup_point", "pickup_time"))
    counts = C.daily_cell_counts(pts, grid)
    return _start(counts, root, lambda batch, epoch: publish(batch, root, epoch), until_done=until_done)


def hot_cells_stream(
    trips: DataFrame, root: str, grid: Grid = CITY_GRID, k: int = 50, until_done: bool = True
) -> StreamingQuery:
    """Refresh the top ``k`` Gi* cells after every batch from the running cell counts."""
    pts = valid_pickups(trips.select("pickup_point", "pickup_time"))
    counts = C.cell_counts(C.clip_cells(C.assign_cells(pts, grid), grid))

    def handle(batch: DataFrame, epoch: int) -> None:
        # Scoring reads the counts many times, and each reading would run the whole batch again.
        scores = G.gi_star_scores(stage(batch, "running-counts"), grid)
        publish(G.top_cells(scores, k, with_rank=False).select("x", "y", "z", "score"), root, epoch)

    return _start(counts, root, handle, until_done=until_done)


def _published_batches(spark: SparkSession, path: str, before: int) -> list[str]:
    """Fully written ``batch=<id>`` folders under ``path`` with an id below ``before``."""
    fs, base = _fs(spark, path)
    if not fs.exists(base):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(base)]
    return sorted(
        f"{path}/{n}"
        for n in names
        if n.startswith("batch=") and int(n[len("batch="):]) < before and fs.exists(_fs(spark, f"{path}/{n}/_SUCCESS")[1])
    )


def ingest_trips_stream(trips: DataFrame, files: DataFrame, root: str, until_done: bool = True) -> StreamingQuery:
    """Validate and load trip lines as they arrive, de-duplicated across batches.

    Each batch keeps one row per ``trip_id``, then drops the ids already loaded
    by earlier batches with an anti-join against the stored table. A copy has
    the same pickup time as its original, so the join also matches on pickup
    month and only reads the stored partitions of the months in the batch.
    No state grows in the stream itself, and no copy is missed however late
    it arrives. Valid rows go to ``root/trips/batch=<id>`` partitioned by
    pickup month, rejected ones with their reason to
    ``root/quarantine/batch=<id>``; a replayed batch overwrites its own folders.
    """
    from geoheat.plans.ingest import INGESTED_COLUMNS, parse_trips

    rejected_columns = "file_id bigint, line_no int, trip_id bigint, reason string"

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        parsed = parse_trips(batch.dropDuplicates(["trip_id"]), files).persist()
        good = parsed.where(F.col("reason").isNull()).withColumn("pickup_month", period_of("pickup_ts"))
        earlier = _published_batches(spark, f"{root}/trips", epoch)
        bad = parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "trip_id", "reason")
        if earlier:
            # Anti-joins do not prune partitions by themselves, so the batch's few months are named.
            months = [r["pickup_month"] for r in good.select("pickup_month").distinct().collect()]
            stored = spark.read.schema("trip_id bigint, pickup_month string").option("basePath", f"{root}/trips").parquet(*earlier)
            good = good.join(stored.where(F.col("pickup_month").isin(months)), ["pickup_month", "trip_id"], "left_anti")
            rejected = [path.replace(f"{root}/trips/", f"{root}/quarantine/") for path in earlier]
            bad = bad.join(spark.read.schema(rejected_columns).parquet(*rejected), ["file_id", "line_no", "trip_id"], "left_anti")
        bad.select("file_id", "line_no", "trip_id", "reason").write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={epoch:012d}"
        )
        # The trips folder marks the batch as published, so it is written last.
        good.select(*INGESTED_COLUMNS, "pickup_month").write.mode("overwrite").partitionBy("pickup_month").parquet(
            f"{root}/trips/batch={epoch:012d}"
        )
        parsed.unpersist()

    return _start(trips, root, handle, mode="append", until_done=until_done)


def read_stream_table(spark: SparkSession, root: str, name: str = "trips") -> DataFrame:
    """Rows loaded so far by :func:`ingest_trips_stream` (``trips`` or ``quarantine``)."""
    from geoheat.plans.ingest import INGESTED_COLUMNS, ROWS_SCHEMA

    df = spark.read.schema(ROWS_SCHEMA).option("basePath", f"{root}/{name}").parquet(f"{root}/{name}/batch=*")
    if name == "trips":
        return df.select(*INGESTED_COLUMNS)
    return df.select("file_id", "line_no", "trip_id", "reason")
