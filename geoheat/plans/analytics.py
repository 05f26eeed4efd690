"""Hot-spot analytics beyond the top-50 list: clusters, trends, significance,
forecasts and demand clusters, all over the stored trip table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.functions.parsing import month_index
from geoheat.grid import CITY_GRID, Grid
from geoheat.operators import cells as C
from geoheat.operators import gistar as G
from geoheat.operators.clusters import connected_cells
from geoheat.operators.forecast import forecast_next_day
from geoheat.operators.permutation import permutation_pvalues
from geoheat.operators.prepare import valid_pickups, valid_points
from geoheat.operators.trends import hot_spot_trends
from geoheat.plans.cell_jobs import grid_counts
from geoheat.sources import tables
from geoheat.sources.store import cut_lineage


def hotspot_clusters(scores: DataFrame, z_hot: float = 1.96) -> DataFrame:
    """Hot cells (score ≥ ``z_hot``) with the touching cluster each belongs to."""
    hot = cut_lineage(scores.where(F.col("score") >= z_hot).select("x", "y", "z", "score"))
    labelled = connected_cells(hot.select("x", "y", "z"))
    return hot.join(labelled, ["x", "y", "z"]).select(
        "x", "y", "z", "score", "cluster_x", "cluster_y", "cluster_z", "cluster_size"
    )


def hotspot_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Significant hot cells grouped into connected hotspots across space and days."""
    scores = G.gi_star_scores(grid_counts(tables.trips(spark, tables_dir)))
    return hotspot_clusters(scores)


def cluster_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hotspot cluster: its smallest cell, size, span in days and peak score."""
    cluster = ["cluster_x", "cluster_y", "cluster_z", "cluster_size"]
    return hotspot_clusters_job(spark, tables_dir).groupBy(*cluster).agg(
        (F.max("z") - F.min("z") + 1).alias("span_days"), F.max("score").alias("peak_score")
    )


def gi_star_permutation_pvalues_job(spark: SparkSession, tables_dir: str, replicates: int = 99) -> DataFrame:
    """Pseudo p-values of every occupied cell's score from ``replicates`` randomisations."""
    return permutation_pvalues(grid_counts(tables.trips(spark, tables_dir)), CITY_GRID, replicates)


def monthly_cube(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Gi* of every ``(x, y, month)`` bin of the map area, from the first month with pickups to the last.

    The cube's time axis ``t`` counts months from 1, so a bin's neighbourhood
    spans the adjacent months, and every bin, empty ones included, is scored.
    """
    pts = valid_pickups(trips.select("pickup_point", "pickup_time"))
    months = C.cell_counts(
        C.assign_cells(pts.where(C.envelope_filter(grid)), grid, month_index(F.col("pickup_ts")))
    )
    months = cut_lineage(C.clip_cells(months, grid, with_z=False))
    first, last = months.agg(F.coalesce(F.min("z"), F.lit(1)), F.coalesce(F.max("z"), F.lit(1))).first()
    cube_grid = Grid(grid.cell_deg, grid.min_x, grid.max_x, grid.min_y, grid.max_y, 1, last - first + 1)
    counts = C.clip_cells(months.withColumn("z", F.col("z") - first + 1), cube_grid)
    scores = G.gi_star_all_cells(counts.select("x", "y", "z", "point_count"), cube_grid)
    return scores.select("x", "y", F.col("z").alias("t"), "point_count", "score")


def emerging_hot_spots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend pattern of each map cell's monthly hot-spot scores (only cells with pickups)."""
    cube = monthly_cube(tables.trips(spark, tables_dir))
    busy = cube.groupBy("x", "y").agg(F.sum("point_count").alias("pickups")).where("pickups > 0")
    return hot_spot_trends(cube).join(busy, ["x", "y"]).select(
        "x", "y", "pickups", "steps", "hot_steps", "last_score", "trend_z", "trend_p", "pattern"
    )


def cell_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day pickups per map cell, forecast from the daily counts up to the last day."""
    pts = valid_pickups(tables.trips(spark, tables_dir).select("pickup_point", "pickup_time"))
    return forecast_next_day(C.daily_cell_counts(pts))


def pickup_kmeans(points: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """``cluster, center_lon, center_lat, point_count, mean_distance`` of k-means on ``lon, lat``.

    Spark ML's k-means (k-means|| initialisation) runs distributed: each
    iteration is one pass that sums points per nearest centre, so only the k
    centres travel to the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(points.select("lon", "lat"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vec)
    centres = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_lon double, center_lat double",
    )
    assigned = model.transform(vec).select("cluster", "lon", "lat")
    stats = assigned.join(F.broadcast(centres), "cluster").groupBy("cluster", "center_lon", "center_lat").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.avg(F.hypot(F.col("lon") - F.col("center_lon"), F.col("lat") - F.col("center_lat"))).alias("mean_distance"),
    )
    return stats.select("cluster", "center_lon", "center_lat", "point_count", "mean_distance")


def pickup_kmeans_job(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """Demand clusters of all valid pickup positions."""
    pts = valid_points(tables.trips(spark, tables_dir).select("pickup_point")).select("lon", "lat")
    return pickup_kmeans(pts, k)
