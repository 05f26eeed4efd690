"""Hot-cell jobs over the stored trip table: parse, bin, count and score.

Each job takes a SparkSession and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller acts on it. Each ``*_SQL``
constant states the same result in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID, DAY_OF_YEAR_GRID, WEEK_GRID, Grid
from geoheat.operators import cells as C
from geoheat.operators import gistar as G
from geoheat.operators.autocorrelation import morans_i
from geoheat.operators.prepare import extract_points, pickup_calendar, valid_pickups
from geoheat.plans import sql_rules as R
from geoheat.sources import tables


def pickup_cells(
    trips: DataFrame,
    grid: Grid = CITY_GRID,
    time_axis: str | Column = "day_of_month",
    point_col: str = "pickup_point",
    time_col: str = "pickup_time",
    strict: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Valid pickups (point and time) binned into ``grid`` and clipped to it.

    ``keep`` names further trip columns to carry along.
    """
    pts = valid_pickups(trips.select("trip_id", point_col, time_col, *keep), point_col, time_col, strict=strict)
    return C.clip_cells(C.assign_cells(pts, grid, time_axis), grid)


def grid_counts(trips: DataFrame, grid: Grid = CITY_GRID, **kw) -> DataFrame:
    return C.cell_counts(pickup_cells(trips, grid, **kw))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid_counts(tables.trips(spark, tables_dir))


def _scores(spark: SparkSession, tables_dir: str, variant: str = "standard") -> DataFrame:
    return G.gi_star_scores(_counts(spark, tables_dir), CITY_GRID, variant)


# ---------------------------------------------------------------- parsing


def extract_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with its raw pickup text and parsed lon, lat."""
    t = tables.trips(spark, tables_dir).select("trip_id", "pickup_point")
    return extract_points(t).select("trip_id", "pickup_point", "lon", "lat")


EXTRACT_POINTS_SQL = f"""
WITH {R.PARSED_TRIPS.strip()}
SELECT trip_id, pickup_point,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END AS lon,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END AS lat
FROM parsed"""


def pickup_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip row with its parsed pickup time, day of month and day of year."""
    t = tables.trips(spark, tables_dir).select("trip_id", "pickup_time")
    return pickup_calendar(t).select("trip_id", "pickup_time", "pickup_ts", "day_of_month", "day_of_year")


PICKUP_CALENDAR_SQL = f"""
WITH {R.PARSED_TRIPS.strip()}
SELECT trip_id, pickup_time, pickup_ts, CAST(day(pickup_ts) AS INTEGER) AS day_of_month,
       CAST(dayofyear(pickup_ts) AS INTEGER) AS day_of_year
FROM parsed"""


def assign_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell indices of every trip row with a valid point and time, unclipped."""
    t = tables.trips(spark, tables_dir).select("trip_id", "pickup_point", "pickup_time")
    return C.assign_cells(valid_pickups(t)).select("trip_id", "x", "y", "z")


ASSIGN_CELLS_SQL = f"""
WITH {R.CLIPPED.strip()}
SELECT trip_id, x, y, z FROM binned"""


def clip_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of valid trip rows that fall inside the analysis grid."""
    return pickup_cells(tables.trips(spark, tables_dir)).select("trip_id", "x", "y", "z")


CLIP_CELLS_SQL = f"""
WITH {R.CLIPPED.strip()}
SELECT trip_id, x, y, z FROM clipped"""


# ---------------------------------------------------------------- counts


def cell_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per occupied grid cell."""
    return _counts(spark, tables_dir)


CELL_COUNTS_SQL = f"""
WITH {R.CLIPPED.strip()}
SELECT x, y, z, point_count FROM counts"""


def sort_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cell counts in grid order (z, then y, then x)."""
    return C.sort_cells(_counts(spark, tables_dir))


SORT_CELLS_SQL = CELL_COUNTS_SQL + "\nORDER BY z, y, x"


def daily_cell_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per (calendar date, x, y) on the grid's map area."""
    t = tables.trips(spark, tables_dir).select("trip_id", "pickup_point", "pickup_time")
    return C.daily_cell_counts(valid_pickups(t)).select("pickup_date", "x", "y", "point_count")


DAILY_CELL_COUNTS_SQL = f"""
WITH {R.CLIPPED.strip().replace("CAST(day(pickup_ts) AS BIGINT) AS z", "CAST(day(pickup_ts) AS BIGINT) AS z, CAST(pickup_ts AS DATE) AS pickup_date")}
SELECT pickup_date, x, y, count(*)::BIGINT AS point_count FROM binned
WHERE x BETWEEN {R.G.min_x} AND {R.G.max_x} AND y BETWEEN {R.G.min_y} AND {R.G.max_y}
GROUP BY pickup_date, x, y"""


# ---------------------------------------------------------------- Gi* pieces


def neighbour_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of occupied cells within one step on every axis."""
    return G.neighbour_pairs(_counts(spark, tables_dir))


NEIGHBOUR_PAIRS_SQL = f"""
WITH {R.CLIPPED.strip()}
SELECT a.x, a.y, a.z, b.x AS nx, b.y AS ny, b.z AS nz, b.point_count AS neighbour_count
FROM counts a JOIN counts b
  ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
 AND b.z BETWEEN a.z - 1 AND a.z + 1"""


def grid_moments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, Σc, Σc², mean and sd over all grid cells."""
    return G.grid_moments(_counts(spark, tables_dir))


GRID_MOMENTS_SQL = f"""
WITH {R.CLIPPED.strip()},
{R.MOMENTS.strip()}
SELECT n, total, sum_sq, mean, sd FROM stats"""


def neighbourhood_sums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied cell, the pickups in its 3×3×3 block."""
    return G.neighbourhood_sums(_counts(spark, tables_dir))


NEIGHBOURHOOD_SUMS_SQL = f"""
WITH {R.CLIPPED.strip()},
{R.BLOCKS.strip()}
SELECT x, y, z, point_count, block_sum FROM blocks"""


def neighbour_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied cell, the grid cells in its block (27 inside, 8 at a corner)."""
    return G.neighbour_weights(_counts(spark, tables_dir).select("x", "y", "z"))


NEIGHBOUR_WEIGHTS_SQL = f"""
WITH {R.CLIPPED.strip()}
SELECT x, y, z, {R.weight_sql()} AS weight FROM counts"""


def neighbour_weights_legacy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied cell, the weight of the older implementation (26, 17 or 11)."""
    return G.neighbour_weights(_counts(spark, tables_dir).select("x", "y", "z"), variant="legacy")


NEIGHBOUR_WEIGHTS_LEGACY_SQL = f"""
WITH {R.CLIPPED.strip()}
SELECT x, y, z, {R.weight_sql('legacy')} AS weight FROM counts"""


def gi_star_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* score of every occupied cell."""
    return _scores(spark, tables_dir)


GI_STAR_SCORES_SQL = f"""
WITH {R.scores().strip()}
SELECT * FROM scores"""


def gi_star_scores_legacy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every occupied cell as the older implementation computes it."""
    return _scores(spark, tables_dir, "legacy")


GI_STAR_SCORES_LEGACY_SQL = f"""
WITH {R.scores('legacy').strip()}
SELECT * FROM scores"""


def top_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 highest-scoring cells with their rank."""
    top = G.top_cells(_scores(spark, tables_dir), 50)
    return top.select(F.col("rank").cast("int"), "x", "y", "z", "score")


TOP_CELLS_SQL = f"""
WITH {R.scores().strip()}
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, x, y, z) AS INTEGER) AS rank,
       x, y, z, score
FROM scores ORDER BY score DESC NULLS LAST, x, y, z LIMIT 50"""


def _top(scores: DataFrame, k: int = 50) -> DataFrame:
    return G.top_cells(scores, k, with_rank=False).select("x", "y", "z", "score")


def hot_cells_with_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 top cells and their Gi* scores, best first."""
    return _top(_scores(spark, tables_dir))


HOT_CELLS_WITH_SCORE_SQL = f"""
WITH {R.scores().strip()}
SELECT x, y, z, score FROM scores ORDER BY score DESC NULLS LAST, x, y, z LIMIT 50"""


def hot_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 top cells, best first, without scores."""
    return _top(_scores(spark, tables_dir)).select("x", "y", "z")


HOT_CELLS_SQL = f"""
WITH {R.scores().strip()}
SELECT x, y, z FROM scores ORDER BY score DESC NULLS LAST, x, y, z LIMIT 50"""


def hot_cells_legacy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 top cells under the older score, best first, with scores."""
    return _top(_scores(spark, tables_dir, "legacy"))


HOT_CELLS_LEGACY_SQL = f"""
WITH {R.scores('legacy').strip()}
SELECT x, y, z, score FROM scores ORDER BY score DESC NULLS LAST, x, y, z LIMIT 50"""


def cold_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 occupied cells with the lowest scores, lowest first."""
    return G.top_cells(_scores(spark, tables_dir), 50, with_rank=False, lowest=True).select(
        "x", "y", "z", "score"
    )


COLD_CELLS_SQL = f"""
WITH {R.scores().strip()}
SELECT x, y, z, score FROM scores WHERE score IS NOT NULL ORDER BY score, x, y, z LIMIT 50"""


def significant_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied cells significant at the 5% level, with p-value and kind."""
    return G.significant_cells(_scores(spark, tables_dir))


def gi_star_all_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* of every grid cell, empty ones included."""
    return G.gi_star_all_cells(_counts(spark, tables_dir))


def dropoff_hot_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 top cells of drop-offs."""
    t = tables.trips(spark, tables_dir)
    counts = grid_counts(t, point_col="dropoff_point", time_col="dropoff_time")
    return _top(G.gi_star_scores(counts))


DROPOFF_HOT_CELLS_SQL = (
    f"""
WITH {R.scores().strip()}
SELECT x, y, z, score FROM scores ORDER BY score DESC NULLS LAST, x, y, z LIMIT 50"""
    .replace(R.lon_of("pickup_point"), R.lon_of("dropoff_point"))
    .replace(R.lat_of("pickup_point"), R.lat_of("dropoff_point"))
    .replace(R.time_of("pickup_time"), R.time_of("dropoff_time"))
)


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Pickups per month (``period``, YYYY-MM) and occupied grid cell."""
    pts = valid_pickups(trips.select("trip_id", "pickup_point", "pickup_time"))
    cells = C.clip_cells(C.assign_cells(pts.withColumn("period", F.date_format("pickup_ts", "yyyy-MM"))))
    return C.cell_counts(cells, keys=("period",))


def clustering_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moran's I of the pickups of each month: how strongly they cluster over the whole grid."""
    return morans_i(monthly_counts(tables.trips(spark, tables_dir)), CITY_GRID, keys=("period",))


def hot_cells_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 top cells of each pickup month, each month its own data set."""
    counts = monthly_counts(tables.trips(spark, tables_dir))
    scores = G.gi_star_scores(counts, keys=("period",))
    top = G.top_cells(scores, 50, keys=("period",))
    return top.select("period", F.col("rank").cast("int"), "x", "y", "z", "score")


def hot_cells_by_day_of_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 top cells on a grid whose time axis is the day of the year."""
    counts = grid_counts(tables.trips(spark, tables_dir), DAY_OF_YEAR_GRID, time_axis="day_of_year")
    top = G.top_cells(G.gi_star_scores(counts, DAY_OF_YEAR_GRID), 50)
    return top.select(F.col("rank").cast("int"), "x", "y", "z", "score")


def hot_cells_by_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 top cells on a grid whose time axis is the week of the year, years folded together."""
    week = F.floor((F.dayofyear("pickup_ts") - 1) / 7) + 1
    counts = grid_counts(tables.trips(spark, tables_dir), WEEK_GRID, time_axis=week)
    top = G.top_cells(G.gi_star_scores(counts, WEEK_GRID), 50)
    return top.select(F.col("rank").cast("int"), "x", "y", "z", "score")


def hot_cells_on_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 top cells of every grid in the grid table."""
    from geoheat.plans.grids import hot_cells_on_grids

    return hot_cells_on_grids(tables.trips(spark, tables_dir), tables.grids(spark, tables_dir))


def approx_cell_count_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the per-cell counts (relative rank error 1e-4)."""
    qs = [0.5, 0.9, 0.99, 0.999]
    counts = _counts(spark, tables_dir)
    approx = counts.agg(F.percentile_approx("point_count", qs, 10000).alias("v"))
    return approx.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("point_count")))
    ).select(F.col("quantile").cast("double"), F.col("point_count").cast("bigint"))
