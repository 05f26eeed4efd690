"""Feed-quality operators over delivered trip lines: copies, late rows, rejects.

A line delivered twice appears as two identical rows, so de-duplication keys on
``trip_id`` alone; which copy is kept does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.functions.parsing import month_index, parse_point, parse_time, period_index, period_of
from geoheat.grid import CITY_GRID, Grid
from geoheat.operators.cells import cell_index
from geoheat.operators.prepare import add_parsed


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """One row per ``trip_id``, all columns unchanged."""
    return trips.dropDuplicates(["trip_id"])


def with_validation(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Add ``bad_time``, ``bad_point`` and ``off_grid`` flags to every row.

    ``off_grid`` holds for rows with a valid point and time whose map cell lies
    outside the grid's x or y bounds.
    """
    df = add_parsed(trips, {"__pt": parse_point(F.col("pickup_point")), "__ts": parse_time(F.col("pickup_time"))})
    x = cell_index(F.col("__pt.lon"), grid.cell_deg)
    y = cell_index(F.col("__pt.lat"), grid.cell_deg)
    off = ~(x.between(grid.min_x, grid.max_x) & y.between(grid.min_y, grid.max_y))
    return df.withColumns(
        {
            "bad_time": F.col("__ts").isNull(),
            "bad_point": F.col("__pt").isNull(),
            "off_grid": F.col("__ts").isNotNull() & F.col("__pt").isNotNull() & off,
        }
    ).drop("__pt", "__ts")


def quarantine_lines(trips: DataFrame) -> DataFrame:
    """Rejected lines, one per ``(file_id, line_no)``, with the first failing check.

    ``reason`` is ``bad_time`` when the pickup time is invalid, else ``bad_point``.
    """
    checked = with_validation(trips.select("file_id", "line_no", "trip_id", "pickup_time", "pickup_point"))
    rejected = checked.where(F.col("bad_time") | F.col("bad_point")).select(
        "file_id",
        "line_no",
        "trip_id",
        F.when(F.col("bad_time"), "bad_time").otherwise("bad_point").alias("reason"),
    )
    return rejected.dropDuplicates(["file_id", "line_no"])


def validation_report(trips: DataFrame, files: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Per delivered file: lines, distinct trips and counts of each failed check.

    Counted in two steps, per ``(file_id, trip_id)`` and then per file, so the
    distinct count needs no separate pass; files without rows report zeros.
    """
    checked = with_validation(trips.select("file_id", "trip_id", "pickup_time", "pickup_point"), grid)
    per_trip = checked.groupBy("file_id", "trip_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("bad_time").cast("bigint")).alias("bad_time"),
        F.sum(F.col("bad_point").cast("bigint")).alias("bad_point"),
        F.sum(F.col("off_grid").cast("bigint")).alias("off_grid"),
    )
    per_file = per_trip.groupBy("file_id").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("distinct_trips"),
        F.sum("bad_time").alias("bad_time"),
        F.sum("bad_point").alias("bad_point"),
        F.sum("off_grid").alias("off_grid"),
    )
    return files.select("file_id", "file_name", "period").join(per_file, "file_id", "left").select(
        "file_id", "file_name", "period", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "distinct_trips", "bad_time", "bad_point", "off_grid")]
    )


def late_trips(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct trips whose valid pickup month is before their file's period."""
    t = deduplicate_trips(trips.select("trip_id", "file_id", "pickup_time"))
    t = add_parsed(t, {"pickup_ts": parse_time(F.col("pickup_time"))}).where(F.col("pickup_ts").isNotNull())
    joined = t.join(files.select("file_id", F.col("period").alias("file_period")), "file_id")
    late = (period_index(F.col("file_period")) - month_index(F.col("pickup_ts"))).cast("int")
    return (
        joined.select("trip_id", "file_id", period_of("pickup_ts").alias("pickup_period"), "file_period", late.alias("months_late"))
        .where(F.col("months_late") >= 1)
    )
