"""What happens in a map cell as time goes on: the next pickup after a moment, and trips under way.

A busy cell may hold a large share of all trips, so no cell is worked through as a
whole: its events are cut into hours, each hour is sorted on its own, and what one
hour needs to know of the others comes from a table with a row per cell and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID, Grid
from geoheat.operators.flows import add_map_cell
from geoheat.operators.prepare import staged_parse, valid_points


def _by_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))


def _events(trips: DataFrame, end: str, grid: Grid) -> DataFrame:
    """``trip_id, x, y, at``: valid pickups or drop-offs (``end``) in a map cell, one per trip."""
    placed = add_map_cell(trips.select("trip_id", f"{end}_point", f"{end}_time"), f"{end}_point", "at", grid)
    timed = staged_parse(placed, time_col=f"{end}_time").where(F.col("pickup_ts").isNotNull())
    return timed.select("trip_id", F.col("at_x").alias("x"), F.col("at_y").alias("y"), F.col("pickup_ts").alias("at")).dropDuplicates(["trip_id"])


def _seconds(start: Column, end: Column) -> Column:
    """Wall-clock seconds from one time to another."""
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double")


def next_pickups(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """For every drop-off, the next pickup of another trip in the same map cell.

    Returns ``trip_id, x, y, next_trip_id, wait_seconds``, the last two NULL when no
    pickup follows. A pickup at the moment of the drop-off counts, and of several at
    one time that of the smallest trip. Trips without a valid drop-off on the map
    have no row.
    """
    nothing = F.lit(None).cast("struct<at: timestamp_ntz, trip_id: bigint>")
    pickups = _events(trips, "pickup", grid).select("*", F.struct("at", "trip_id").alias("pickup"))
    events = _by_hour(pickups.unionByName(_events(trips, "dropoff", grid).select("*", nothing.alias("pickup"))))

    # From the end of the hour backwards, the last pickup seen is the next one in time.
    backwards = Window.partitionBy("x", "y", "hour").orderBy(F.desc("at"), F.col("pickup").isNull(), F.desc("trip_id"))
    seen = F.last("pickup", ignorenulls=True)
    second = seen.over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    both = events.withColumn("second", second).withColumn("pair", F.when(F.col("pickup").isNotNull(), F.struct("pickup", "second")))
    within = both.withColumn("next", F.last("pair", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # The first two pickups of all later hours; two are enough, since only a trip's own pickup is passed over.
    hours = both.groupBy("x", "y", "hour").agg(F.min("pair").alias("first"))
    later = Window.partitionBy("x", "y").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("after", F.last("first.pickup", ignorenulls=True).over(later))
    second_or_after = F.coalesce("first.second", "after")
    hours = hours.withColumn("pair", F.when(F.col("first").isNotNull(), F.struct(F.col("first.pickup").alias("pickup"), second_or_after.alias("second"))))
    hours = hours.select("x", "y", "hour", F.last("pair", ignorenulls=True).over(later).alias("later"))

    dropoffs = within.where(F.col("pickup").isNull()).join(hours, ["x", "y", "hour"])
    following = F.array("next.pickup", "next.second", "later.pickup", "later.second")
    others = F.filter(following, lambda p: p.isNotNull() & (p["trip_id"] != F.col("trip_id")))
    found = dropoffs.withColumn("found", F.get(others, F.lit(0)))
    return found.select("trip_id", "x", "y", F.col("found.trip_id").alias("next_trip_id"), _seconds(F.col("at"), F.col("found.at")).alias("wait_seconds"))


def peak_running_trips(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """The most trips from each pickup cell that are under way at once, and the first moment with so many.

    Returns ``x, y, peak_trips, peak_at``. A trip runs from its pickup up to, but not
    at, its drop-off; trips that do not end after they start are left out, and each
    trip counts once wherever it ends.
    """
    placed = add_map_cell(trips.select("trip_id", "pickup_point", "pickup_time", "dropoff_time"), "pickup_point", "at", grid)
    started = staged_parse(placed, time_col="pickup_time").withColumnRenamed("pickup_ts", "started")
    timed = staged_parse(started, time_col="dropoff_time").where("pickup_ts > started").dropDuplicates(["trip_id"])
    turns = F.array(F.struct(F.col("started").alias("at"), F.lit(1).alias("change")), F.struct(F.col("pickup_ts").alias("at"), F.lit(-1).alias("change")))
    # What starts and ends at one moment is summed first, so that no moment between them counts.
    changes = timed.select(F.col("at_x").alias("x"), F.col("at_y").alias("y"), F.inline(turns)).groupBy("x", "y", "at").agg(F.sum("change").alias("change"))
    changes = _by_hour(changes)

    earlier = Window.partitionBy("x", "y").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("x", "y", "hour").agg(F.sum("change").alias("change"))
    hours = hours.select("x", "y", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("x", "y", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("running", F.sum("change").over(within)).join(hours, ["x", "y", "hour"])
    peak = F.min(F.struct((-F.col("running") - F.col("before")).alias("trips"), "at"))
    return running.groupBy("x", "y").agg(peak.alias("peak")).select("x", "y", (-F.col("peak.trips")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def adaptive_cells(trips: DataFrame, most: int = 1000, side: float = 0.64, levels: int = 10, grid: Grid = CITY_GRID) -> DataFrame:
    """Map cells that are cut into four until each holds at most ``most`` pickups.

    Returns ``level, x, y, point_count``; cells of level ``k`` have the side
    ``side / 2^k``, and those of the last level stay whatever they hold. Rows are
    counted once, in the smallest cells; larger ones are sums of these.
    """
    points = valid_points(trips.select("pickup_point"))
    on_map = F.floor(F.col("lon") / grid.cell_deg).between(grid.min_x, grid.max_x) & F.floor(F.col("lat") / grid.cell_deg).between(grid.min_y, grid.max_y)
    # Sides are halved exactly, so the cell of a coarser level is a shift of the finest one's number.
    finest = [F.floor(F.col(c) / (side / (1 << levels))).alias(a) for c, a in (("lon", "x"), ("lat", "y"))]
    counts = points.where(on_map).groupBy(*finest).agg(F.count(F.lit(1)).alias("point_count"))
    cells = counts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    cells = cells.select("level", *[F.expr(f"shiftright({a}, {levels} - level)").alias(a) for a in ("x", "y")], "point_count")
    cells = cells.groupBy("level", "x", "y").agg(F.sum("point_count").alias("point_count"))
    crowded = cells.where(F.col("point_count") > most).select((F.col("level") + 1).alias("level"), F.col("x").alias("px"), F.col("y").alias("py"))
    parts = cells.withColumns({"px": F.shiftright("x", 1), "py": F.shiftright("y", 1)})
    open_cells = parts.join(crowded, ["level", "px", "py"], "left_semi").unionByName(parts.where("level = 0"))
    return open_cells.where((F.col("point_count") <= most) | (F.col("level") == levels)).select("level", "x", "y", "point_count")
