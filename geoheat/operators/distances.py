"""How strongly events cluster at each distance: pair counts from a histogram of map cells.

The number of pairs of events up to a distance apart (Ripley's K) is a sum over
cells of their count times the count of the square of cells around them. Squares
come from a table of summed counts, four look-ups each, so no pairs are formed and
the work after counting depends on the map alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID, Grid


def _summed_counts(cells: DataFrame, grid: Grid, height: int) -> Column:
    """An array over all map cells, column by column: the events in cells no further right or up."""
    number = ((F.col("x") - grid.min_x) * height + F.col("y") - grid.min_y).alias("id")
    size = (grid.max_x - grid.min_x + 1) * height
    every = cells.sparkSession.range(size).join(cells.select(number, "n"), "id", "left").na.fill(0, ["n"])
    every = every.withColumns({"i": F.floor(F.col("id") / height), "j": F.col("id") % height})
    up = every.withColumn("n", F.sum("n").over(Window.partitionBy("i").orderBy("j")))
    right = up.withColumn("n", F.sum("n").over(Window.partitionBy("j").orderBy("i")))
    return right.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "n"))), lambda c: c["n"])).scalar()


def pairs_by_distance(cells: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """``distance, pair_count, ratio`` for every distance between two cells of the map.

    ``cells`` holds ``x, y, n`` with the events of each occupied map cell. Distances
    are the larger of the steps in x and y. ``ratio`` compares the share of event
    pairs at a distance with the share of cell pairs at it: 1 if events were spread
    evenly. Fewer than two events give no rows; a pair count beyond 64 bits is NULL.
    """
    width, height = grid.max_x - grid.min_x + 1, grid.max_y - grid.min_y + 1
    farthest = max(width, height) - 1
    summed = _summed_counts(cells, grid, height)
    near = cells.withColumns({"i": F.col("x") - grid.min_x, "j": F.col("y") - grid.min_y})
    near = near.withColumn("distance", F.explode(F.sequence(F.lit(0), F.lit(farthest))))
    d = F.col("distance")

    def upto(i: Column, j: Column) -> Column:
        return F.when((i >= 0) & (j >= 0), F.get(summed, (i * height + j).cast("int"))).otherwise(0)

    right, top = F.least(F.col("i") + d, F.lit(width - 1)), F.least(F.col("j") + d, F.lit(height - 1))
    left, bottom = F.greatest(F.col("i") - d, F.lit(0)) - 1, F.greatest(F.col("j") - d, F.lit(0)) - 1
    around = upto(right, top) - upto(left, top) - upto(right, bottom) + upto(left, bottom)
    product = F.col("n").cast("decimal(19,0)") * around.cast("decimal(19,0)")
    sums = near.groupBy("distance").agg(F.sum(product).alias("within"), F.sum("n").cast("decimal(19,0)").alias("total"))

    def cell_pairs(side: int) -> Column:
        """Ordered pairs of places on one axis that are at most the distance apart."""
        k = F.least(d, F.lit(side - 1)).cast("bigint")
        return (2 * k + 1) * side - k * (k + 1)

    # An event and itself are no pair: they are what lies nearer than distance 0.
    order = Window.orderBy("distance")
    pairs = (F.col("within") - F.coalesce(F.lag("within").over(order), F.col("total"))) / 2
    cells_apart = cell_pairs(width) * cell_pairs(height)
    cells_apart = cells_apart - F.coalesce(F.lag(cells_apart).over(order), F.lit(0))
    total = F.col("total").cast("double")
    rows = sums.where("total >= 2").select("distance", "total", pairs.alias("pairs"), cells_apart.alias("cells_apart"))
    share = F.col("pairs").cast("double") / (total * (total - 1) / 2)
    return rows.select("distance", F.col("pairs").try_cast("bigint").alias("pair_count"), (share / (F.col("cells_apart") / (width * height) ** 2)).alias("ratio"))
