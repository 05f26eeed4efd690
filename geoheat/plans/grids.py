"""Hot cells on several grids at once, each with its own cell size and bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.grid import grids_lookup
from geoheat.operators import cells as C
from geoheat.operators import gistar as G
from geoheat.operators.prepare import valid_pickups


def hot_cells_on_grids(trips: DataFrame, grids: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` top cells of every grid, as ``grid_name, rank, x, y, z, score``.

    One scan of the trips serves every grid: each valid pickup is binned once
    per grid, and counts, moments and scores are keyed by grid name.
    """
    # Grid definitions are configuration, read once on the driver to build the plan.
    defs = [r.asDict() for r in grids.collect()]
    if not defs:
        return trips.sparkSession.createDataFrame(
            [], "grid_name string, rank int, x bigint, y bigint, z bigint, score double"
        )
    key = F.col("grid_name")
    b = grids_lookup(defs, key)
    pts = valid_pickups(trips.select("trip_id", "pickup_point", "pickup_time"))
    pts = pts.withColumn("grid_name", F.explode(F.array(*[F.lit(d["grid_name"]) for d in defs])))
    cells = C.assign_cells(pts, cell_deg=b.cell_deg)
    counts = C.cell_counts(C.clip_cells(cells, b), keys=("grid_name",))
    scores = G.gi_star_scores(counts, b, keys=("grid_name",))
    top = G.top_cells(scores, k, keys=("grid_name",))
    return top.select("grid_name", F.col("rank").cast("int"), "x", "y", "z", "score")
