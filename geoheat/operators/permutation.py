"""Pseudo p-values for Gi* scores by conditional randomisation.

For each occupied cell *i* and each of ``R`` replicates, the cell keeps its
own count and its ``W − 1`` neighbours are replaced by counts drawn at random
from the other ``n − 1`` grid cells (empty cells count 0). Since the mean,
the spread and ``W`` are fixed for cell *i*, its score orders like the block
sum, so a replicate is "at least as extreme" exactly when its simulated sum
reaches the observed block sum. The pseudo p-value in the direction of the
observed score is ``(1 + #{replicates at least as extreme}) / (R + 1)``.

Draws are uniform without replacement and come from ``xxhash64(seed, cell,
replicate, draw)``, so they are the same on every run and when a lost task is
recomputed. A draw names a grid cell by its index and looks its count up in
the occupied-cell table. That table has at most one row per grid cell, so its
size is bounded by the grid, not the trips; it is broadcast while the grid has
at most ``broadcast_cells`` cells and shuffled on the cell index beyond.
The ``(cell, replicate)`` sums are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID, Grid
from geoheat.operators.gistar import gi_star_scores

BROADCAST_CELLS = 4_000_000


def cell_id(grid: Grid) -> Column:
    """Index of the cell ``x, y, z`` in ``0 .. n − 1``."""
    nx = grid.max_x - grid.min_x + 1
    ny = grid.max_y - grid.min_y + 1
    return ((F.col("z") - grid.min_z) * ny + (F.col("y") - grid.min_y)) * nx + (F.col("x") - grid.min_x)


def _exact_draws(seed: int, n: int, k: Column) -> Column:
    """``k`` distinct cell indices from ``0 .. n − 1`` other than ``cell``.

    Draw *j* picks a rank uniformly among the ``n − 1 − j`` indices not yet
    taken and maps it to that index by stepping over the taken ones in
    ascending order. It costs ``O(k²)`` per replicate and runs interpreted,
    so it only serves the rare replicates that :func:`_draws` cannot finish.
    """
    steps = F.when(k >= 1, F.sequence(F.lit(0), k - 1)).otherwise(F.array().cast("array<int>"))
    picks = F.aggregate(
        steps,
        F.array(F.col("cell")),
        lambda taken, j: F.concat(
            taken,
            F.array(
                F.aggregate(
                    F.array_sort(taken),
                    F.pmod(F.xxhash64(F.lit(seed), F.col("cell"), F.col("r"), j), F.lit(n - 1) - j),
                    lambda v, p: F.when(p <= v, v + 1).otherwise(v),
                )
            ),
        ),
    )
    return F.slice(picks, 2, F.greatest(k, F.lit(0)) + 1)


def _candidates(seed: int, n: int, max_k: int = 26, spare: int = 6) -> Column:
    """Distinct values among ``max_k + spare`` uniform draws over the cells other than ``cell``.

    A fixed-size array of hash expressions, so it compiles with the rest of
    the stage. The first ``k`` distinct values of an independent uniform
    sequence are a uniform sample without replacement.
    """
    cell = F.col("cell")
    draws = []
    for j in range(max_k + spare):
        u = F.pmod(F.xxhash64(F.lit(seed), cell, F.col("r"), F.lit(j)), F.lit(n - 1))
        draws.append(F.when(u >= cell, u + 1).otherwise(u))
    return F.array_distinct(F.array(*draws))


def permutation_pvalues(
    counts: DataFrame,
    grid: Grid = CITY_GRID,
    replicates: int = 99,
    seed: int = 12345,
    broadcast_cells: int = BROADCAST_CELLS,
) -> DataFrame:
    """``x, y, z, score, block_sum, p_high, p_low, p_value`` per occupied cell.

    ``counts`` are occupied-cell counts clipped to ``grid``. ``p_high`` tests
    for a hot spot, ``p_low`` for a cold spot, ``p_value`` is the one in the
    direction of the observed score.
    """
    n = grid.n
    scores = gi_star_scores(counts, grid).withColumn("cell", cell_id(grid))
    lookup = counts.select(cell_id(grid).alias("drawn"), F.col("point_count").alias("drawn_count"))
    if n <= broadcast_cells:
        lookup = F.broadcast(lookup)
    reps = scores.select(
        "cell", "point_count", "weight", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("r")
    ).withColumns({"k": F.greatest(F.col("weight") - 1, F.lit(0)), "cand": _candidates(seed, n)})
    # Replicates whose candidates hold fewer than k distinct cells (only on
    # very small grids) are drawn afresh, with another seed, by the exact method.
    full = reps.where(F.size("cand") >= F.col("k")).select(
        "cell", "point_count", "r", F.explode(F.slice("cand", 1, F.col("k"))).alias("drawn")
    )
    short = reps.where(F.size("cand") < F.col("k")).select(
        "cell", "point_count", "r", F.explode(_exact_draws(seed + 1, n, F.col("k"))).alias("drawn")
    )
    draws = full.unionByName(short)
    sims = (
        draws.join(lookup, "drawn", "left")
        .groupBy("cell", "r")
        .agg(F.sum(F.coalesce("drawn_count", F.lit(0))).alias("drawn_sum"), F.first("point_count").alias("own"))
        .select("cell", (F.col("own") + F.col("drawn_sum")).alias("sim_sum"))
    )
    obs = scores.select("cell", "block_sum")
    tallies = sims.join(obs, "cell").groupBy("cell").agg(
        F.count_if(F.col("sim_sum") >= F.col("block_sum")).alias("at_least"),
        F.count_if(F.col("sim_sum") <= F.col("block_sum")).alias("at_most"),
    )
    out = scores.join(tallies, "cell", "left").select(
        "x",
        "y",
        "z",
        "score",
        "block_sum",
        ((F.coalesce("at_least", F.lit(0)) + 1) / F.lit(replicates + 1)).alias("p_high"),
        ((F.coalesce("at_most", F.lit(0)) + 1) / F.lit(replicates + 1)).alias("p_low"),
    )
    return out.withColumn("p_value", F.when(F.col("score") < 0, F.col("p_low")).otherwise(F.col("p_high")))
