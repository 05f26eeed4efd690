"""Getis-Ord Gi* hot-spot statistics over a sparse table of cell counts.

Inputs are cell counts ``(keys..., x, y, z, point_count)`` with one row per
occupied cell, as built by :func:`geoheat.operators.cells.cell_counts`. The
count table is bounded by the number of grid cells, whatever the trip volume.

The 3×3×3 neighbourhood sum is a *scatter aggregate*: every occupied cell sends
its count to its 27 neighbours, and a ``groupBy`` on the target adds them up.
That is 27 rows per occupied cell into a map-side-combined hash aggregate,
instead of a band self-join that compares every pair of cells.

Global moments are computed over all ``n`` cells, empty ones included: ``Σc``
and ``Σc²`` come from one aggregate over the occupied cells, and the zeros
contribute nothing to either. Without group keys they enter the scoring
projection as one scalar subquery; with keys, as a join on the keys against a
table of one row per group.

Two scores are offered. ``standard`` is the published Gi* (Ord and Getis, 1995)
with binary weights over the block inside the grid, the cell itself included:
``(S − mean·W) / (sd · sqrt((n·W − W²) / (n − 1)))``. ``legacy`` reproduces an
older implementation: its weight is 26, 17 or 11 depending only on the west
face and the last day, and its denominator divides only ``W²`` by ``n − 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoheat.functions.stats import two_sided_normal_p
from geoheat.grid import CITY_GRID, Grid, GridBounds

OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]

def score_order() -> list[Column]:
    """Highest score first, NULL scores last, ties by ``x, y, z`` ascending."""
    return [F.col("score").desc_nulls_last(), F.col("x").asc(), F.col("y").asc(), F.col("z").asc()]


def _bounds(grid: Grid | GridBounds) -> GridBounds:
    return grid.bounds() if isinstance(grid, Grid) else grid


def _offsets() -> Column:
    return F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in OFFSETS]
    )


def neighbourhood_sums(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per occupied cell: its own count and the sum over its 3×3×3 block.

    Empty cells get no row even when their neighbours are busy.
    """
    scattered = counts.select(*keys, "x", "y", "z", "point_count", F.inline(_offsets())).select(
        *keys,
        (F.col("x") + F.col("dx")).alias("x"),
        (F.col("y") + F.col("dy")).alias("y"),
        (F.col("z") + F.col("dz")).alias("z"),
        "point_count",
        ((F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dz") == 0)).alias("own"),
    )
    return (
        scattered.groupBy(*keys, "x", "y", "z")
        .agg(
            F.max(F.when(F.col("own"), F.col("point_count"))).alias("own_count"),
            F.sum("point_count").alias("block_sum"),
        )
        .where(F.col("own_count").isNotNull())
        .select(*keys, "x", "y", "z", F.col("own_count").alias("point_count"), "block_sum")
    )


def neighbour_pairs(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Every ordered pair of occupied cells within one step on each axis.

    A cell pairs with itself; the grid does not wrap. ``neighbour_count`` is the
    second cell's count. Built as an equi-join on the shifted indices.
    """
    left = counts.select(*keys, "x", "y", "z", F.inline(_offsets())).select(
        *keys,
        "x",
        "y",
        "z",
        (F.col("x") + F.col("dx")).alias("nx"),
        (F.col("y") + F.col("dy")).alias("ny"),
        (F.col("z") + F.col("dz")).alias("nz"),
    )
    right = counts.select(
        *keys,
        F.col("x").alias("nx"),
        F.col("y").alias("ny"),
        F.col("z").alias("nz"),
        F.col("point_count").alias("neighbour_count"),
    )
    return left.join(right, [*keys, "nx", "ny", "nz"]).select(
        *keys, "x", "y", "z", "nx", "ny", "nz", "neighbour_count"
    )


def _axis_span(v: Column, lo: Column, hi: Column) -> Column:
    return F.least(v + 1, hi) - F.greatest(v - 1, lo) + 1


def weight_column(grid: Grid | GridBounds = CITY_GRID, variant: str = "standard") -> Column:
    """Neighbourhood weight W of the cell in the current row."""
    b = _bounds(grid)
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    if variant == "standard":
        w = _axis_span(x, b.min_x, b.max_x) * _axis_span(y, b.min_y, b.max_y) * _axis_span(z, b.min_z, b.max_z)
    elif variant == "legacy":
        west, last_day = x == b.min_x, z == b.max_z
        w = F.when(west & last_day, 11).when(west | last_day, 17).otherwise(26)
    else:
        raise ValueError(f"unknown variant {variant!r}")
    return w.cast("int")


def neighbour_weights(cells: DataFrame, grid: Grid | GridBounds = CITY_GRID, variant: str = "standard") -> DataFrame:
    """Add ``weight``: grid cells in the 3×3×3 block (27 inside, 8 at a corner)."""
    return cells.withColumn("weight", weight_column(grid, variant))


def _moment_columns(counts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    c = F.col("point_count").cast("bigint")
    return counts.groupBy(*keys).agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(c * c), F.lit(0)).cast("bigint").alias("sum_sq"),
    )


def _mean_sd(total: Column, sum_sq: Column, n: Column) -> tuple[Column, Column]:
    mean = total / n
    sd = F.sqrt(F.greatest(sum_sq / n - mean * mean, F.lit(0.0)))
    return mean, sd


def grid_moments(counts: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """One row: ``n, total = Σc, sum_sq = Σc², mean, sd`` over all grid cells.

    Empty input gives zeros. ``Σc²`` is exact in 64 bits.
    """
    m = _moment_columns(counts, ())
    n = F.lit(grid.n).cast("bigint")
    mean, sd = _mean_sd(F.col("total"), F.col("sum_sq"), n)
    return m.select(n.alias("n"), "total", "sum_sq", mean.alias("mean"), sd.alias("sd"))


def score_column(S: Column, W: Column, mean: Column, sd: Column, n: Column, variant: str = "standard") -> Column:
    """Gi* score; NULL when its denominator is zero."""
    if variant == "standard":
        spread = F.try_divide(n * W - W * W, n - 1)
    elif variant == "legacy":
        spread = n * W - F.try_divide(W * W, n - 1)
    else:
        raise ValueError(f"unknown variant {variant!r}")
    den = sd * F.sqrt(spread)
    return F.when(den != 0, (S - mean * W) / den)


def gi_star_scores(
    counts: DataFrame,
    grid: Grid | GridBounds = CITY_GRID,
    variant: str = "standard",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Score every occupied cell: ``x, y, z, point_count, block_sum, weight, score``.

    ``counts`` must already be clipped to the grid. With ``keys``, every key
    group is its own data set with its own moments (for example one per month).
    """
    b = _bounds(grid)
    sums = neighbour_weights(neighbourhood_sums(counts, keys), b, variant)
    if keys:
        moments = _moment_columns(counts, keys)
        scored = sums.join(moments, list(keys))
        total, sum_sq = F.col("total"), F.col("sum_sq")
    else:
        m = _moment_columns(counts, ()).select(F.struct("total", "sum_sq").alias("m")).scalar()
        total, sum_sq = m["total"], m["sum_sq"]
    n = b.n.cast("bigint")
    mean, sd = _mean_sd(total, sum_sq, n)
    score = score_column(F.col("block_sum"), F.col("weight"), mean, sd, n, variant)
    return (scored if keys else sums).select(
        *keys, "x", "y", "z", "point_count", "block_sum", "weight", score.alias("score")
    )


def gi_star_all_cells(counts: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Score every grid cell, empty ones included (``n`` rows).

    The grid is generated with ``spark.range`` and decoded into ``x, y, z``;
    block sums come from the same scatter aggregate, kept for every target.
    """
    spark = counts.sparkSession
    nx, ny = grid.max_x - grid.min_x + 1, grid.max_y - grid.min_y + 1
    cells = spark.range(grid.n).select(
        (F.col("id") % nx + grid.min_x).alias("x"),
        (F.floor(F.col("id") / nx) % ny + grid.min_y).alias("y"),
        (F.floor(F.col("id") / (nx * ny)) + grid.min_z).alias("z"),
    )
    scattered = counts.select("x", "y", "z", "point_count", F.inline(_offsets())).select(
        (F.col("x") + F.col("dx")).alias("x"),
        (F.col("y") + F.col("dy")).alias("y"),
        (F.col("z") + F.col("dz")).alias("z"),
        F.when((F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dz") == 0), F.col("point_count")).alias("own"),
        "point_count",
    )
    sums = scattered.groupBy("x", "y", "z").agg(
        F.max("own").alias("own_count"), F.sum("point_count").alias("block_sum")
    )
    m = _moment_columns(counts, ()).select(F.struct("total", "sum_sq").alias("m")).scalar()
    n = F.lit(grid.n).cast("bigint")
    mean, sd = _mean_sd(m["total"], m["sum_sq"], n)
    out = cells.join(sums, ["x", "y", "z"], "left").select(
        "x",
        "y",
        "z",
        F.coalesce("own_count", F.lit(0)).cast("bigint").alias("point_count"),
        F.coalesce("block_sum", F.lit(0)).cast("bigint").alias("block_sum"),
        weight_column(grid).alias("weight"),
    )
    return out.withColumn("score", score_column(F.col("block_sum"), F.col("weight"), mean, sd, n))


def top_cells(
    scores: DataFrame,
    k: int | None = 50,
    keys: tuple[str, ...] = (),
    with_rank: bool = True,
    lowest: bool = False,
) -> DataFrame:
    """The ``k`` best-scoring cells (per key group), ties broken by ``x, y, z``.

    Highest scores first with NULL scores last; with ``lowest=True`` the lowest
    non-NULL scores first. ``k=None`` keeps every cell, ranked.
    """
    if lowest:
        scores = scores.where(F.col("score").isNotNull())
        order = [F.col("score").asc(), F.col("x").asc(), F.col("y").asc(), F.col("z").asc()]
    else:
        order = score_order()
    if keys:
        w = Window.partitionBy(*keys).orderBy(*order)
        ranked = scores.withColumn("rank", F.row_number().over(w))
        if k is not None:
            ranked = ranked.where(F.col("rank") <= k)
        return ranked if with_rank else ranked.drop("rank")
    top = scores.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    if with_rank:
        top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return top


def significant_cells(scores: DataFrame, z_critical: float = 1.96) -> DataFrame:
    """Cells whose score is significant at the two-sided level of ``z_critical``."""
    return scores.where(F.abs("score") >= z_critical).select(
        "x",
        "y",
        "z",
        "score",
        two_sided_normal_p(F.col("score")).alias("p_value"),
        F.when(F.col("score") > 0, "hot").otherwise("cold").alias("kind"),
    )
