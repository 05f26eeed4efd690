"""Connected hotspots: group cells that touch (26-neighbourhood) into clusters.

The clusters are the connected components of the graph whose vertices are the
given cells and whose edges join cells differing by at most 1 on every axis.

Edges come from the same scatter used for block sums: each cell emits its 26
neighbour positions and an equi-join on the position keeps the occupied ones,
so no pair of distant cells is ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators.components import connected_components
from geoheat.operators.gistar import OFFSETS
from geoheat.sources.store import cut_lineage

_POS = ("x", "y", "z")


def _neighbour_edges(cells: DataFrame) -> DataFrame:
    """``(x, y, z, nx, ny, nz)`` for every cell and each touching cell, itself included."""
    offsets = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in OFFSETS]
    )
    probes = cells.select(*_POS, F.inline(offsets)).select(
        *_POS,
        (F.col("x") + F.col("dx")).alias("nx"),
        (F.col("y") + F.col("dy")).alias("ny"),
        (F.col("z") + F.col("dz")).alias("nz"),
    )
    targets = cells.select(F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz"))
    return probes.join(targets, ["nx", "ny", "nz"])


def connected_cells(cells: DataFrame) -> DataFrame:
    """Label each cell with its cluster.

    ``cells`` holds distinct ``x, y, z``. Returns ``x, y, z, cluster_x,
    cluster_y, cluster_z, cluster_size`` where the cluster is named by its
    smallest member in ``(x, y, z)`` order.
    """
    cells = cut_lineage(cells.select(*_POS).distinct())
    neighbours = F.struct(*[F.col(f"n{c}").alias(c) for c in _POS])
    edges = _neighbour_edges(cells).select(F.struct(*_POS).alias("a"), neighbours.alias("b"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        *[F.col(f"node.{c}").alias(c) for c in _POS],
        *[F.col(f"component.{c}").alias(f"cluster_{c}") for c in _POS],
        F.col("cluster_size").cast("bigint"),
    )
