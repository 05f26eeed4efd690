"""Connected components of a graph given as an edge table, in few rounds.

Each round applies two rewrites that keep the components and pull every node
towards the smallest node of its component:

* large star: a node's larger neighbours are linked to the smallest node among
  itself and its neighbours;
* small star: a node and its smaller neighbours are linked to the smallest of
  those neighbours.

The edges turn into one star per component after a number of rounds that grows
with the logarithm of the component size, so long winding components need no
more rounds than compact ones. No node's neighbour list is ever gathered: the
smallest neighbour is a partial aggregate and the rewrites are equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.sources.store import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.where("other > node").join(lowest, "node").select(F.col("other").alias("hi"), F.col("low").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = edges.join(lowest, "hi").where("lo != low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.unionByName(lowest.select("hi", F.col("low").alias("lo")))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Name the component of every node that has an edge.

    ``edges`` holds undirected pairs in columns ``a`` and ``b`` of one orderable
    type; direction, repeats and loops do not matter, and pairs with a null are
    ignored. Returns ``node, component``, the component being its smallest node;
    a node whose only edge is a loop is its own component.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    loops = edges.where("hi = lo")
    stars, signature = edges.where("hi != lo"), None
    while signature != (signature := _signature(stars)):
        stars = cut_lineage(_small_star(_large_star(stars).distinct()).distinct())
    named = stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = stars.unionByName(loops).select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return named.unionByName(roots.join(named.select("node"), "node", "left_anti").distinct())
