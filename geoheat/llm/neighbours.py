"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are grown on a bounded sample: each inner node draws two random groups
of its vectors, projects all of them on the line between the groups' centres and
splits at the median. Every vector of the table
is then filed in one leaf of each tree. A query walks all trees through one
priority queue that always opens the node whose splits it passes most clearly,
and visits a fixed number of leaves. Queries and vectors of a leaf meet in one
place, where exact cosines in double precision pick the best; the best of all
leaves are the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.sorted_groups import batches_of, groups

#: Most vectors that the trees are grown on.
SAMPLE = 32_768
TREES = 12
#: Leaves that a query visits over all trees. Data without clusters need a good part of them.
VISITED = 560
#: Vectors in a leaf, as long as the sample is large enough to split so far, and of the sample at least.
LEAF, LEAF_SAMPLE = 64, 6


def _direction(vectors: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """A unit vector between the centres of two groups drawn around random vectors."""
    some = vectors[draw.choice(len(vectors), min(len(vectors), 256), replace=False)]
    a, b = some[0], some[1]
    for _ in range(4):
        nearer = some @ (a - b) > (a + b) @ (a - b) / 2
        if nearer.all() or not nearer.any():
            break
        a, b = some[nearer].mean(axis=0), some[~nearer].mean(axis=0)
    between = a - b if (a != b).any() else draw.normal(size=len(a))
    return between / np.linalg.norm(between)


class Tree:
    """Directions and thresholds of the inner nodes; children below 0 are leaves (``-1 - leaf``)."""

    def __init__(self, vectors: np.ndarray, leaf: int, draw: np.random.Generator):
        directions, thresholds, children = [], [], []
        self.leaves = 0

        def grow(members: np.ndarray) -> int:
            if len(members) > leaf:
                direction = _direction(vectors[members], draw)
                along = vectors[members] @ direction
                middle = float(np.median(along))
                left, right = members[along <= middle], members[along > middle]
                if len(left) and len(right):
                    node = len(directions)
                    directions.append(direction)
                    thresholds.append(middle)
                    children.append([0, 0])
                    children[node] = [grow(left), grow(right)]
                    return node
            self.leaves += 1
            return -self.leaves

        self.root = grow(np.arange(len(vectors)))
        self.directions = np.array(directions, dtype=np.float32).reshape(-1, vectors.shape[1])
        self.thresholds = np.array(thresholds)
        self.children = np.array(children, dtype=np.int64).reshape(-1, 2)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.full(len(vectors), self.root)
        while len(inner := np.nonzero(node >= 0)[0]):
            at = node[inner]
            along = np.einsum("ij,ij->i", vectors[inner], self.directions[at])
            node[inner] = self.children[at, (along > self.thresholds[at]).astype(int)]
        return -1 - node


def visit(forest: list[Tree], vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """The ``(tree, leaf)`` pairs that a query visits, the most promising first."""
    margins = [t.directions @ vector - t.thresholds for t in forest]
    queue = [(0.0, i, t.root) for i, t in enumerate(forest)]
    found = []
    while queue and len(found) < leaves:
        cost, i, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[i][node]
            side = int(margin > 0)
            heapq.heappush(queue, (max(cost, abs(margin)), i, int(forest[i].children[node, 1 - side])))
            node = int(forest[i].children[node, side])
        found.append((i, -1 - node))
    return found


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows that can be compared: finite, not zero, and of the table's usual length."""
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query, by cosine.

    ``queries`` holds rows of the same columns; a row with the query's id is no
    candidate. Returns ``query_id, rank, id, score``, ties to the smaller id. Rows
    whose vector is null, zero, of unusual length or holds a null or non-finite
    number take no part, and neither do rows without an id; rows that repeat an id
    and vector count once. Other columns are ignored.
    """
    rows = usable_vectors(table, id_col, vector_col)
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()["vector"].to_pylist()
    grown_on = np.array(sample, dtype=np.float64).reshape(len(sample), len(sample[0]) if sample else 1)
    grown_on /= np.linalg.norm(grown_on, axis=1, keepdims=True)
    leaf = max(LEAF_SAMPLE, LEAF * len(sample) // max(total, 1))
    forest = [Tree(grown_on, leaf, np.random.default_rng(i)) for i in range(TREES)]
    # Single-precision vectors travel as such; cosines are taken in double precision either way.
    kept_as = np.float32 if table.schema[vector_col].dataType.simpleString() == "array<float>" else np.float64
    schema = pa.schema([("cell", pa.int64()), ("kind", pa.int32()), ("id", pa.int64()), ("vector", pa.binary())])

    def file(kind: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                vectors = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
                unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                if kind:
                    cells = [[(i << 32) + leaf for i, leaf in visit(forest, v, VISITED)] for v in unit]
                else:
                    cells = np.stack([t.leaf_of(unit) + (i << 32) for i, t in enumerate(forest)], axis=1).tolist()
                ids = batch.column(0).to_pylist()
                yield from batches_of(((c, kind, i, v.tobytes()) for i, v, found in zip(ids, vectors.astype(kept_as), cells) for c in found), schema)

        return run

    # Of equal vectors, no query can have more than the first k (and itself) in its result.
    copies = Window.partitionBy("vector").orderBy("id")
    first = rows.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    wanted = usable_vectors(queries, id_col, vector_col).distinct()
    columns = "cell bigint, kind int, id bigint, vector binary"
    met = first.mapInArrow(file(0), columns).unionByName(wanted.mapInArrow(file(1), columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in groups(batches, 1):
            split = next((i for i, m in enumerate(members) if m[1]), len(members))
            if split in (0, len(members)):
                continue
            ids = np.array([m[2] for m in members])
            vectors = np.frombuffer(b"".join(m[3] for m in members), dtype=kept_as).reshape(len(members), -1).astype(np.float64)
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            cosines = np.einsum("ij,kj->ik", vectors[split:], vectors[:split]) / (norms[split:, None] * norms[:split])
            order = np.lexsort((np.broadcast_to(ids[:split], cosines.shape), -cosines))[:, : k + 1]
            found = [np.repeat(ids[split:], order.shape[1]), ids[order].ravel(), np.take_along_axis(cosines, order, axis=1).ravel()]
            other = found[0] != found[1]
            yield pa.RecordBatch.from_arrays([pa.array(c[other]) for c in found], ["query_id", "id", "score"])

    found = met.repartition("cell").sortWithinPartitions("cell", "kind").mapInArrow(search, "query_id bigint, id bigint, score double")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(table, table.where("vec_id % 50 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
