"""What each filter removes, for every order in which the filters could be applied.

Documents fall into one cell per combination of failed filters, and a part of the
corpus is a tensor of such counts with one axis of length two per filter. Every
figure of the audit is a contraction of that tensor: along each axis a step takes
the documents that pass, those that fail, or all. No order is ever run on the
documents themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What a step takes along an axis of length two (0: passes the filter, 1: fails it).
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
#: Measures of a cell: documents, good ones and toxic ones.
_MEASURES = ("documents", "good", "toxic")
_FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_AUDIT = ", ".join(["part string", "filter_order string", "step int", *[f"{f} bigint" for f in _FIGURES]])


def text_failures(text: Column) -> dict[str, Column]:
    """The filters on a text alone, by letter; each is true for a text that fails.

    A: fewer than 100 words; B: under 80 % of the words are different; C: over 10 %
    of the characters are capitals A-Z; D: a character of ``#$%&*|`` occurs.
    """
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", part_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``part, fails, documents, good, toxic``: the documents of each part by the filters they fail.

    ``fails`` has a bit per filter, the first one's being the lowest. To the filters
    on texts comes E, which fails every document whose text a smaller id holds too,
    in any part. Copies of a text are counted together before they meet, so a text
    held by many documents costs each task a row. Null texts are empty, a null part
    is the empty one, rows without an id come after all others, repeated rows count
    each time, and of repeated labels the larger holds.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    fails = F.concat(*[f.cast("int").cast("string") for f in reversed(text_failures(F.col("text")).values())])
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit((1 << 63) - 1)).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"))
    rows = rows.select("id", "part", F.sha2("text", 256).alias("digest"), F.conv(fails, 2, 10).cast("int").alias("fails"))
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    good, toxic = (F.coalesce((F.col(c) == 1).cast("bigint"), F.lit(0)) for c in ("quality", "toxic"))
    labelled = rows.join(known, "id", "left").select(*rows.columns, F.lit(1).alias("documents"), good.alias("good"), toxic.alias("toxic"))

    sums = [F.sum(m).alias(m) for m in _MEASURES]
    by_id = labelled.groupBy("id", "digest", "part", "fails").agg(*sums)
    # Per text and part: all its documents, and those of the smallest id.
    copies = by_id.groupBy("digest", "part", "fails").agg(*sums, F.min(F.struct("id", *_MEASURES)).alias("first"))
    smallest = copies.groupBy("digest").agg(F.min("first.id").alias("smallest"))
    copies = copies.join(smallest, "digest")
    original = F.col("first.id") == F.col("smallest")
    split = F.array(
        F.struct("fails", *[F.when(original, F.col(f"first.{m}")).otherwise(0).alias(m) for m in _MEASURES]),
        F.struct(
            (F.col("fails") + (1 << 4)).alias("fails"), *[(F.col(m) - F.when(original, F.col(f"first.{m}")).otherwise(0)).alias(m) for m in _MEASURES]
        ),
    )
    return copies.select("part", F.inline(split)).groupBy("part", "fails").agg(*sums)


def audit_orders(counts: np.ndarray, filters: str) -> Iterator[tuple]:
    """``order, step, kept, removed, ...`` for every order of the filters.

    ``counts`` is a tensor of integers: measures first, then an axis per filter.
    """
    orders = list(permutations(range(len(filters))))
    measure, order_axis, step_axis = range(len(filters), len(filters) + 3)

    def taken(choose) -> np.ndarray:
        """Contract the tensor for every order and step; ``choose(place, step)`` gives what to take of a filter's axis."""
        operands: list = [counts, [measure, *range(len(filters))]]
        for axis in range(len(filters)):
            chosen = [[choose(order.index(axis), step) for step in range(len(filters))] for order in orders]
            operands += [np.array(chosen), [order_axis, step_axis, axis]]
        return np.einsum(*operands, [order_axis, step_axis, measure], optimize=True)

    removed = taken(lambda place, step: PASS if place < step else FAIL if place == step else ALL)
    kept = taken(lambda place, step: PASS if place <= step else ALL)[..., 0]
    failing = taken(lambda place, step: FAIL if place == step else ALL)[..., 0]
    alone = taken(lambda place, step: FAIL if place == step else PASS)[..., 0]
    shapley = np.zeros(len(filters), dtype=np.int64)
    np.add.at(shapley, np.array(orders), removed[..., 0])
    for i, order in enumerate(orders):
        name = "".join(filters[f] for f in order)
        for step, f in enumerate(order):
            documents, good, toxic = removed[i, step].tolist()
            yield name, step + 1, int(kept[i, step]), documents, int(failing[i, step]) - documents, int(alone[i, step]), good, toxic, int(shapley[f])


def filter_interactions(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Every order and step of the filters for each part, from ``part, fails, documents, good, toxic``.

    Returns ``part, filter_order, step`` and, for that step's filter: documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (they fail it, but an earlier
    filter removed them), ``unique_fails`` (they fail no other filter), good and toxic
    ones lost, and ``shapley``, what the filter removes summed over all orders. An
    empty table gives no rows.
    """

    def audit(part: pa.Table) -> pa.Table:
        cells = part.to_pydict()
        tensor = np.zeros((len(_MEASURES), 1 << len(filters)), dtype=np.int64)
        for i, measure in enumerate(_MEASURES):
            np.add.at(tensor[i], cells["fails"], cells[measure])
        # The first filter has the lowest bit, which varies fastest: axes are turned around.
        tensor = tensor.reshape(len(_MEASURES), *[2] * len(filters)).transpose(0, *range(len(filters), 0, -1))
        rows = [(cells["part"][0], *row) for row in audit_orders(tensor, filters)]
        types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(_FIGURES)]
        names = ["part", "filter_order", "step", *_FIGURES]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return counts.groupBy("part").applyInArrow(audit, _AUDIT)


def filter_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five text filters interact in each language, for all 120 orders."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return filter_interactions(failure_counts(docs, labels))
