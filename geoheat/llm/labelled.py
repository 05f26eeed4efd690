"""Labelled rows for the classifiers: which may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(labels: DataFrame, label_col: str, most: int) -> DataFrame:
    """At most ``most`` rows ``id, label`` of 0/1 labels, drawn by a hash of the id.

    Rows with a null id or label are left out, and of a repeated id one row is
    kept, so the result may always be broadcast.
    """
    rows = labels.select(F.col("doc_id").cast("bigint").alias("id"), F.col(label_col).cast("int").alias("label"))
    rows = rows.where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    return rows.orderBy(F.xxhash64("id"), "id").limit(most)
