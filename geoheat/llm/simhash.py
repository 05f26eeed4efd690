"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A document's fingerprint sets each of 64 bits that is set in over half the
hashes of its word shingles. Two documents are linked when their fingerprints
differ in at most ``max_bits`` bits, and linked documents form components.

Distinct fingerprints are compared, never documents, so exact copies cost one
entry however many there are. Each fingerprint carries a pivot table row: its
Hamming distances to fixed reference fingerprints. The bits are cut into
``max_bits + 2`` bands; differing bits touch at most ``max_bits`` of them, so
linked fingerprints agree in two whole bands and meet in a bucket keyed by
these. A pair that meets is discarded when any pivot coordinate differs by more
than ``max_bits`` (triangle inequality), and the exact distance decides on the
survivors.

Buckets that hold a crowd of fingerprints (thousands of near copies) are not
paired. Two fingerprints are within ``2 r`` bits exactly when some fingerprint
lies within ``r`` bits of both, so every member of a crowded bucket is listed
under each fingerprint within ``max_bits / 2`` bits and linked to the smallest
document listed there: the rows stay in proportion to the members.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.operators.components import connected_components
from geoheat.sources.store import stage

BITS = 64
#: Seed of the shingle hash.
HASH_SEED = 42
#: Number of reference fingerprints in the pivot table.
PIVOTS = 16
#: Buckets with more distinct fingerprints than this are linked without pairing.
CROWD = 32
#: Shingles hashed at a time, which bounds memory on very long texts.
_BLOCK = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The unsigned 64-bit SimHash of a text (ASCII letters lower-cased; 0 for no words)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    total = len(words) - size + 1
    votes = np.zeros(BITS, dtype=np.int64)
    join, hashed = b" ".join, xxhash.xxh64_intdigest
    for start in range(0, total, _BLOCK):
        part = words[start : start + _BLOCK + size - 1]
        hashes = np.array([hashed(join(s), HASH_SEED) for s in zip(*(part[i:] for i in range(size)))], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fp`` for every row; ``fp`` holds the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, fp bigint")


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _band_masks(max_bits: int) -> list[int]:
    """A mask for every pair of bands."""
    cuts = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    bands = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:])]
    return [_signed(a | b) for a, b in combinations(bands, 2)]


def _near_masks(radius: int) -> list[int]:
    """Masks that flip at most ``radius`` bits."""
    return [_signed(sum(1 << b for b in bits)) for r in range(radius + 1) for bits in combinations(range(BITS), r)]


def _longs(values: list[int]) -> F.Column:
    return F.array(*[F.lit(v).cast("bigint") for v in values])


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``max_bits`` bits.

    ``distinct`` holds one row ``fp, rep`` per fingerprint. Every pair within the
    distance is connected, by its own edge or through a shared neighbour that is
    itself within the distance of both.
    """
    draw = random.Random(1)
    pivots = [_signed(draw.getrandbits(BITS)) for _ in range(PIVOTS)]
    profile = F.array(*[F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).cast("tinyint") for p in pivots])
    keyed = distinct.select("fp", "rep", F.posexplode(_longs(_band_masks(max_bits))).alias("bands", "mask")).select(
        "fp", "rep", "bands", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    sizes = keyed.groupBy("bands", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = stage(keyed.join(sizes, ["bands", "key"]).withColumn("pivots", profile), "simhash-buckets")

    few = met.where(F.col("members") <= CROWD)
    a, b = few.alias("a"), few.alias("b")
    apart = F.greatest(*[F.abs(F.col("a.pivots")[i] - F.col("b.pivots")[i]) for i in range(PIVOTS)])
    paired = (
        a.join(b, (F.col("a.bands") == F.col("b.bands")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp")))
        .where(apart <= max_bits)
        .where(F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits)
        .select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b"))
    )
    crowded = met.where(F.col("members") > CROWD).select("fp", "rep").distinct()
    listed = crowded.select(
        "rep", F.explode(_longs(_near_masks(max_bits // 2))).alias("flip"), "fp"
    ).select("rep", F.col("fp").bitwiseXOR(F.col("flip")).alias("near"))
    first = listed.groupBy("near").agg(F.min("rep").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return paired.unionByName(listed.join(first, "near").where("rep != b").select(F.col("rep").alias("a"), "b")).distinct()


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint every document and name its component of near duplicates.

    ``max_bits`` must be even. Returns ``id, fp, component``, one row per input
    row, the component being the smallest id reachable over links. A null or
    blank text has fingerprint 0 and is linked like any other. Rows that repeat
    an id are one document with several fingerprints. A row without an id joins
    the component of its fingerprint but never names one; its component is null
    when no row with an id has that fingerprint. Other columns are ignored.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number, 0 or more")
    fps = stage(fingerprints(docs, words_per_shingle, id_col, text_col), "simhash-fingerprints")
    # A repeated id ties its fingerprints together, through the least id of each.
    distinct = stage(fps.where("id IS NOT NULL").groupBy("fp").agg(F.min("id").alias("rep")), "simhash-distinct")
    several = fps.where("id IS NOT NULL").groupBy("id").agg(F.min("fp").alias("fp"), F.max("fp").alias("last")).where("fp != last")
    shared = several.select("id").join(fps, "id").join(distinct, "fp").select(F.col("id").alias("a"), F.col("rep").alias("b"))
    named = connected_components(links(distinct, max_bits).unionByName(shared))
    classes = distinct.join(named, distinct.rep == named.node, "left").select("fp", F.coalesce("component", "rep").alias("component"))
    return fps.join(classes, "fp", "left").select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component of near duplicates: the one with the smallest id, all columns kept.

    Rows that repeat an id are one document, of which one row stays. Rows without
    an id stay.
    """
    found = near_duplicates(docs, words_per_shingle, max_bits, id_col, text_col)
    dropped = found.where("id != component").select(F.col("id").alias("__id")).distinct()
    kept = docs.join(dropped, F.col(id_col).cast("bigint") == F.col("__id"), "left_anti")
    repeated = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(kept.where(F.col(id_col).isNull()))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (3-word shingles) and its component at 2 bits or fewer."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
