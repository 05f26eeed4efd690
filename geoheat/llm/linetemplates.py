"""Drop lines whose template recurs across documents.

Lines are parsed as log lines are, through a tree of fixed depth: first by their
number of tokens, then by their leading tokens, where a token with a digit
counts as a variable field. Within a leaf, a line joins the first template that
agrees with it in enough positions; positions that differ become variable
fields of the template. Leaves are parsed in a fixed order of lines, so the same
table gives the same templates. Lines that are mostly variable fields, such as
the rows of a number table, have no template and recur only if they are equal.

Equal lines are counted before they are parsed, so a line that stands in a third
of all documents is one entry, and leaves that too few documents share are left
out. A crowded leaf is parsed in shares, whose templates are then parsed
together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.sorted_groups import batches_of, groups
from geoheat.sources.store import stage, staged_within

#: Leading tokens on the path to a leaf.
DEPTH = 3
#: Lines with fewer tokens are too short to tell a template by.
MIN_TOKENS = 3
#: Share of positions in which a line agrees with its template.
SIMILARITY = 0.8
#: Documents that share a template before it counts as recurring.
MIN_DOCUMENTS = 3
#: Distinct lines of a leaf that are parsed in one go.
SHARE = 4096
_FIELD = re.compile(rb"\S*[0-9]\S*")
_PARSED = pa.schema([("id", pa.int64()), ("version", pa.int64()), ("leaf", pa.int64()), ("line", pa.int64()), ("tokens", pa.binary()), ("places", pa.list_(pa.int32()))])


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def parse_lines(text: str | None) -> dict[int, tuple[int, bytes, list[int]]]:
    """Distinct lines by hash: the leaf, a 16-bit code per token (0 for a variable field), and the places in the text."""
    found: dict[int, tuple[int, bytes, list[int]]] = {}
    for place, line in enumerate((text or "").encode("utf-8", "surrogatepass").split(b"\n")):
        tokens = _FIELD.sub(b"0", line).split()
        if len(tokens) < MIN_TOKENS:
            continue
        mostly_fields = tokens.count(b"0") * 2 > len(tokens)
        name = _signed(xxhash.xxh64_intdigest(b" ".join(line.split() if mostly_fields else tokens)))
        if name in found:
            found[name][2].append(place)
            continue
        # A leaf of its own keeps such a line from joining any other.
        leaf = name if mostly_fields else _signed(xxhash.xxh64_intdigest(b"%d %b" % (len(tokens), b" ".join(tokens[:DEPTH]))))
        codes = np.array([0 if t == b"0" else crc32(t) % 65535 + 1 for t in tokens], dtype="<u2")
        found[name] = leaf, codes.tobytes(), [place]
    return found


def templates_of(lines: list[tuple[int, bytes]]) -> tuple[list[int], list[bytes]]:
    """Parse the lines ``(name, codes)`` of a leaf in order: each line's template number, and the templates."""
    width = len(lines[0][1]) // 2
    templates, chosen, used = np.zeros((16, width), dtype="<u2"), [], 0
    for _, codes in lines:
        line = np.frombuffer(codes, dtype="<u2")
        same = (templates[:used] == line) | (templates[:used] == 0) | (line == 0)
        # A variable field agrees with anything, but fields alone make no likeness.
        fits = same.mean(axis=1) >= SIMILARITY if used else np.zeros(0, bool)
        fits &= ((templates[:used] == line) & (line != 0)).sum(axis=1) * 2 >= width if used else fits
        if fits.any():
            at = int(fits.argmax())
            templates[at][templates[at] != line] = 0
        else:
            if used == len(templates):
                templates = np.concatenate([templates, np.zeros_like(templates)])
            templates[used], at, used = line, used, used + 1
        chosen.append(at)
    return chosen, [t.tobytes() for t in templates[:used]]


def _parse_leaves(lines: DataFrame) -> DataFrame:
    """``leaf, line, template, tokens``: parse the lines of each ``leaf, share``; a template is named by its first line."""
    schema = pa.schema([("leaf", pa.int64()), ("line", pa.int64()), ("template", pa.int64()), ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[tuple]:
            for (leaf, _), rows in groups(batches, 2):
                names = [r[3] for r in rows]
                chosen, templates = templates_of([(r[3], r[4]) for r in rows])
                first = {at: names[i] for i, at in reversed(list(enumerate(chosen)))}
                yield from ((leaf, name, first[at], templates[at]) for name, at in zip(names, chosen))

        yield from batches_of(parsed(), schema)

    ordered = lines.select("leaf", "share", (-F.col("documents")).alias("order"), "line", "tokens")
    ordered = ordered.repartition("leaf", "share").sortWithinPartitions("leaf", "share", "order", "line")
    return ordered.mapInArrow(run, "leaf bigint, line bigint, template bigint, tokens binary")


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to drop: ``id, version, places, templates``, one row per document that has any.

    A template recurs when its lines stand in ``MIN_DOCUMENTS`` or more documents;
    the document with the smallest id keeps its lines. ``places`` are line numbers
    from 0 and ``version`` is the hash of the text they refer to, should rows
    repeat an id with other texts. Rows without an id, null and empty texts have
    no lines to drop.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[tuple]:
            for batch in batches:
                for i, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    for name, (leaf, codes, places) in parse_lines(text.as_py()).items():
                        yield i, version, leaf, name, codes, places

        yield from batches_of(parsed(), _PARSED)

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("version"), text_col).where("id IS NOT NULL")
    with staged_within(texts.mapInArrow(run, "id bigint, version bigint, leaf bigint, line bigint, tokens binary, places array<int>"), "line-tokens") as lines:
        distinct = lines.groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("documents"))
        leaves = distinct.groupBy("leaf").agg(F.sum("documents").alias("held"), F.count(F.lit(1)).alias("lines")).where(F.col("held") >= MIN_DOCUMENTS)
        counted = stage(distinct.join(leaves, "leaf"), "line-leaves")

        # Most recurring leaves hold one line only, which is its own template.
        alone = counted.where("lines = 1").select("leaf", "line", F.col("line").alias("template"))
        shared = counted.where("lines > 1").withColumn("share", F.pmod("line", F.ceil(F.col("lines") / SHARE)))
        tokens = lines.groupBy("leaf", "line").agg(F.min("tokens").alias("tokens"))
        parsed = stage(_parse_leaves(shared.join(tokens, ["leaf", "line"])), "line-templates")
        crowded = leaves.where(F.col("lines") > SHARE).select("leaf")
        again = parsed.join(crowded, "leaf").groupBy("leaf", F.col("template").alias("line")).agg(F.count(F.lit(1)).alias("documents"), F.first("tokens").alias("tokens"))
        merged = _parse_leaves(again.withColumn("share", F.lit(0))).select("leaf", F.col("line").alias("template"), F.col("template").alias("merged"))
        named = parsed.join(merged, ["leaf", "template"], "left").select("leaf", "line", F.coalesce("merged", "template").alias("template"))

        held = stage(lines.select("id", "version", "leaf", "line", "places").join(alone.unionByName(named), ["leaf", "line"]), "line-members")

    members = held.groupBy("template", "id").agg(F.count(F.lit(1)).alias("n"))
    recurring = members.groupBy("template").agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("keeper")).where(F.col("documents") >= MIN_DOCUMENTS)
    dropped = held.join(recurring, "template").where("id != keeper")
    return dropped.groupBy("id", "version").agg(F.flatten(F.collect_set("places")).alias("places"), F.collect_set("template").alias("templates"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without recurring lines, all columns kept, and ``dropped_lines``.

    Texts that lose no line stay as they are, null texts included. A text that
    loses every line becomes empty.
    """
    found = recurring_lines(docs, id_col, text_col).select(F.col("id").alias("__id"), F.col("version").alias("__version"), F.col("places").alias("__places"))
    joined = docs.join(found, (F.col(id_col).cast("bigint") == F.col("__id")) & (F.xxhash64(text_col) == F.col("__version")), "left")
    kept = F.filter(F.split(text_col, "\n", -1), lambda line, place: ~F.array_contains("__places", place))
    text = F.when(F.col("__places").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "dropped_lines"]
    return joined.select(*columns, F.coalesce(F.size("__places"), F.lit(0)).alias("dropped_lines"))


def recurring_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds recurring lines, with the places of those to drop and their templates."""
    found = recurring_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.array_sort("places").alias("lines"), F.array_sort("templates").alias("templates"))
