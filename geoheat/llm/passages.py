"""Passages that repeat across documents, exactly or with small edits.

1. **Seeds.** Every run of ``SEED`` words is hashed, and of each window of
   neighbouring runs the one with the smallest hash is kept, so any passage that
   two texts share for ``SEED + WINDOW - 1`` words gives both the same seed.
2. **Matches.** A seed is matched with its first occurrence only (the smallest
   document, then position). A passage held by a third of all documents thus
   gives each of them one row per seed, not one per pair.
3. **Chains.** The matches of a document with an earlier one are chained: both
   positions rise, and gaps cost. A Fenwick tree over the earlier document's
   positions keeps the best chain that ends before each of them.
4. **Alignment.** The words of both ends of a chain are compared: the chain grows
   while words agree and past changed words near its ends, and the longest common
   subsequence gives its likeness.
5. **Longer contexts.** The first holder of a seed need not hold the passage around
   it. Where recurring seeds lie outside the passages found so far, every window of
   ``MIN_WORDS`` words and two runs from each such seed are matched with their own first
   occurrence. Whoever holds such a window holds a passage, so exact repeats are
   found whatever else holds parts of them, with one row per window or run and
   document. Up to ``WINDOW - 1`` words without a seed beside a found passage
   are not looked up again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.sorted_groups import batches_of, groups
from geoheat.sources.store import stage

#: Words in a seed, and neighbouring seeds of which one is kept.
SEED, WINDOW = 5, 12
#: Cost of a skipped word on either side of a chain, in words matched.
GAP = 0.1
#: Words a chain spans before it is aligned, and words of a repeated passage.
MIN_CHAIN, MIN_WORDS = 25, 50
#: Share of words that a passage has in common with its source.
SIMILARITY = 0.8
#: Words beside a chain that alignment may add to it.
_MARGIN = 2 * (SEED + WINDOW)
_SPANS = "id bigint, source_id bigint, start bigint, end bigint, source_start bigint, source_end bigint"
_WORD = re.compile(rb"[^ \t-\r]+")


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit code per word, ASCII letters lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(crc32, words), dtype="<u4", count=len(words))


def seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the seeds of a text; shorter texts have none."""
    count = len(codes) - SEED + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.zeros(count, dtype=np.uint64)
    for i in range(SEED):
        hashes = (hashes ^ codes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    window = min(WINDOW, count)
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1)
    places = np.unique(least + np.arange(len(least)))
    return places, hashes[places].view(np.int64)


class ChainEnds:
    """Fenwick tree: the best chain that ends before a position of the earlier text."""

    def __init__(self, size: int):
        self.best: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)

    def before(self, rank: int) -> tuple[float, int]:
        found = (0.0, -1)
        while rank > 0:
            found = max(found, self.best[rank])
            rank -= rank & -rank
        return found

    def put(self, rank: int, score: float, match: int) -> None:
        rank += 1
        while rank < len(self.best):
            self.best[rank] = max(self.best[rank], (score, match))
            rank += rank & -rank


def chains(matches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Chain matches ``(place, source place)``; spans ``(start, end, source start, source end)`` in words."""
    matches = sorted(set(matches))
    rank = {p: i for i, p in enumerate(sorted({p for _, p in matches}))}
    tree, scores, before = ChainEnds(len(rank)), [], []
    waiting: list[int] = []
    for i, (place, source) in enumerate(matches):
        if waiting and matches[waiting[0]][0] < place:  # matches at one place cannot follow each other
            for j in waiting:
                tree.put(rank[matches[j][1]], scores[j] + GAP * sum(matches[j]), j)
            waiting = []
        best, previous = tree.before(rank[source])
        gain = best - GAP * (place + source) if previous >= 0 else 0.0
        scores.append(SEED + max(gain, 0.0))
        before.append(previous if gain > 0 else -1)
        waiting.append(i)
    spans, used = [], [False] * len(matches)
    for end in sorted(range(len(matches)), key=lambda i: (-scores[i], i)):
        if used[end]:
            continue
        start = end
        used[end] = True
        while before[start] >= 0 and not used[before[start]]:
            start = before[start]
            used[start] = True
        if matches[end][0] + SEED - matches[start][0] >= MIN_CHAIN:
            spans.append((matches[start][0], matches[end][0] + SEED, matches[start][1], matches[end][1] + SEED))
    return spans


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table per word as the bits of one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def added_ends(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Ways to go on past a changed word: words taken from ``a`` and from ``b``, and how many they have in common.

    Each ends with an equal word and agrees in more than half of its words, so
    that a long passage does not take in the unrelated text beside it.
    """
    found, places = [(0, 0, 0)], {}
    # An end cannot reach further than the words that occur on the other side at all allow.
    there, hits, reach = set(a.tolist()), 0, 0
    for taken, word in enumerate(b.tolist(), 1):
        hits += word in there
        if 2 * hits > taken:
            reach = taken
    if not reach:
        return found
    a, b = a[: 2 * hits], b[:reach]
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for taken, word in enumerate(b.tolist(), 1):
        at = places.get(word, 0)
        hit = row & at
        row = (row + hit | row - hit) & full
        while at:
            own = at.bit_length()
            at ^= 1 << own - 1
            same = own - (row & (1 << own) - 1).bit_count()
            if 2 * same > max(own, taken):
                found.append((own, taken, same))
    return found


def align(a: np.ndarray, b: np.ndarray, span: tuple[int, int, int, int]) -> tuple[int, int, int, float]:
    """Grow a span on both sides: words added before and after it, its start in the source, and the likeness.

    It grows over equal words, then to the longest span past changed words whose
    likeness is still ``SIMILARITY``.
    """
    first, last, source, source_end = span
    start, end = first, last
    while start > 0 and source > 0 and a[start - 1] == b[source - 1]:
        start, source = start - 1, source - 1
    while end < len(a) and source_end < len(b) and a[end] == b[source_end]:
        end, source_end = end + 1, source_end + 1
    x, y = a[start:end], b[source:source_end]
    same = len(x) if np.array_equal(x, y) else common_words(x, y)
    best = (0, same / max(len(x), len(y)), 0, 0, 0)
    heads = added_ends(a[max(start - _MARGIN, 0) : start][::-1], b[max(source - _MARGIN, 0) : source][::-1])
    tails = added_ends(a[end : end + _MARGIN], b[source_end : source_end + _MARGIN])
    for own, theirs, more in heads:
        for own_after, theirs_after, more_after in tails:
            likeness = (same + more + more_after) / max(len(x) + own + own_after, len(y) + theirs + theirs_after)
            if likeness >= SIMILARITY:
                best = max(best, (own + own_after, likeness, own, own_after, theirs))
    _, likeness, own, own_after, theirs = best
    return first - start + own, end - last + own_after, source - theirs, likeness


def stretches(found: list[tuple[int, int]], gap: int) -> Iterator[list[tuple[int, int]]]:
    """Split the seeds ``(place, seed)`` of a text where more than ``gap`` words lie between two."""
    found, begin = sorted(set(found)), 0
    for i, (place, _) in enumerate(found, 1):
        if i == len(found) or found[i][0] - place > gap:
            yield found[begin:i]
            begin = i


def open_seeds(found: list[tuple[int, int]], passages: list[tuple[int, int]]) -> Iterator[int]:
    """The seeds of stretches that could be a passage and do not lie in the ``passages`` ``(start, end)`` found."""
    covered = joined_spans([(start, end, start, end) for start, end in passages])
    for stretch in stretches(found, _MARGIN):
        start, end = stretch[0][0], stretch[-1][0] + SEED
        if end - start >= MIN_CHAIN and not any(a <= start and end <= b for a, b, *_ in covered):
            yield from (seed for _, seed in stretch)


def longer_contexts(found: list[tuple[int, int]]) -> Iterator[tuple[int | None, int, int]]:
    """``(key, start, end)`` for runs of seeds, ``(None, start, end)`` for stretches that can hold ``MIN_WORDS`` shared words.

    From every seed, the shortest runs of ``MIN_CHAIN`` and of ``MIN_WORDS`` words count.
    """
    for stretch in stretches(found, _MARGIN):
        for i, (place, _) in enumerate(stretch):
            key, long_enough = 0, MIN_CHAIN
            for after, seed in stretch[i:]:
                key = hash((key, seed))
                if after + SEED - place >= long_enough:
                    yield key, place, after + SEED
                    long_enough = MIN_WORDS
                if after + SEED - place >= MIN_WORDS:
                    break
    # Within an exact repeat all seeds recur, and neighbouring ones are at most WINDOW words apart.
    for stretch in stretches(found, WINDOW):
        start, end = max(stretch[0][0] - WINDOW + 1, 0), stretch[-1][0] + SEED + WINDOW - 1
        if end - start >= MIN_WORDS:
            yield None, start, end


def window_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of every run of ``MIN_WORDS`` words."""
    if len(codes) < MIN_WORDS:
        return np.zeros(0, np.int64)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    factors = np.array([pow(0xD6E8FEB86659FD93, i, 1 << 64) for i in range(MIN_WORDS)], dtype=np.uint64)
    return (np.lib.stride_tricks.sliding_window_view(mixed, MIN_WORDS) * factors).sum(axis=1, dtype=np.uint64).view(np.int64)


def joined_spans(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Join overlapping spans ``(start, end, source start, source end)`` that lie equally far from their source."""
    joined: list[tuple[int, int, int, int]] = []
    for start, end, source, source_end in sorted(set(spans), key=lambda s: (s[0] - s[2], s)):
        if joined and joined[-1][0] - joined[-1][2] == start - source and start <= joined[-1][1]:
            if end > joined[-1][1]:
                joined[-1] = joined[-1][0], end, joined[-1][2], source_end
        else:
            joined.append((start, end, source, source_end))
    return joined


def needed_spans(found: list[tuple[int, bool, int, int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """Join the spans ``(source id, exact, start, end, source start, source end)`` of a text, without those that add nothing.

    Every word of an exact span is known to repeat, so a span of another source
    that lies within one needs no comparison.
    """
    by_source: dict[tuple[bool, int], list[tuple[int, int, int, int]]] = {}
    for source_id, exact, *span in found:
        by_source.setdefault((exact, source_id), []).append(tuple(span))
    joined = [(not exact, span[0], -span[1], source_id, span) for (exact, source_id), spans in by_source.items() for span in joined_spans(spans)]
    covered: list[tuple[int, int]] = []
    for inexact, start, end, source_id, span in sorted(joined):
        within = bisect_right(covered, (start, 1 << 62)) - 1
        if within >= 0 and -end <= covered[within][1]:
            continue
        yield source_id, *span
        if not inexact:
            covered.append((start, -end))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``MIN_WORDS`` or more words that an earlier document (smaller id) holds too.

    Returns ``id, start, words, source_id, source_start, likeness``: a span in
    words, its source and the share of words in common. A copy of a whole document
    is one passage. Repeats within one document, rows without an id, null texts
    and texts shorter than a passage give nothing; repeated rows count once. Other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [word_codes(t.as_py()) for t in batch.column(1)]
            found = [seeds(c) for c in codes]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array([p.astype(np.int32) for p, _ in found], pa.list_(pa.int32())), pa.array([h for _, h in found], pa.list_(pa.int64()))],
                ["id", "codes", "places", "seeds"],
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    texts = stage(rows.mapInArrow(run, "id bigint, codes binary, places array<int>, seeds array<bigint>"), "passage-seeds")
    placed = texts.select("id", F.explode(F.arrays_zip("places", "seeds")).alias("s")).select("id", F.col("s.places").alias("place"), F.col("s.seeds").alias("seed"))
    first = placed.groupBy("seed").agg(F.min(F.struct("id", "place")).alias("first"), F.max("id").alias("last")).where("first.id != last")
    recurring = stage(placed.join(first, "seed").select("id", "place", "seed", F.col("first.id").alias("source_id"), F.col("first.place").alias("source_place")), "passage-matches")
    matches = recurring.where("id != source_id").select("id", "source_id", "place", "source_place")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64()) for n in ("id", "source_id", "start", "end", "source_start", "source_end")])
        spans = ((*key, *span) for key, found in groups(batches, 2) if len(found) > 1 for span in chains([m[2:] for m in found]))
        yield from batches_of(spans, schema)

    ordered = matches.repartition("id").sortWithinPartitions("id", "source_id")
    chained = stage(ordered.mapInArrow(chain, _SPANS), "passage-chains")
    found = stage(_aligned(texts, chained), "passages")
    return found.unionByName(_aligned(texts, _matched_contexts(texts, recurring, found))).distinct()


def _matched_contexts(texts: DataFrame, recurring: DataFrame, found: DataFrame) -> DataFrame:
    """Spans that share a longer context with its first holder, outside the passages in ``found``."""

    def uncovered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for_text = (open_seeds([r[2:] for r in rows if r[1] == 1], [r[2:] for r in rows if r[1] == 0]) for _, rows in groups(batches, 1))
        yield from batches_of(((seed,) for seeds_of in for_text for seed in seeds_of), pa.schema([("seed", pa.int64())]))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64()) for n in ("id", "key", "start", "end")])
        yield from batches_of(((i, *c) for (i,), rows in groups(batches, 1) for c in longer_contexts([r[1:] for r in rows])), schema)

    passages = found.select("id", F.lit(0).alias("kind"), F.col("start").alias("a"), (F.col("start") + F.col("words")).alias("b"))
    later = recurring.where("id != source_id").select("id", F.lit(1).alias("kind"), F.col("place").cast("bigint").alias("a"), F.col("seed").alias("b"))
    by_text = passages.unionByName(later).repartition("id").sortWithinPartitions("id")
    wanted = stage(by_text.mapInArrow(uncovered, "seed bigint").distinct(), "passage-open-seeds")
    held = recurring.join(wanted, "seed", "left_semi").select("id", F.col("place").cast("bigint").alias("place"), "seed")
    listed = stage(held.repartition("id").sortWithinPartitions("id").mapInArrow(contexts, "id bigint, key bigint, start bigint, end bigint"), "passage-contexts")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64()) for n in ("id", "key", "start", "end")])

        def hashed() -> Iterator[tuple]:
            for batch in batches:
                for i, start, codes in zip(*(c.to_pylist() for c in batch.columns)):
                    for at, key in enumerate(window_hashes(np.frombuffer(codes, "<u4")).tolist(), start):
                        yield i, key, at, at + MIN_WORDS

        yield from batches_of(hashed(), schema)

    stretches = listed.where("key IS NULL").select("id", "start", "end").join(texts.select("id", "codes"), "id")
    stretch = F.substring("codes", (4 * F.col("start") + 1).cast("int"), (4 * (F.col("end") - F.col("start"))).cast("int"))
    hashed = stage(stretches.select("id", "start", stretch).mapInArrow(windows, "id bigint, key bigint, start bigint, end bigint"), "passage-windows")
    keys = listed.where("key IS NOT NULL").withColumn("exact", F.lit(False)).unionByName(hashed.withColumn("exact", F.lit(True)))
    first = keys.groupBy("key").agg(F.min(F.struct("id", "start", "end")).alias("first"), F.max("id").alias("last")).where("first.id != last")
    matches = keys.join(first, "key").where("id != first.id").select("id", F.col("first.id").alias("source_id"), "exact", "start", "end", F.col("first.start").alias("source_start"), F.col("first.end").alias("source_end"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64()) for n in ("id", "source_id", "start", "end", "source_start", "source_end")])
        yield from batches_of(((*key, *span) for key, rows in groups(batches, 1) for span in needed_spans([r[1:] for r in rows])), schema)

    return stage(matches.repartition("id").sortWithinPartitions("id").mapInArrow(join, _SPANS), "passage-context-spans")


def _aligned(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """The passages that the spans grow to, as far as they are long and alike enough."""

    def words(start: str, end: str) -> F.Column:
        first_word = F.greatest(F.col(start) - _MARGIN, F.lit(0))
        return F.substring("codes", (4 * first_word + 1).cast("int"), (4 * (F.col(end) + _MARGIN - first_word)).cast("int"))

    codes = texts.select(F.col("id").alias("of"), "codes")
    sourced = spans.join(codes, spans.source_id == F.col("of")).withColumn("theirs", words("source_start", "source_end")).drop("of", "codes")
    sliced = sourced.join(codes, sourced.id == F.col("of")).withColumn("own", words("start", "end")).drop("of", "codes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64()) for n in ("id", "start", "words", "source_id", "source_start")] + [("likeness", pa.float64())])

        def compared() -> Iterator[tuple]:
            for batch in batches:
                for i, source_id, start, end, source, source_end, theirs, own in zip(*(c.to_pylist() for c in batch.columns)):
                    a, b = np.frombuffer(own, "<u4"), np.frombuffer(theirs, "<u4")
                    skipped, source_skipped = max(start - _MARGIN, 0), max(source - _MARGIN, 0)
                    if end - skipped > len(a) or source_end - source_skipped > len(b):
                        continue  # the span belongs to another text of the same id
                    before, after, at, likeness = align(a, b, (start - skipped, end - skipped, source - source_skipped, source_end - source_skipped))
                    yield i, start - before, end - start + before + after, source_id, at + source_skipped, likeness

        yield from batches_of(compared(), schema)

    aligned = sliced.select("id", "source_id", "start", "end", "source_start", "source_end", "theirs", "own").mapInArrow(
        compare, "id bigint, start bigint, words bigint, source_id bigint, source_start bigint, likeness double"
    )
    return aligned.where((F.col("words") >= MIN_WORDS) & (F.col("likeness") >= SIMILARITY)).distinct()


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans ``(first word, words)``; white space before a cut stays."""
    data = text.encode("utf-8", "surrogatepass")
    ends = [m.span() for m in _WORD.finditer(data)]
    kept, at = [], 0
    for start, count in sorted(spans):
        last = min(start + count, len(ends)) - 1
        if last >= start and ends[last][1] > at:
            kept.append(data[at : max(at, ends[start][0])])
            at = ends[last][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without passages that an earlier one holds; other texts and all other columns stay as they are.

    Repeated rows are cut alike. An id that has several different texts cannot tell
    which of them holds a passage, so all its texts stay whole.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([t and cut_words(t, [(s["start"], s["words"]) for s in found]) for t, found in pairs], pa.string())

    version = F.xxhash64(text_col)
    several = docs.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.min(version).alias("a"), F.max(version).alias("b")).where("a != b")
    found = repeated_passages(docs, id_col, text_col).join(several, "id", "left_anti")
    found = found.groupBy("id").agg(F.collect_set(F.struct("start", "words")).alias("__spans"))
    joined = docs.join(found.withColumnRenamed("id", "__id"), F.col(id_col).cast("bigint") == F.col("__id"), "left")
    # Only texts with something to cut travel to Python.
    affected = cut(F.when(F.col("__spans").isNotNull(), F.col(text_col)), F.col("__spans"))
    text = F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(affected)
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 or more words that an earlier document holds too, with its source."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumnRenamed("id", "doc_id").withColumnRenamed("source_id", "source_doc_id")
