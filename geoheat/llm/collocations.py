"""Phrases of two to four words that keep together, ranked per language.

A phrase is only as frequent as its rarest part, which keeps the work small:

1. **Sieve.** Words, then pairs of frequent words, are counted under 64-bit codes.
   Codes seen often enough set a bit in a table of fixed size. A clear bit proves a
   word or pair rare; a set bit only costs a look at a phrase that fails later.
2. **Windows.** At every word, the longest run of up to four words whose pairs all
   pass the sieve is taken, and equal runs of a batch are counted together. A
   phrase occurs as often as windows begin with it.
3. **Union.** The sorted windows of all batches that begin with the same two words
   meet in one automaton (:class:`CountTransducer`). It numbers its phrases in
   order, so that all windows with a common beginning lie side by side and one
   difference of running sums counts a phrase.
4. **Parts.** The parts of every phrase are sent to the automata that count them and
   looked up by composition: wanted parts and counted phrases are walked together.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, chain, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.sorted_groups import batches_of, groups
from geoheat.sources.store import stage

#: Words of the longest phrase, and occurrences of a phrase that is looked at.
LONGEST, MIN_COUNT = 4, 30
#: Size of a sieve as a power of two; more bits keep it sharp for more frequent words.
SIEVE_BITS = 26
#: A phrase is dropped if a longer one accounts for this share of its occurrences (in percent).
ABSORBED = 80
#: Bytes of text worked on at once.
_CHUNK = 1 << 20
_END_OF_PIECE = re.compile(rb"[.,;:!?\n-\r]")
_FACTOR, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[list(b" \t")] = True
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True


class CountTransducer:
    """Minimal acyclic automaton over words that maps phrases to numbers of occurrences.

    It is built in one pass over sorted phrases: what the next phrase does not
    share is closed, and equal closed states are kept once. An arc knows how many
    phrases sort before it, so the arcs of a path add up to the number of its
    phrase, and the phrases with a common beginning have neighbouring numbers.
    """

    def __init__(self, counted: Iterable[tuple[tuple[str, ...], int]]):
        known: dict[tuple, int] = {}
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.sizes: list[int] = []
        building: list[list] = [[False, []]]  # states on the path of the last phrase: whether it ends there, arcs
        last: tuple[str, ...] = ()
        counts: list[int] = []

        def close(depth: int) -> None:
            while len(building) > depth + 1:
                ends, arcs = building.pop()
                building[-1][1].append((last[len(building) - 1], self._state(known, ends, arcs)))

        for words, count in counted:
            if words == last:
                counts[-1] += count
                continue
            shared = next((i for i, (a, b) in enumerate(zip(words, last)) if a != b), min(len(words), len(last)))
            close(shared)
            building += [[False, []] for _ in words[shared:]]
            building[-1][0] = True
            last = words
            counts.append(count)
        close(0)
        self.root = self._state(known, *building[0])
        self.sums = [0, *accumulate(counts)]

    def _state(self, known: dict[tuple, int], ends: bool, arcs: list[tuple[str, int]]) -> int:
        state = known.setdefault((ends, tuple(arcs)), len(known))
        if state == len(self.arcs):
            before, numbered = int(ends), {}
            for word, target in arcs:
                numbered[word] = before, target
                before += self.sizes[target]
            self.arcs.append(numbered)
            self.sizes.append(before)
        return state

    def beginnings(self) -> Iterator[tuple[tuple[str, ...], int]]:
        """Every beginning of a phrase, with the occurrences of all phrases that begin so."""
        open_paths = [((), self.root, 0)]
        while open_paths:
            words, state, first = open_paths.pop()
            if words:
                yield words, self.sums[first + self.sizes[state]] - self.sums[first]
            open_paths += [((*words, word), target, first + before) for word, (before, target) in self.arcs[state].items()]

    def compose(self, wanted: CountTransducer) -> Iterator[tuple[tuple[str, ...], int]]:
        """The phrases that both automata hold, with their occurrences in this one."""
        open_paths = [((), self.root, wanted.root, 0)]
        while open_paths:
            words, state, theirs, first = open_paths.pop()
            if words and self.ends_at(state) and wanted.ends_at(theirs):
                yield words, self.sums[first + 1] - self.sums[first]
            for word in self.arcs[state].keys() & wanted.arcs[theirs].keys():
                before, target = self.arcs[state][word]
                open_paths.append(((*words, word), target, wanted.arcs[theirs][word][1], first + before))

    def ends_at(self, state: int) -> bool:
        return self.sizes[state] > sum(self.sizes[target] for _, target in self.arcs[state].values())


class Words:
    """The words of a stretch of text: where they lie, a code each, and whether the next one is in the same piece."""

    _up = _down = np.zeros(0, np.uint64)

    def __init__(self, data: bytes, language: str):
        text = _LOWER[np.frombuffer(data, np.uint8)]
        self.text = text.tobytes()
        ends = _ENDS[text]
        outside = np.ones(len(text) + 2, dtype=bool)
        np.logical_or(ends, _BLANK[text], out=outside[1:-1])
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        piece = np.searchsorted(np.flatnonzero(ends), self.starts)
        self.joined = np.append(piece[1:] == piece[:-1], False)[: len(piece)]
        # Running sums of bytes times rising powers give the code of every word, once its powers start at one.
        up, down = self._powers(len(text))
        running = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum((text + np.uint64(1)) * up, out=running[1:])
        codes = (running[self.ends] - running[self.starts]) * down[self.starts]
        self.codes = longer(codes, np.uint64(crc32(language.encode("utf-8", "surrogatepass"))))

    @classmethod
    def _powers(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._up) < count:
            powers = [np.full(max(count, _CHUNK), f, dtype=np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64))]
            for p in powers:
                p[0] = 1
            cls._up, cls._down = (np.multiply.accumulate(p) for p in powers)
        return cls._up[:count], cls._down

    def phrase(self, first: int, words: int) -> bytes:
        return b" ".join(self.text[self.starts[first] : self.ends[first + words - 1]].split())


def longer(codes: np.ndarray, more: np.ndarray | np.uint64) -> np.ndarray:
    """Codes of phrases that go on with the words ``more``."""
    codes = (codes ^ codes >> np.uint64(32)) * _MIX
    return (codes ^ codes >> np.uint64(29)) * np.uint64(_FACTOR) + more


def stretches(texts: Iterable[bytes]) -> Iterator[bytes]:
    """The texts in stretches of about ``_CHUNK`` bytes: short ones joined, long ones cut between pieces."""
    held, size = [], 0
    for text in texts:
        at = 0
        while len(text) - at > _CHUNK and (cut := _END_OF_PIECE.search(text, at + _CHUNK)):
            yield text[at : cut.end()]
            at = cut.end()
        held.append(text[at:])
        size += len(text) - at
        if size >= _CHUNK:
            yield b"\n".join(held)
            held, size = [], 0
    yield b"\n".join(held)


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of ``lang, text`` rows, a stretch of one language at a time."""
    rows_of = defaultdict(list)
    for row, language in enumerate(batch.column(0).to_pylist()):
        rows_of[language].append(row)
    texts = batch.column(1).cast(pa.binary())
    for language, rows in rows_of.items():
        yield from ((language, Words(data, language)) for data in stretches(texts[row].as_py() for row in rows))


class Sieve:
    """A table of bits, in which the codes of everything frequent have theirs set."""

    def __init__(self, codes: DataFrame):
        # A word of 64 bits is addressed by the upper bits of a code.
        slot = F.shiftrightunsigned("code", 64 - SIEVE_BITS + 6)
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - SIEVE_BITS}) & 63 AS INT))")
        found = codes.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(1 << SIEVE_BITS - 6, dtype=np.uint64)
        self.bits[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def passes(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> np.uint64(64 - SIEVE_BITS)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _following(flags: np.ndarray, steps: int) -> np.ndarray:
    """The flags of the words ``steps`` further on."""
    return np.append(flags[steps:], np.zeros(min(steps, len(flags)), dtype=bool))


def _frequent_pairs(words: Words, known: Sieve) -> np.ndarray:
    """Whether a word and the next one form a pair of frequent words."""
    frequent = known.passes(words.codes)
    return words.joined & frequent & _following(frequent, 1)


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _texts(found: list[bytes]) -> pa.Array:
    return pa.array(found, pa.binary()).view(pa.string())


def word_counts(rows: DataFrame) -> DataFrame:
    """``lang, phrase, n`` for every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in chain.from_iterable(map(_words, batches)):
            _, first, n = np.unique(words.codes, return_index=True, return_counts=True)
            texts = [words.text[s:e] for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            yield _batch(lang=pa.repeat(language, len(n)), phrase=_texts(texts), n=pa.array(n))

    return rows.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def word_codes(words: DataFrame) -> DataFrame:
    """``code`` of every word in ``lang, phrase``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words_of_language in chain.from_iterable(map(_words, batches)):
            yield _batch(code=pa.array(words_of_language.codes.view(np.int64)))

    return words.select("lang", "phrase").mapInArrow(run, "code bigint")


def pair_counts(rows: DataFrame, known: Sieve) -> DataFrame:
    """``code, n`` for every pair of frequent words that follow each other within a piece.

    Only the upper 40 bits of a code are counted, which is ample for a sieve and
    makes the many rows of rare pairs smaller.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(found: list[np.ndarray]) -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(found), return_counts=True)
            return _batch(code=pa.array(codes.view(np.int64)), n=pa.array(n))

        found, size = [np.zeros(0, np.uint64)], 0
        for _, words in chain.from_iterable(map(_words, batches)):
            first = np.flatnonzero(_frequent_pairs(words, known))
            found.append(longer(words.codes[first], words.codes[first + 1]) >> np.uint64(24))
            size += len(first)
            if size >= _CHUNK:
                yield counted(found)
                found, size = [], 0
        if found:
            yield counted(found)

    counts = rows.mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    return counts.withColumn("code", F.shiftleft("code", 24))


def window_counts(rows: DataFrame, known: Sieve, pairs: Sieve) -> DataFrame:
    """``lang, phrase, n``: at every word the longest run of up to ``LONGEST`` words whose pairs are frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in chain.from_iterable(map(_words, batches)):
            goes_on = _frequent_pairs(words, known)
            first = np.flatnonzero(goes_on)
            goes_on[first] = pairs.passes(longer(words.codes[first], words.codes[first + 1]))
            first = np.flatnonzero(goes_on)
            codes, length, on = words.codes[first], np.ones(len(first), dtype=np.int64), np.ones(len(first), dtype=bool)
            for step in range(LONGEST - 1):
                on = on & _following(goes_on, step)[first]
                codes[on] = longer(codes[on], words.codes[first[on] + step + 1])
                length += on
            _, some, n = np.unique(codes, return_index=True, return_counts=True)
            texts = [words.phrase(i, k) for i, k in zip(first[some].tolist(), length[some].tolist())]
            yield _batch(lang=pa.repeat(language, len(n)), phrase=_texts(texts), n=pa.array(n))

    return rows.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _sorted_by_head(rows: DataFrame, *then: str) -> DataFrame:
    """Rows with the same first two words together."""
    head = F.substring_index("phrase", " ", 2)
    # The head is added after the shuffle, which would otherwise carry the beginning of every phrase twice.
    headed = rows.repartition("lang", head).select("lang", head.alias("head"), *[c for c in rows.columns if c != "lang"])
    return headed.sortWithinPartitions("lang", "head", *then)


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n`` for phrases of two or more words that occur ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for (language, _), rows in groups(batches, 2):
                if sum(n for *_, n in rows) >= least:
                    counts = CountTransducer(sorted((tuple(phrase.split(" ")), n) for *_, phrase, n in rows))
                    yield from ((language, " ".join(words), n) for words, n in counts.beginnings() if len(words) > 1 and n >= least)

        yield from batches_of(found(), pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())]))

    return _sorted_by_head(windows).mapInArrow(run, "lang string, phrase string, n bigint")


def part_counts(counted: DataFrame) -> DataFrame:
    """``lang, whole, cut, l, r``: how often both parts of every phrase occur, for each place to cut it."""
    words = F.split("phrase", " ")
    cuts = counted.where(F.size(words) > 1).select("lang", F.col("phrase").alias("whole"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    parts = F.array(
        F.struct(F.lit(True).alias("first"), F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("phrase")),
        F.struct(F.lit(False).alias("first"), F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("phrase")),
    )
    wanted = cuts.select("lang", "whole", "cut", F.inline(parts)).select("lang", "phrase", F.lit(None).cast("bigint").alias("n"), "whole", "cut", "first")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("whole", "string"), ("cut", "int"), ("first", "boolean"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)

        def found() -> Iterator[tuple]:
            for (language, _, looks_up), members in groupby(rows, key=lambda r: (r[0], r[1], r[3] is None)):
                if not looks_up:  # the counts of a head come before the parts that are looked up in them
                    counts = CountTransducer(sorted((tuple(r[2].split(" ")), r[3]) for r in members))
                    continue
                for some in batched(members, 4096):
                    asking = defaultdict(list)
                    for _, _, phrase, _, *ask in some:
                        asking[tuple(phrase.split(" "))].append(ask)
                    for part, n in counts.compose(CountTransducer((part, 1) for part in sorted(asking))):
                        yield from ((language, *ask, n) for ask in asking[part])

        schema = [("lang", pa.string()), ("whole", pa.string()), ("cut", pa.int32()), ("first", pa.bool_()), ("n", pa.int64())]
        yield from batches_of(found(), pa.schema(schema))

    rows = _sorted_by_head(counted.select("lang", "phrase", "n", *nothing).unionByName(wanted), F.col("n").isNull())
    looked_up = rows.mapInArrow(run, "lang string, whole string, cut int, first boolean, n bigint")
    return looked_up.groupBy("lang", "whole", "cut").agg(F.max(F.when(F.col("first"), F.col("n"))).alias("l"), F.max(F.when(~F.col("first"), F.col("n"))).alias("r"))


def absorbed_phrases(phrases: DataFrame) -> DataFrame:
    """``lang, phrase`` of phrases most of whose occurrences lie in one longer phrase."""
    parts = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    longer_ones = phrases.select("lang", "n", F.split("phrase", " ").alias("words")).where(F.size("words") > 2)
    most = longer_ones.select("lang", "n", F.explode(parts).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    return phrases.join(most, ["lang", "phrase"]).where(F.expr(f"most * 100BD >= n * {ABSORBED}BD")).select("lang", "phrase")


def collocations(docs: DataFrame, top: int = 2000, least: int = MIN_COUNT, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases per language whose words keep together most.

    ASCII letters are lower-cased. Texts are cut into pieces at ``.,;:!?`` and line
    ends, and pieces into words at blanks and tabs. A phrase of 2 to ``LONGEST``
    words with ``a >= least`` occurrences is cut in two where that gives the lowest
    score ``2000000 * a / (l + r)``, with ``l`` and ``r`` the occurrences of the parts.
    Phrases that mostly occur within one longer phrase are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being all words of the
    language. Rows without a language count as ``und``, null and empty texts hold no
    words, repeated rows count each time, and other columns are ignored. Within a
    stretch of about 2 MB, different phrases whose 64-bit codes are equal would be
    counted as one.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    words = stage(word_counts(rows), "phrase-words")
    known = Sieve(word_codes(words.where(F.col("n") >= least)))
    pairs = Sieve(pair_counts(rows, known).where(F.col("n") >= least))
    phrases = stage(phrase_counts(window_counts(rows, known, pairs), least), "phrases")
    counted = phrases.unionByName(words.where(F.col("n") >= least).select("lang", "phrase", "n"))

    score = F.expr("cast(n AS DECIMAL(20, 0)) * 2000000BD div (l + r)")
    cuts = part_counts(counted).withColumnRenamed("whole", "phrase").join(phrases, ["lang", "phrase"])
    lowest = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    kept = lowest.join(absorbed_phrases(phrases), ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "at.l", "at.r", "at.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("bigint")
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
