"""Toxicity by the nearest labelled examples in TF-IDF space.

A text is a vector over all its words. Terms (words and word beginnings) whose
presence is associated with the label in a bounded labelled sample are *marked*:
they keep their full TF-IDF weight, while all other words are scaled to weigh
together as much as one term of that many occurrences. Most of that weight only
says how many they are, which keeps one stray insult in a long text from deciding;
the rest lies on the words themselves, so copies of an example are found whatever
their words.
Inverse document frequencies come from all documents.

The examples lie in an inverted index whose postings of marked terms are cut into
blocks. For each marked term and block the index knows the largest weight; with the
best agreement of the other words in a block it bounds the cosine of every example
there. Blocks are visited by falling bound until none can beat the neighbours
found: the result is the exact nearest set.

The score is the neighbours' vote, each weighted by the inverse of its distance;
the neighbours and the marked terms found are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.llm.labelled import fold, labelled_sample
from geoheat.sources.store import stage

#: Most labelled rows that terms and examples are taken from.
MAX_EXAMPLES = 8192
#: Least G-test value of a marked term. (Its presence goes with the label far more often than chance allows.)
MIN_ASSOCIATION = 25.0
#: Letters of a word beginning.
STEM = 5
NEIGHBOURS = 16
#: Added to a neighbour's distance before it is inverted, so that equal vectors do not outvote all others.
NEARNESS = 0.01
#: Part of the squared length of a text's other words that only says how many they are.
COMMON = 0.7
#: Cosines that differ by less count as equal.
TIE = 1e-12
#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Documents that a Python worker handles at a time.
BATCH = 256
_WORD = re.compile(r"\w+")


def terms_of(text: str | None) -> set[str]:
    """The words and word beginnings (``abcde*``) of a text."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {word[:STEM] + "*" for word in words if len(word) > STEM}


class BlockMaxIndex:
    """Labelled examples, searched exactly by cosine with per-block bounds.

    ``vectors`` are pairs of ascending term numbers and weights of at most unit
    length. Terms below ``marked`` have bounds per block, the others are summed first:
    those that one example in ``FREQUENT`` holds as matrices of ``ROWS`` terms, the rest by their postings.
    """

    BLOCK, FREQUENT, ROWS = 64, 25, 128

    def __init__(self, ids: list[int], labels: list[int], vectors: list[tuple[np.ndarray, np.ndarray]], terms: int, marked: int):
        # Examples with the same strongest marked term share blocks, which keeps the bounds tight.
        def strongest(i: int) -> int:
            held = np.searchsorted(vectors[i][0], marked)
            return int(vectors[i][0][np.argmax(vectors[i][1][:held])]) if held else marked

        order = sorted(range(len(ids)), key=lambda i: (strongest(i), len(vectors[i][0]), ids[i]))
        self.ids = np.array([ids[i] for i in order], dtype=np.int64)
        self.labels = np.array([labels[i] for i in order], dtype=np.float64)
        self.marked, self.blocks = marked, -(-len(order) // self.BLOCK)
        term = np.concatenate([vectors[i][0] for i in order] or [np.zeros(0, int)])
        weight = np.concatenate([vectors[i][1] for i in order] or [np.zeros(0)])
        place = np.repeat(np.arange(len(order), dtype=np.int32), [len(vectors[i][0]) for i in order])
        by_term = np.argsort(term, kind="stable")
        term, self.place, self.weight = term[by_term], place[by_term], weight[by_term]
        self.first = np.searchsorted(term, np.arange(terms + 1))
        held = self.first[marked]
        cell = term[:held] * self.blocks + self.place[:held] // self.BLOCK
        self.starts = np.searchsorted(cell, np.arange(marked * self.blocks + 1))
        self.most = np.zeros(marked * self.blocks)
        np.maximum.at(self.most, cell, self.weight[:held])
        self.most = self.most.reshape(marked, self.blocks)

        held = np.diff(self.first)
        held[:marked] = 0
        self.frequent = np.nonzero(held * self.FREQUENT > len(order))[0]
        self.row = np.full(terms, -1, dtype=np.int32)
        self.row[self.frequent] = np.arange(len(self.frequent))

    def _matrix(self, terms: np.ndarray) -> np.ndarray:
        """Weights of some terms in every example."""
        found = np.zeros((len(terms), len(self.ids)))
        for row, t in zip(found, terms):
            at = slice(self.first[t], self.first[t + 1])
            row[self.place[at]] = self.weight[at]
        return found

    def agreements(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The part of every example's cosine with each of ``vectors`` that comes from terms without bounds."""
        queries, found = np.zeros((len(vectors), len(self.frequent))), np.zeros((len(vectors), len(self.ids)))
        for query, agreement, (terms, weights) in zip(queries, found, vectors):
            cut = np.searchsorted(terms, self.marked)
            terms, weights = terms[cut:], weights[cut:]
            rows = self.row[terms]
            query[rows[rows >= 0]] = weights[rows >= 0]
            terms, weights = terms[rows < 0], weights[rows < 0]
            starts, sizes = self.first[terms], self.first[terms + 1] - self.first[terms]
            at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            agreement += np.bincount(self.place[at], np.repeat(weights, sizes) * self.weight[at], len(self.ids))
        # The matrix of all frequent terms is far larger than their postings, so a part of it is made at a time.
        for i in range(0, len(self.frequent), self.ROWS):
            found += queries[:, i : i + self.ROWS] @ self._matrix(self.frequent[i : i + self.ROWS])
        return found

    def search(self, vector: tuple[np.ndarray, np.ndarray], agreement: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples and all that tie with the last, nearest first, without the example ``own``.

        ``agreement`` is the vector's row of ``agreements`` and is added to.
        """
        places, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        if not len(self.ids):
            return places, cosines
        cut = np.searchsorted(vector[0], self.marked)
        terms, weights = vector[0][:cut], vector[1][:cut]
        bounds = weights @ self.most[terms] + np.maximum.reduceat(agreement, np.arange(0, len(agreement), self.BLOCK))
        for block in np.argsort(-bounds, kind="stable"):
            if len(places) >= k and bounds[block] < cosines[-1] - TIE:
                break
            first = block * self.BLOCK
            found = agreement[first : first + self.BLOCK]
            for term, weight in zip(terms, weights):
                cell = term * self.blocks + block
                at = slice(self.starts[cell], self.starts[cell + 1])
                found[self.place[at] - first] += weight * self.weight[at]
            here = np.arange(first, first + len(found))
            if own is not None:
                found, here = found[self.ids[here] != own], here[self.ids[here] != own]
            if len(places) >= k:
                near = found >= cosines[-1] - TIE
                found, here = found[near], here[near]
            places, cosines = np.concatenate([places, here]), np.concatenate([cosines, found])
            best = np.lexsort((self.ids[places], -cosines))
            if len(best) > k:
                best = best[: np.searchsorted(-cosines[best], TIE - cosines[best[k - 1]], "right")]
            places, cosines = places[best], cosines[best]
        return places, cosines


class Vocabulary:
    """Numbers of the marked terms, which come first, and of all other words of the examples."""

    def __init__(self, marked: list[str], words: list[str]):
        self.marked = marked
        self.numbers = {t: i for i, t in enumerate([*marked, ""])}  # the empty word stands for the number of words
        for word in words:
            self.numbers.setdefault(word, len(self.numbers))
        self.stems = {t[:-1]: i for i, t in enumerate(marked) if t.endswith("*")}
        #: Set once the documents are counted; the last value is that of words no example holds.
        self.idf = np.ones(len(self.numbers) + 1)

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray, float, int]:
        """Ascending term numbers and their counts, the weight of all words that no example holds, and the number of words."""
        words = Counter(_WORD.findall((text or "").lower()))
        counts = np.fromiter(words.values(), np.int32, len(words))
        terms = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))
        unknown = np.log1p(counts[terms < 0])
        held = dict(zip(terms[terms >= 0].tolist(), counts[terms >= 0].tolist()))
        held[len(self.marked)] = 0
        for word in [w for w in words if w[:STEM] in self.stems and len(w) > STEM]:
            number = self.stems[word[:STEM]]
            held[number] = held.get(number, 0) + words[word]
        terms = np.fromiter(held, np.int32, len(held))
        order = np.argsort(terms)
        return terms[order], np.fromiter(held.values(), np.int32, len(held))[order], float(unknown @ unknown), int(counts.sum())

    def vector(self, terms: np.ndarray, counts: np.ndarray, unknown: float, total: int) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights of a counted text; with the words that no example holds, the vector has unit length."""
        weights = np.log1p(counts) * self.idf[terms]
        marked = np.searchsorted(terms, len(self.marked))
        words = weights[marked + 1 :]
        together, length = np.log1p(max(total, 1)), np.sqrt(words @ words + unknown * self.idf[-1] ** 2)
        words *= together * np.sqrt(1 - COMMON) / (length or 1.0)
        weights[marked] = together * np.sqrt(COMMON)
        return terms, weights / np.sqrt(weights[:marked] @ weights[:marked] + together**2)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``BATCH`` at a time."""
    return (batch.slice(i, BATCH) for batch in batches for i in range(0, len(batch), BATCH))


def _terms(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Terms whose presence goes with the label, and all other words: ``texts`` holds ``text, label`` of the bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                found = terms_of(text.as_py())
                seen.update(found)
                if label:
                    toxic.update(found)
            names = list(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([seen[t] for t in names], pa.int64()), pa.array([toxic[t] for t in names], pa.int64())],
                ["term", "seen", "toxic"],
            )

    total, positive = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = positive / max(total, 1)
    counts = texts.select("text", "label").mapInArrow(run, "term string, seen bigint, toxic bigint")
    counts = counts.groupBy("term").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))

    def part(observed: F.Column, expected: F.Column) -> F.Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    clean = F.col("seen") - F.col("toxic")
    strength = 2 * (part(F.col("toxic"), F.col("seen") * share) + part(clean, F.col("seen") * (1 - share)))
    marked = F.coalesce(strength >= MIN_ASSOCIATION, F.lit(False))
    found = counts.select("term", marked.alias("marked")).where("marked OR NOT endswith(term, '*')").orderBy("term").toArrow()
    return found.filter(found["marked"])["term"].to_pylist(), found.filter(pc.invert(found["marked"]))["term"].to_pylist()


_COUNTED = "id bigint, terms array<int>, counts array<int>, unknown double, total bigint"


def _counted(docs: DataFrame, vocabulary: Broadcast[Vocabulary]) -> DataFrame:
    """``Vocabulary.count`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            terms, counts, unknown, total = zip(*(vocabulary.value.count(text.as_py()) for text in batch.column(1)))
            columns = [pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32())), pa.array(unknown, pa.float64()), pa.array(total, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "terms", "counts", "unknown", "total"])

    return docs.select("id", "text").mapInArrow(run, _COUNTED)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The documents of a batch of ``_counted``, their lists as arrays."""
    terms, counts = (batch.column(c) for c in (1, 2))
    ends = terms.offsets.to_numpy()
    lists = [c.values.to_numpy() for c in (terms, counts)]
    for i, (unknown, total) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())):
        yield *(c[ends[i] : ends[i + 1]] for c in lists), unknown, total


def _document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term, counted batch by batch before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            held, times = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            counts[held] += times
        held = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held])], ["term", "n"])

    found = counted.select("terms").mapInArrow(run, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(terms, dtype=np.int64)
    frequencies[found["term"].to_numpy()] = found["n"].to_numpy()
    return frequencies


def toxicity_scores(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by its nearest labelled examples.

    ``labels`` holds ``doc_id`` and 0/1 labels that may be learned from; at most
    ``MAX_EXAMPLES`` of them are used. Returns ``id, score, neighbours, terms``,
    one row per input row: the share of the distance-weighted vote for label 1,
    the first ``NEIGHBOURS`` examples that voted, nearest first, and the marked
    terms found. Examples that tie all vote, so ids never decide a score. A
    document is never its own neighbour. Null and empty texts, and texts that share
    no word with any example, are equally near to all examples without marked terms
    and get the share of label 1 among them. Without examples, every score is 0 and no neighbours are
    named. Of a labelled id with several texts the smallest is the example. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sample = labelled_sample(labels, label_col, MAX_EXAMPLES)
    examples = stage(rows.join(F.broadcast(sample), "id").groupBy("id", "label").agg(F.min("text").alias("text")), "toxicity-examples")
    # Copies of one text would make all its words look associated with its label.
    vocabulary = Vocabulary(*_terms(examples.dropDuplicates(["text"])))
    # Workers read a broadcast value from its file; a closure of that size would be held twice, packed and unpacked.
    share = docs.sparkSession.sparkContext.broadcast
    shared = share(vocabulary)
    counted = stage(_counted(rows, shared), "toxicity-terms")
    total, terms = counted.count(), len(vocabulary.numbers)
    frequencies = np.append(_document_frequencies(counted, terms), 0)
    vocabulary.idf = np.log((total + 1) / (frequencies + 1)) + 1

    vectors, ids, known = [], [], {e.id: e.label for e in examples.select("id", "label").collect()}
    for batch in _counted(examples, shared).toArrow().to_batches():
        vectors += [vocabulary.vector(*row) for row in _rows(batch)]
        ids += batch.column(0).to_pylist()
    weigh = Vocabulary(vocabulary.marked, [])  # the words themselves are not needed any more
    weigh.idf = vocabulary.idf
    searched = share((BlockMaxIndex(ids, [known[i] for i in ids], vectors, terms, len(vocabulary.marked)), weigh))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weigh = searched.value
        own = set(index.ids.tolist())
        for batch in _parts(batches):
            scores, neighbours, names = [], [], []
            vectors = [weigh.vector(*row) for row in _rows(batch)]
            for i, vector, agreement in zip(batch.column(0).to_pylist(), vectors, index.agreements(vectors)):
                places, cosines = index.search(vector, agreement, NEIGHBOURS, i if i in own else None)
                votes = 1 / (NEARNESS + np.clip(1 - cosines, 0, None))
                scores.append(min(1.0, float(votes @ index.labels[places] / votes.sum())) if len(places) else 0.0)
                neighbours.append(index.ids[places[:NEIGHBOURS]])
                names.append([weigh.marked[t] for t in vector[0][vector[0] < index.marked]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(neighbours, pa.list_(pa.int64())), pa.array(names, pa.list_(pa.string()))],
                ["id", "score", "neighbours", "terms"],
            )

    return counted.mapInArrow(run, "id bigint, score double, neighbours array<bigint>, terms array<string>")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    held_out = fold("doc_id", 4) == 2
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = toxicity_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels)
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "neighbours", "terms"
    )
