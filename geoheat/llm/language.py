"""Language of a text: known words first, character n-grams for the rest.

Each language has a table of word frequencies and one of n-gram frequencies for
every length. A word that any language knows is scored by the logarithm of its
frequency in each. An unknown word falls back to its longest n-grams of which any
is known, and from there to ever shorter ones. (Jauhiainen, Lindén and Jauhiainen,
"HeLI, a word-based backoff method for language identification", 2016.)
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.labelled import fold
from geoheat.llm.sorted_groups import batches_of
from geoheat.sources.store import stage

#: Documents learned from, shared evenly among the languages, and most languages learned (the most frequent ones).
MAX_EXAMPLES, MAX_LANGUAGES = 4096, 256
#: Lengths of n-grams, in the order of falling back. Length 0 stands for whole words.
SIZES = (4, 3, 2, 1)
#: Example documents that hold a word before it counts as known.
MIN_DOCUMENTS = 2
#: What a word or n-gram that a language lacks is worth there: as much as one seen this often in its table.
UNSEEN = 0.1
#: Scores that a task remembers, one per word and language.
_REMEMBERED = 1_000_000
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def words_of(text: str | None) -> Counter:
    """The words of a text in small letters, with their counts."""
    return Counter(_WORD.findall((text or "").lower()))


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word, whose ends are marked by blanks; a whole word for size 0."""
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)] if size else [word]


class LanguageModel:
    """Log frequencies of words and n-grams in every language.

    ``counts`` are rows ``size, item, language, n``.
    """

    def __init__(self, counts: Iterable[tuple[int, str, str, int]]):
        self.held: dict[int, dict[str, list[tuple[str, int]]]] = {size: {} for size in (0, *SIZES)}
        totals: Counter = Counter()
        for size, item, language, n in counts:
            totals[size, language] += n
            self.held[size].setdefault(item, []).append((language, n))
        self.languages = sorted({language for _, language in totals})
        self.totals = {size: np.log([max(totals[size, language], 1) for language in self.languages]) for size in self.held}
        self.frequencies: dict[str, np.ndarray] = {}
        # Scores of words met before: their places in a table of bounded size.
        self.places: dict[str, int] = {}
        self.scores = np.zeros((_REMEMBERED // max(len(self.languages), 1) + 1, len(self.languages)))

    def _frequency(self, size: int, item: str) -> np.ndarray | None:
        if size and item in self.frequencies:
            return self.frequencies[item]
        if item not in self.held[size]:
            return None
        held = dict(self.held[size][item])
        found = np.log([held.get(language, UNSEEN) for language in self.languages]) - self.totals[size]
        if size:
            self.frequencies[item] = found
        return found

    def word_score(self, word: str) -> np.ndarray:
        """The log frequency of a word in each language, by the first table that knows it or parts of it."""
        for size in (0, *SIZES):
            found = [f for g in grams(word, size) if (f := self._frequency(size, g)) is not None]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages))

    def _remember(self, new: list[str], wanted: tuple[str, ...]) -> None:
        """Give ``new`` words a place; in a full table, the ``wanted`` words begin a new one."""
        if len(self.places) + len(new) > len(self.scores):
            self.places.clear()
            new = [*wanted]
        for word in new:
            self.scores[len(self.places)] = self.word_score(word)
            self.places[word] = len(self.places)

    def text_score(self, words: Counter) -> np.ndarray:
        """The sum of the scores of all words."""
        total = np.zeros(len(self.languages))
        for some in batched(words, len(self.scores)):
            places = [*map(self.places.get, some)]
            if None in places:
                self._remember([word for word, place in zip(some, places) if place is None], some)
                places = [*map(self.places.get, some)]
            total += np.fromiter(map(words.get, some), float, len(some)) @ self.scores.take(places, axis=0)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share among all; ``und`` and 0 for a text without letters."""
        words = words_of(text)
        if not words or not self.languages:
            return "und", 0.0
        total = self.text_score(words)
        likelihood = np.exp(total - total.max())
        best = int(likelihood.argmax())
        return self.languages[best], float(likelihood[best] / likelihood.sum())


def example_documents(labelled: DataFrame, id_col: str, lang_col: str, text_col: str) -> DataFrame:
    """About ``MAX_EXAMPLES`` different texts ``language, text``, drawn by a hash of the id, as many for each language."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    sizes = rows.groupBy(F.col(lang_col).alias("language")).agg(F.count(F.lit(1)).alias("documents"))
    sizes = sizes.orderBy(F.desc("documents"), "language").limit(MAX_LANGUAGES)
    # A document is drawn if the hash of its id lies in its language's share of all hashes.
    share = F.lit(float(MAX_EXAMPLES)) / F.count(F.lit(1)).over(Window.partitionBy()) / F.col("documents")
    sizes = sizes.select("language", share.alias("share"))
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    rows = rows.select(F.col(lang_col).alias("language"), F.col(text_col).alias("text"), place.alias("place"))
    return rows.join(F.broadcast(sizes), "language").where("place < share").select("language", "text").distinct()


def learned_counts(examples: DataFrame) -> DataFrame:
    """``size, item, language, n`` of the words that several example texts hold, and of all n-grams seen twice."""
    schema = pa.schema([("size", pa.int32()), ("item", pa.string()), ("language", pa.string()), ("n", pa.int64()), ("documents", pa.int64())])
    names = "size int, item string, language string, n bigint, documents bigint"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, holders = Counter(), Counter()
            for language, text in zip(*(c.to_pylist() for c in batch.columns)):
                here = {(word, language): n for word, n in words_of(text).items()}
                counts.update(here)
                holders.update(here.keys())
            yield from batches_of(((0, *key, n, holders[key]) for key, n in counts.items()), schema)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for word, language, n in zip(*(c.to_pylist() for c in batch.columns)):
                for size in SIZES:
                    for gram in grams(word, size):
                        counts[size, gram, language] += n
            yield from batches_of(((*key, n, n) for key, n in counts.items()), schema)

    def summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("size", "item", "language").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))

    words = stage(summed(examples.mapInArrow(count_words, names)), "language-words")
    parts = summed(words.select("item", "language", "n").mapInArrow(count_grams, names))
    return words.unionByName(parts).where(F.col("documents") >= MIN_DOCUMENTS).drop("documents")


def predicted_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id, language, score``: the language of every document, one row per input row.

    The model is learned from ``labelled``, documents with a language; about
    ``MAX_EXAMPLES`` of them are used. The score is the language's share of the
    likelihood, between 0 and 1. Null texts, texts without a letter and all texts, if
    nothing was learned, are ``und`` with score 0. Ties go to the first language by
    name. Rows without an id are predicted too, repeated rows each give a row, and
    other columns are ignored.
    """
    examples = stage(example_documents(labelled, id_col, lang_col, text_col), "language-examples")
    learned = learned_counts(examples).toArrow()
    model = LanguageModel(zip(*(learned[c].to_pylist() for c in ("size", "item", "language", "n"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["id", "language", "score"]
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, language string, score double")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    predicted = predicted_languages(docs, docs.where(~held_out)).withColumnRenamed("id", "doc_id")
    return predicted.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
