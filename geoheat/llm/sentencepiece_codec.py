"""Encode texts to the ids of a SentencePiece model, and decode them.

An Aho-Corasick automaton over all pieces reads a word once and reports, through
its output links, every piece that ends at each character. The best encoding up
to that character is relaxed from the best encodings up to where those pieces
begin.

* For a unigram model the path with the highest sum of scores wins.
* A BPE model is defined by its order of merges, not by a sum. There, a piece may
  only follow another if merging their joint text gives back exactly these two.
  One path satisfies this at every character, and it is the one that the merges
  would give.

Pieces never reach from a letter into the blank after it, so texts are encoded
word by word through a cache. Characters without a piece become byte pieces.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
#: Words remembered per Python worker before the cache starts anew.
_CACHE = 500_000
#: Ways to cut a text into words, the finest first. A way serves a model if each of its pieces lies within a word.
_WORDS = [regex.compile(w) for w in (f"{BLANK}*(?:\\p{{L}}+|[^\\p{{L}}{BLANK}]+)|{BLANK}+", f"{BLANK}*[^{BLANK}]+|{BLANK}+", "(?s).+")]


class _Remembered(dict):
    """Results of a function by its argument."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        found = self[key] = self.compute(key)
        return found

    def trim(self) -> None:
        """Start anew when full."""
        if len(self) > _CACHE:
            self.clear()


class Codec:
    """Encoder and decoder for a model without normalisation that puts a blank before each text."""

    def __init__(self, path: str, merges: bool = True):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        self.unknown = model.unk_id()
        self.merges = merges
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.texts = [b""] * size
        for piece, i in self.pieces.items():
            self.texts[i] = piece.replace(BLANK, " ").encode()
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.characters = {p for p in self.pieces if len(p) == 1}
        self.cut = next(way for way in _WORDS if all(map(way.fullmatch, self.pieces)))
        self.follows = _Remembered(self._may_follow)
        self.words = _Remembered(self._encode_word)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every piece and its length; decoding does without it."""
        automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            automaton.add_word(piece, (piece, len(piece)))
        automaton.make_automaton()
        return automaton

    def merged(self, text: str) -> list[str]:
        """Merge neighbours while a piece covers them, the best score first, then the leftmost."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > -np.inf:
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            for i in (at - 1, at):
                if 0 <= i < len(pairs):
                    pairs[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        return self.merged("".join(pair)) == [p for p in pair if p]

    def _best_path(self, part: str) -> list[int]:
        """Ids of a part whose characters all have pieces."""
        # The best piece that ends at each character; the last entry, reached as number -1, stands for the start.
        best: list[str | None] = [None] * len(part) + [""]
        if self.merges:
            follows = self.follows
            for last, (piece, length) in self.automaton.iter(part):
                if best[last] is None and (before := best[last - length]) is not None and follows[before, piece]:
                    best[last] = piece
        else:
            totals = [-np.inf] * len(part) + [0.0]
            for last, (piece, length) in self.automaton.iter(part):
                if (total := totals[last - length] + self.scores[piece]) > totals[last]:
                    best[last], totals[last] = piece, total
        ids, last = [], len(part) - 1
        while last >= 0:
            piece = best[last]
            ids.append(self.pieces[piece])
            last -= len(piece)
        return ids[::-1]

    def _encode_word(self, word: str) -> bytes:
        if self.characters.issuperset(word):
            return array("i", self._best_path(word)).tobytes()
        ids: list[int] = []
        for known, run in groupby(word, self.characters.__contains__):
            part = "".join(run)
            if known:
                ids += self._best_path(part)
            else:
                ids += [self.bytes.get(b, self.unknown) for b in part.encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown]
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; an empty one has none."""
        if not text:
            return np.zeros(0, dtype="<i4")
        self.words.trim()
        self.follows.trim()
        words = self.cut.findall(BLANK + text.replace(" ", BLANK))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; the blank before it is taken off, and bytes that are no UTF-8 are replaced."""
        return b"".join(map(self.texts.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """One codec and cache per Python worker."""
    return Codec(path)


def encoded(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids`` per row, with the model file at ``model_path`` on every worker; null and empty texts have no ids. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [codec(model_path).encode(t.as_py()) for t in batch.column(1)]
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, "<i4"), *found])))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), text_col).mapInArrow(run, "id bigint, ids array<int>")


def decoded(rows: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """The rows with their ids' ``text``, which replaces a column of that name; null ids give a null text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        # Row by row: the Python numbers of a whole batch would take ten times its size.
        return pa.array([codec(model_path).decode(i.values.to_pylist()) if i.is_valid else None for i in ids], pa.string())

    return rows.withColumn("text", decode(ids_col))


def default_model() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of every document, and the checksum of the text that they decode to."""
    ids = encoded(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_model())
    return decoded(ids, default_model()).select(F.col("id").alias("doc_id"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
