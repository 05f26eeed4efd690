"""Pack tokenised documents into sequences of fixed length with little padding.

Documents are dealt at random (by a hash of their id) into groups of bounded
size, and each group is packed alone: first-fit decreasing, where a tournament
tree over the sequences' free room finds the first that fits in logarithmic
time. Documents longer than a sequence fill whole ones first. What padding
remains is closed by cutting up the emptiest sequences of the group.

Texts are tokenised word by word through a cache, since the tokenizer splits at
white space anyway.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE = 4096
END_OF_DOCUMENT = 2
#: Documents in a group, on average.
GROUP = 1024
#: Free room from which a sequence is worth filling with a piece of another document.
WORTH_FILLING = 32
#: Words remembered per Python worker before the cache starts anew.
_CACHE = 800_000
#: A word of plain letters, and what follows it when that cannot join it in a token.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-@\\[-`{-~].*)?", re.S)


class WordTokenizer:
    """Token ids of whole texts as packed little-endian integers, for tokenizers that drop white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        if len(self.parts) > _CACHE:
            self.parts = {"": b""}
        split = {}
        for word in words:
            plain = _PLAIN.fullmatch(word)
            split[word] = (plain[1].lower(), plain[2] or "") if plain else (word, "")
        new = [part for part in {part for parts in split.values() for part in parts} if part not in self.parts]
        for i in range(0, len(new), 4096):
            block = new[i : i + 4096]
            for part, found in zip(block, self.tokenizer.encode_batch_fast(block, add_special_tokens=False)):
                self.parts[part] = np.array(found.ids, dtype=self.dtype).tobytes()
        self.words.update((w, self.parts[a] + self.parts[b]) for w, (a, b) in split.items())

    def encode(self, text: str | None) -> bytes:
        words = (text or "").replace("\n", " ").split(" ")
        if unknown := {w for w in words if w not in self.words}:
            if len(self.words) + len(unknown) > _CACHE:
                self.words, unknown = {}, set(words)
            self._learn(unknown)
        return b"".join([self.words[w] for w in words])


@lru_cache(maxsize=4)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer and cache per Python worker."""
    return WordTokenizer(path)


class FreeRoom:
    """Tournament tree over the free room of sequences: each inner node knows the larger of its two."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.tree = [room] * (2 * self.leaves)

    def first_fit(self, size: int) -> int:
        """Take ``size`` from the first sequence that has it and return its number."""
        node = 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] >= size else 2 * node + 1
        found = node - self.leaves
        self.tree[node] -= size
        while node > 1:
            node //= 2
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])
        return found


Piece = tuple[int, int, int]  # document, start, length


def pack(lengths: list[int], capacity: int = SEQUENCE) -> list[list[Piece]]:
    """Pack documents of the given lengths; every token lies in exactly one piece."""
    full = [[(i, start, capacity)] for i, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)]
    rest = sorted(((n % capacity, i) for i, n in enumerate(lengths) if n % capacity), reverse=True)
    room = FreeRoom(len(rest), capacity)
    open_: list[list[Piece]] = [[] for _ in rest]
    for n, i in rest:
        open_[room.first_fit(n)].append((i, lengths[i] - n, n))
    used = sorted(((sum(p[2] for p in pieces), pieces) for pieces in open_ if pieces), key=lambda x: x[0])
    low, high = 0, len(used) - 1
    gaps = [capacity - n for n, _ in used]
    while low < high:
        if gaps[high] < WORTH_FILLING:
            high -= 1
            continue
        doc, start, n = used[low][1].pop()
        moved = min(n, gaps[high])
        used[high][1].append((doc, start + n - moved, moved))
        gaps[high] -= moved
        gaps[low] += moved
        if moved < n:
            used[low][1].append((doc, start, n - moved))
        elif not used[low][1]:
            low += 1
    return full + [pieces for _, pieces in used if pieces]


def packed_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, end it with an end id and pack all of them.

    ``tokenizer_path`` names a tokenizer file that drops white space, readable at
    that path by every worker. Returns one row per piece: ``id, start, length,
    ids, doc_tokens, sequence_id, offset``; ``ids`` are little-endian unsigned
    32-bit integers. A null or empty text is its end id alone. Repeated rows, and
    rows without an id, are packed as documents of their own. Other columns are
    ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    groups = max(1, -(-docs.count() // GROUP))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([END_OF_DOCUMENT], dtype=tokenizer.dtype).tobytes()
        for batch in batches:
            ids = [tokenizer.encode(t.as_py()) + end for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array([tokenizer.dtype.itemsize] * len(ids), pa.int32())], ["id", "ids", "width"])

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        word_tokenizer.cache_clear()  # all documents are tokenised by now, and workers outlive this job
        table = table.sort_by([("id", "ascending"), ("ids", "ascending")])
        docs_, ids = table["id"].to_pylist(), [np.frombuffer(x, f"<u{w}") for x, w in zip(table["ids"].to_pylist(), table["width"].to_pylist())]
        out = []
        for n, pieces in enumerate(pack([len(x) for x in ids])):
            offset = 0
            for i, start, length in pieces:
                out.append((docs_[i], start, length, ids[i][start : start + length].astype("<u4").tobytes(), len(ids[i]), (key[0].as_py() << 32) + n, offset))
                offset += length
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    dealt = rows.mapInArrow(tokenise, "id bigint, ids binary, width int").withColumn("group", F.pmod(F.xxhash64("id", F.lit("packing")), F.lit(groups)))
    schema = "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return dealt.groupBy("group").applyInArrow(pack_group, schema)


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies, with a checksum of each piece's ids."""
    packed = packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
    return packed.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
