"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every position, the polynomial hash of all
characters before it. The hash of any span follows from two entries, so equal
spans are recognised at any offset in constant time, and the longest common
extension of two positions is found by binary search.

A fingerprint holds the hash of the whole text and the smallest distinct hashes
of its windows of ``WINDOW`` characters. Two fingerprints estimate how much of
their texts is shared without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes are taken modulo this prime, with two bases for whole texts and extensions.
PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)
#: Characters in a window, and window hashes kept in a fingerprint.
WINDOW, KEPT = 16, 64


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for numbers below 2**63."""
    x = (x & PRIME) + (x >> 31)
    x = (x & PRIME) + (x >> 31)
    return np.where(x >= PRIME, x - PRIME, x)


class _Powers:
    """Powers of a base and of its inverse, extended as texts need them."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, PRIME)
        self.tables = [np.ones(1, dtype=np.int64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        while len(self.tables[0]) < n:
            size = len(self.tables[0])
            self.tables = [np.concatenate([t, _reduced(t * pow(b, size, PRIME))]) for t, b in zip(self.tables, self.bases)]
        return self.tables


_POWERS = [_Powers(b) for b in BASES]


class PrefixHashes:
    """Prefix arrays of a text."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64) + 1
        self.length = len(codes)
        self.inverse = [p.upto(self.length + 1)[1] for p in _POWERS]
        terms = (_reduced(codes * p.upto(self.length + 1)[0][: self.length]) for p in _POWERS)
        self.prefix = [np.concatenate([[0], _reduced(np.cumsum(t))]) for t in terms]

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of a span, the same wherever its characters stand."""
        return tuple(int(p[end] - p[start]) * int(i[start]) % PRIME for p, i in zip(self.prefix, self.inverse))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of ``size`` characters under the first base; shorter texts are one window."""
        count = max(1, self.length - size + 1)
        prefix = self.prefix[0]
        between = prefix[min(size, self.length) :][:count] - prefix[:count]
        return _reduced(np.where(between < 0, between + PRIME, between) * self.inverse[0][:count])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from the two positions on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _smallest(hashes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` smallest distinct hashes, or all of them if there are fewer."""
    some = 2 * count
    while True:
        few = np.unique(hashes if some >= len(hashes) else np.partition(hashes, some)[:some])
        if len(few) >= count or some >= len(hashes):
            return few[:count]
        some *= 8


def fingerprint(hashes: PrefixHashes) -> str:
    """Length, hash of the whole text and the kept window hashes, in hexadecimal."""
    if not hashes.length:
        return "0-0"
    # Window hashes are scrambled, so that the smallest are a fair sample of the windows.
    mixed = hashes.windows(WINDOW).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    whole = "".join(f"{h:08x}" for h in hashes.span(0, hashes.length))
    return f"{hashes.length:x}-{whole}-{_smallest(mixed, KEPT).astype('>u4').tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """Estimated share of text in common, from 0 to 1; equal fingerprints give 1."""
    if a == b:
        return 1.0
    x, y = ({p[i : i + 8] for i in range(0, len(p), 8)} for p in (f.split("-")[2] if f.count("-") == 2 else "" for f in (a, b)))
    if not x or not y:
        return 0.0
    # The smallest hashes of the union are a sample of it; twice the shared part by the sum of both is the share in common.
    union = sorted(x | y)[: KEPT if max(len(x), len(y)) == KEPT else None]
    shared = sum(h in x and h in y for h in union) / len(union)
    return 2 * shared / (1 + shared)


def compare_texts(rows: DataFrame, text_col: str, other_cols: list[str]) -> DataFrame:
    """Fingerprint the text of every row and compare it with other texts of the row.

    Adds ``fingerprint`` and, for each of ``other_cols``, ``<col>_fingerprint``,
    ``<col>_likeness`` and ``<col>_common_start``, the length of the common
    beginning. The texts themselves are left out, all other columns are kept. Null
    texts are taken as empty, and two empty texts are equal.
    """
    kept = [c for c in rows.columns if c not in (text_col, *other_cols)]
    added = [("fingerprint", "string")]
    for c in other_cols:
        added += [(f"{c}_fingerprint", "string"), (f"{c}_likeness", "double"), (f"{c}_common_start", "bigint")]
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept), *(f"`{n}` {t}" for n, t in added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, tuple[PrefixHashes, str]] = {}
        for batch in batches:
            out: list[tuple] = []
            for texts in zip(*(batch.column(c) for c in (text_col, *other_cols))):
                texts = [t.as_py() or "" for t in texts]
                # In sorted tables one row's other text is often the next row's own.
                known = {}
                for t in texts:
                    if t not in known:
                        known[t] = last.get(t) or ((h := PrefixHashes(t)), fingerprint(h))
                (own, name), *others = (known[t] for t in texts)
                row = [name]
                for other, other_name in others:
                    row += [other_name, likeness(name, other_name), own.common_extension(0, other, 0)]
                out.append(tuple(row))
                last = known
            types = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
            columns = [pa.array(c, types[t]) for c, (_, t) in zip(zip(*out) if out else ([] for _ in added), added)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *(n for n, _ in added)])

    return rows.select(*kept, text_col, *other_cols).mapInArrow(run, schema)
