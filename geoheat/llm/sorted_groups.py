"""Walk over groups of rows in partitions that are sorted by their key.

For many small groups this is far cheaper than one grouped call each, and a
group is held only while it is worked on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Yield ``(key, rows)`` for runs of rows that agree in the first ``keys`` columns."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for key, members in groupby(rows, key=lambda row: row[:keys]):
        yield key, list(members)


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into record batches."""
    waiting: list[tuple] = []

    def packed() -> pa.RecordBatch:
        columns = zip(*waiting) if waiting else ([] for _ in schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield packed()
            waiting = []
    yield packed()
