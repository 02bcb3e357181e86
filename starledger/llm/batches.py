"""Reading Arrow batches of documents in slices of bounded size.

Spark hands a task batches of a fixed number of rows. Texts differ in length
by orders of magnitude, so the operators that build an index or a matrix over
a batch cut it by bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``limit`` bytes in each.

    A row is never cut: a single longer text makes a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def texts_utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of ``column`` as UTF-8; null as no bytes."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]
