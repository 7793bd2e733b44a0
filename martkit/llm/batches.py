"""Arrow batches of documents inside a task, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are worked on at a time, unless a single text is longer.
PART_BYTES = 4 << 20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def parts_by_size(batch: pa.RecordBatch, column: int, most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose texts have about ``most`` bytes, or one text that has more."""
    part = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)) // most
    ends = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(ends, ends[1:]) if b > a)


def memory_returned(run: BatchFunction) -> BatchFunction:
    """``run``, after each batch of which Arrow gives back the memory that it holds but doesn't use.

    Spark's Python workers outlive a task.  Without this, each would keep the most that any
    of its tasks ever took.
    """

    @wraps(run)
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    return tidied
