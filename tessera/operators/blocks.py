"""Groups of rows passed to Arrow functions without one call for each group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``block``; they lie together, but may go over several batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = batch.column("block").to_numpy()
        ends = [*(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else []
        start = 0
        for end in ends:
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last, start = keys[start], end
    if held:
        yield pa.Table.from_batches(held)
