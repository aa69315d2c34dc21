"""Groups of rows that tasks work through one after another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each combination of keys, from batches that are sorted by them."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        cuts = np.flatnonzero(np.any([x[1:] != x[:-1] for x in columns], axis=0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        if rest and any(rest[-1].column(key)[-1] != batch.column(key)[0] for key in keys):
            yield pa.Table.from_batches(rest)
            rest = []
        for start, end in zip(bounds[:-2], bounds[1:-1], strict=True):
            yield pa.Table.from_batches([*rest, batch.slice(start, end - start)])
            rest = []
        rest.append(batch.slice(bounds[-2]))
    if rest:
        yield pa.Table.from_batches(rest)
