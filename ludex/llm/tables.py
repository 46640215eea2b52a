"""Steps that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows that arrive sorted by a 64-bit key, cut so that no group of equal keys is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and keys[0] != held[-1].column(key)[-1].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if len(starts):
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held = []
            batch = batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
