"""Cells of rows that one task compares with each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``cell`` so that no cell is split between two of them."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        whole = pa.Table.from_batches([batch])
        held = whole if held is None else pa.concat_tables([held, whole])
        cells = held.column("cell").to_numpy()
        last = int(np.searchsorted(cells, cells[-1]))
        if last:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None:
        yield held
