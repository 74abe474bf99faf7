"""Joins in which the rows that live in a part meet the rows that visit it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """``part, visits, rows`` from a partition sorted by its columns ``part`` and ``visits``.

    The residents of a part come together in one batch, which must fit in
    memory.  Visitors follow batch by batch.
    """
    held: list[pa.RecordBatch] = []
    here = None

    def residents() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        if not len(batch):
            continue
        parts, visits = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "visits"))
        edges = (np.flatnonzero((parts[1:] != parts[:-1]) | (visits[1:] != visits[:-1])) + 1).tolist()
        for a, b in zip([0, *edges], [*edges, len(parts)]):
            if held and (parts[a] != here or visits[a]):
                yield here, False, residents()
                held = []
            here = parts[a]
            if visits[a]:
                yield here, True, batch.slice(a, b - a)
            else:
                held.append(batch.slice(a, b - a))
    if held:
        yield here, False, residents()
