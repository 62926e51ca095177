"""Helpers for the Arrow functions that Spark runs over partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def texts_as_bytes(column: pa.Array, rows: int = 500) -> Iterator[bytes]:
    """UTF-8 bytes of each text, copied ``rows`` texts at a time; a null text counts as empty."""
    for at in range(0, len(column), rows):
        for text in column.slice(at, rows).cast(pa.binary()).to_pylist():
            yield text or b""


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that makes much of each row."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet (Spark ignores case in names)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of rows that agree on ``key``, which sorted partitions hold together.

    Only the run in progress is kept between batches.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:], strict=False):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)
