"""Packing of tokenised documents into training sequences of balanced cost."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lanstat.llm.bpe import word_ids, words

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
WINDOW = 1 << 20  # tokens that a task holds at once
_LOCAL_BITS = 33


def _capacities(total: int, size: int, last: bool) -> list[int]:
    """Sequences for ``total`` tokens: full ones and, at the end, powers of two, which need no padding."""
    rest = total % size if last else 0
    return [size] * (total // size) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def balance(lengths: list[int], size: int, last: bool = True, square: float = 1 / 24576) -> Iterator[tuple[int, int, int, int, int]]:
    """Deal documents of these ``lengths`` over sequences; yields (document, start, length, sequence, offset).

    A piece of n tokens costs ``n + square * n * n``: the linear layers plus
    attention within the piece (by default, for a model 4,096 wide).  Pieces
    go, in descending order, to the sequence of the lowest cost that has room
    for them; one that fits nowhere whole is cut where the roomiest ends.
    Sequence -1 holds what is left over when ``last`` is false.
    """
    rooms = np.array(_capacities(sum(lengths), size, last), dtype=np.int64)
    ends, costs = rooms.copy(), np.zeros(len(rooms))
    pieces = [(min(size, n - at), doc, at) for doc, n in enumerate(lengths) for at in range(0, n, size)]
    for length, doc, start in sorted(pieces, key=lambda p: (-p[0], p[1], p[2])):
        while length:
            fits = np.flatnonzero(rooms >= length)
            to = int(fits[np.argmin(costs[fits])]) if len(fits) else int(np.argmax(rooms)) if len(rooms) else 0
            part = min(length, int(rooms[to])) if len(rooms) else 0
            if not part:
                yield doc, start, length, -1, 0
                break
            yield doc, start, part, to, int(ends[to] - rooms[to])
            rooms[to] -= part
            costs[to] += part + square * part * part
            start, length = start + part, length - part


def pack(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document of ``df`` into sequences of ``size`` tokens at most; one row per piece.

    A document is its text's ids, as ``tokenizers`` gives them for the file at
    ``tokenizer``, and ``end_id``; a null text is empty and leaves just that.
    Each row has the key, where the piece starts in its document and how long
    it is, its ids (little-endian unsigned 32-bit), the document's length, and
    its place in its sequence.  Rows that repeat a key are documents of their own.

    Each task packs the rows of its partition, a window of documents at a time,
    so nothing is shuffled, memory is bounded and a lost task repeats exactly.
    What a window leaves over goes into the next; a partition's last tokens
    form sequences whose lengths are powers of two and need no padding.
    """
    columns = df.select(key, text)
    kind = columns.schema[0].dataType.simpleString()
    name = columns.columns[0]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = word_ids(tokenizer).__getitem__
        closing = int(end_id).to_bytes(4, "little")
        first = TaskContext.get().partitionId() << _LOCAL_BITS
        held: list[tuple] = []  # key, ids still to place, where they start in the document, its length

        def place(last: bool) -> pa.RecordBatch:
            nonlocal first, held
            rows, left, used = [], [], 0
            for doc, start, length, sequence, offset in balance([len(h[1]) // 4 for h in held], size, last):
                own, ids, begun, total = held[doc]
                ids = ids[4 * start : 4 * (start + length)]
                if sequence < 0:
                    left.append((own, ids, begun + start, total))
                else:
                    rows.append((own, begun + start, length, ids, total, first + sequence, offset))
                    used = max(used, sequence + 1)
            first, held = first + used, left
            values = list(zip(*rows, strict=True)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(values[0], key_type), *map(pa.array, values[1:3], [pa.int64()] * 2), pa.array(values[3], pa.binary()), *map(pa.array, values[4:], [pa.int64()] * 3)], names)

        key_type, names = pa.int64(), [name, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        waiting = 0
        for batch in batches:
            key_type = batch.schema.field(0).type
            for own, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = b"".join(map(of, words(value.as_py() or ""))) + closing
                held.append((own, ids, 0, len(ids) // 4))
                waiting += len(ids) // 4
                if waiting >= WINDOW:
                    yield place(last=False)
                    waiting = sum(len(h[1]) // 4 for h in held)
        if held:
            yield place(last=True)

    return columns.mapInArrow(task, f"`{name}` {kind}, {PIECES}")
