"""Near-duplicate embeddings by sorted passes over random projections."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.llm.batches import runs
from lanstat.llm.components import components
from lanstat.session import ensure_checkpoint_dir

BLOCK = 1024  # vectors of a window that are compared at once
_MIX = np.uint64(0x9E3779B97F4A7C15)


def plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """(bits, passes): hashes long enough to leave a window few strangers, and passes enough to meet ``recall`` at the threshold."""
    bits = min(48, max(6, math.ceil(math.log2(max(rows, 1) / 16 + 1))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree)) if agree < 1 else 1


def _keys(vectors: np.ndarray, bits: int, passes: int, seed: int) -> np.ndarray:
    """For each vector and pass, the signs of ``bits`` random projections as one number."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).normal(size=(vectors.shape[1], passes * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), passes, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _usable(column: pa.Array) -> list[np.ndarray | None]:
    """Unit vectors in double precision; None for null, empty or zero vectors and those with a null, infinite or undefined part."""
    found = []
    for value in column.to_pylist():
        unit = None
        if value and None not in value:
            vector = np.array(value, dtype=np.float64)
            top = np.abs(vector).max()
            if np.isfinite(top) and top > 0:
                unit = vector / top
                unit /= np.linalg.norm(unit)
        found.append(unit)
    return found


def near_duplicates(df: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label", threshold: float = 0.98, recall: float = 0.995, seed: int = 11) -> DataFrame:
    """(key, ``n_links``, ``component_id``, ``kept``) for each row of ``df``.

    Two rows of the same ``group`` link when the cosine of their vectors is
    ``threshold`` or more.  ``n_links`` counts a row's links, ``component_id``
    is the least key reachable by links, and ``kept`` marks that key's row.
    Rows without a group or key, and vectors that are null, zero or hold null
    or non-finite parts, link with nothing.  Rows that repeat a key should be
    removed first; they share that key's links.

    Each pass orders a group's vectors by the concatenated signs of random
    projections and compares the neighbours that agree on all of them.  A pair
    is found with probability ``recall`` at least, counts in its first common
    window only, and is checked exactly.  A window of more than BLOCK rows is
    cut into blocks, and each two blocks are compared in a task's step of their
    own; only counts and a spanning tree leave the task, never the pairs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    source = df.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(group).alias("group"))
    able = source.where(F.col("id").isNotNull() & F.col("group").isNotNull() & F.col("vector").isNotNull())
    largest = able.groupBy("group").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    bits, passes = plan(largest or 0, threshold, recall)
    id_type = df.schema[key].dataType.simpleString()

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _usable(batch.column("vector"))
            ids, groups = batch.column("id").to_pylist(), batch.column("group_hash").to_pylist()
            for size in {len(u) for u in units if u is not None}:
                rows = [k for k, u in enumerate(units) if u is not None and len(u) == size]
                block = np.stack([units[k] for k in rows])
                keys = _keys(block, bits, passes, seed).astype(np.uint64)
                salt = np.array([groups[k] for k in rows], dtype=np.int64).view(np.uint64)[:, None] + np.uint64(size)
                window = ((keys * np.uint64(passes) + np.arange(passes, dtype=np.uint64)) ^ salt) * _MIX
                window ^= window >> np.uint64(29)
                blobs = [v.tobytes() for v in block]
                for p in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((window[:, p] * _MIX).view(np.int64)), pa.array(np.full(len(rows), p, dtype=np.int32)), pa.array([ids[k] for k in rows], batch.column("id").type), pa.array(blobs, pa.binary())],
                        ["window", "pass", "id", "unit"],
                    )

    signed = able.select("id", "vector", F.xxhash64("group").alias("group_hash")).mapInArrow(sign, f"window long, pass int, id {id_type}, unit binary")
    signed = signed.checkpoint()
    sizes = signed.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    cells = (
        signed.join(sizes, "window")
        .withColumns({"blocks": blocks, "own": own})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("window", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "pass", "id", "unit", "own", (F.col("own") == F.col("other")).alias("within"))
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for run in runs(batches, "cell"):
            if run.num_rows > 1:
                out += _links(run, bits, passes, seed, threshold)
            if len(out) > 50_000:
                yield _batch(out, run.schema.field("id").type)
                out = []
        if out:
            yield _batch(out, run.schema.field("id").type)

    found = cells.repartition("cell").sortWithinPartitions("cell", "id").mapInArrow(compare, f"id {id_type}, least {id_type}, n long").checkpoint()
    links = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    classes = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    linked = links.join(classes, F.col("id") == F.col("node"), "left").select("id", "n_links", "component")
    result = source.select("id").join(linked, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, least, counts = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(least, id_type), pa.array(counts, pa.int64())], ["id", "least", "n"])


def _links(run: pa.Table, bits: int, passes: int, seed: int, threshold: float) -> list[tuple]:
    """(id, least id it hangs on, links that this cell adds) for the linked rows of one cell."""
    vectors = np.stack([np.frombuffer(u, dtype=np.float64) for u in run.column("unit").to_pylist()])
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    if not run.column("within")[0].as_py():
        own = run.column("own").to_numpy()
        linked &= own[:, None] != own[None, :]
    if not linked.any():
        return []
    new, now = linked.copy(), run.column("pass")[0].as_py()
    keys = _keys(vectors, bits, passes, seed)
    for p in range(now):
        new &= keys[:, p, None] != keys[None, :, p]
    if not new.any():
        return []
    label = spanning(new)
    ids = run.column("id").to_pylist()
    counts = new.sum(axis=1)
    return [(ids[k], ids[label[k]], int(counts[k])) for k in np.flatnonzero(counts)]


def spanning(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    label = np.arange(len(linked))
    while True:
        nearest = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        nearest = nearest[nearest]
        if (nearest == label).all():
            return label
        label = nearest
