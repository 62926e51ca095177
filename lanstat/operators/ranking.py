"""Stable 1-based positions under a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned and sorted by the order
(``orderBy``), each row gets its index within its sorted partition, and a
partition's offset is the number of rows in the partitions before it.  The
offsets table has one row per partition, so its size is bounded by the
partition count, not by the data, and it is broadcast.

The tagged rows are checkpointed (to the cluster's checkpoint folder)
before they are used twice, so the row indexes are stored values: both
uses see the same ones, and the plan below runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanstat.session import ensure_checkpoint_dir

_ROW = "__row_id"
_PART = "__part"
_OFFSET = "__offset"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column | str], name: str = "position", kind: str = "int") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, of type ``kind`` (``long`` for over two thousand million rows).

    ``order`` must be a total order (end it with a unique key) so positions
    do not depend on partitioning or on which copy of a plan runs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn(_ROW, F.monotonically_increasing_id())
    tagged = tagged.withColumn(_PART, F.shiftright(F.col(_ROW), _LOCAL_BITS)).checkpoint(eager=True)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET))
    local = F.col(_ROW) - F.shiftleft(F.col(_PART), _LOCAL_BITS)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + local + 1).cast(kind))
        .drop(_ROW, _PART, _OFFSET)
    )


def top_n(df: DataFrame, order: list[Column | str], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with their rank 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own best ``n``), so only ``n`` rows per task ever move.
    """
    best = df.orderBy(*order).limit(n)
    return with_position(best, order, name)
