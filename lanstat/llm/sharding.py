"""Rendezvous hashing of records over weighted shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanstat.llm.batches import free_name
from lanstat.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its task in the low 33 bits


def _draw(key: Column, shard: int, weight: float) -> Column:
    """The key's lot for a shard: the greatest wins, in proportion to the weights."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(weight))


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to.

    Each shard draws a lot for the key by itself, so adding one moves only the
    keys that the new shard wins, and removing one only the keys it held.  A
    null key counts as a key.
    """
    lots = [F.struct(_draw(key, s, w).alias("lot"), F.lit(s).alias("shard")) for s, w in enumerate(weights)]
    return (F.greatest(*lots) if len(lots) > 1 else lots[0])["shard"]


def shard(df: DataFrame, weights: list[float], key: str = "doc_id", added: float = 1.0) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard``, replacing columns of these names.

    ``slot`` numbers a shard's rows from 0 without gaps.  ``grown_shard`` is
    where the row would go if one more shard of weight ``added`` joined.  Rows
    that repeat a key share its shard and have slots of their own.

    Rows are numbered within (input task, shard), groups that no key can make
    large, and offset by the counts of the tasks before.  What is written in
    between is the rows of ``df``, so pass just the columns to keep.
    """
    ensure_checkpoint_dir(df.sparkSession)
    row, task, before = (free_name(df, n) for n in ("row", "task", "before"))
    placed = df.withColumns(
        {
            "shard": rendezvous_shard(F.col(key), weights),
            "grown_shard": rendezvous_shard(F.col(key), [*weights, added]),
            row: F.monotonically_increasing_id(),
        }
    ).checkpoint()
    placed = placed.withColumn(task, F.shiftright(row, _LOCAL_BITS))
    counts = placed.groupBy("shard", task).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy("shard").orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    local = F.row_number().over(Window.partitionBy("shard", task).orderBy(row)) - 1
    return placed.withColumn("slot", local.cast("long")).join(offsets, ["shard", task]).withColumn("slot", F.col("slot") + F.col(before)).drop(row, task, before)
