"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.session import ensure_checkpoint_dir


def _toward_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Hang each node's neighbours (``upward``: the greater ones; else the lesser ones and itself) on its least neighbour.

    The least neighbour comes from an aggregate that is combined before the
    shuffle, and meets the edges in a join, which Spark can split for a node
    with very many edges.
    """
    both = edges if not upward else edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
    met = both.join(least, F.col("high") == F.col("node"))
    if upward:
        moved = met.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = met.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``component``) for every node that has an edge to another; a component's id is its least node.

    Repeated edges, edges in both directions and loops are harmless; edges
    with a null end are left out.  Two steps alternate until nothing changes:
    greater neighbours, then lesser ones, move to the least neighbour.  That
    takes a number of rounds that grows with the logarithm of the nodes; each
    round's edges are checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where((F.col(a) != F.col(b))).distinct().checkpoint()
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = _toward_least(_toward_least(now, upward=True), upward=False).checkpoint()
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
