"""Positions from a global sort with per-partition offsets."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lanstat.operators.ranking import with_position


def test_positions_match_row_number_under_any_partitioning(spark):
    rows = [(i % 7 if i % 11 else None, f"k{i:04d}") for i in range(500)]
    base = spark.createDataFrame(rows, "v int, k string")
    order = [F.col("v").desc_nulls_last(), F.col("k")]
    want = {r["k"]: r["p"] for r in base.select("k", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    for parts in (1, 3, 17):
        got = {r["k"]: r["position"] for r in with_position(base.repartition(parts), order).collect()}
        assert got == want


def test_positions_of_empty_input(spark):
    empty = spark.createDataFrame([], "v int, k string")
    assert with_position(empty, ["k"]).count() == 0
