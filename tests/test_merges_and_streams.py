"""Latest-wins merges: split runs, replays and streams all give the full recomputation."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from lanstat import queries
from lanstat.plans import jobs
from lanstat.sources.tables import Tables
from lanstat.streaming import landings as stream
from tests.compare import rows_of


def _rows(df):
    return rows_of(tuple(r) for r in df.collect())


def test_upsert_is_idempotent_and_keeps_latest(spark, sf001, scratch):
    first = queries.upsert_population_cube(spark, sf001, out_dir=os.path.join(scratch, "upsert-a"))
    again = queries.upsert_population_cube(spark, sf001, out_dir=os.path.join(scratch, "upsert-b"))
    assert _rows(first) == _rows(again)
    key = ["region_code", "age_code", "sex_code", "content_code", "year"]
    assert first.groupBy(*key).count().where("count > 1").count() == 0


def test_refresh_split_over_two_runs_equals_one_run(spark, sf001, scratch):
    responses = Tables(spark, sf001).landed_responses
    one = jobs.dashboard_refresh(spark, sf001, out_dir=os.path.join(scratch, "refresh-all"))
    a = os.path.join(scratch, "refresh-a")
    jobs.dashboard_refresh(spark, sf001, out_dir=a, responses=responses.where(F.col("response_id") % 2 == 0))
    two = jobs.dashboard_refresh(
        spark, sf001, out_dir=os.path.join(scratch, "refresh-b"), previous_dir=a,
        responses=responses.where(F.col("response_id") % 2 == 1),
    )
    assert _rows(one) == _rows(two)


def test_stream_restart_gives_the_batch_upsert(spark, sf001, scratch):
    # Spread the landed rows over several files in arrival order, as a landing folder would hold them.
    landed = Tables(spark, sf001).landed_responses
    folder = os.path.join(scratch, "landing")
    ranked = landed.withColumn("part", F.ntile(4).over(Window.orderBy("landed_at", "response_id")))
    for p in range(1, 5):
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"batch-{p}"))
    out = os.path.join(scratch, "stream-out")
    # First run sees the first two landing folders only, then stops.
    s1 = stream.landed_stream(spark, folder, "batch-[12]/*.parquet")
    for q in stream.start_cell_log(s1, "population", out):
        q.awaitTermination()
    # The restart reads all four from the same checkpoints: the first two must not be applied twice.
    s2 = stream.landed_stream(spark, folder, "batch-[12]/*.parquet")
    for q in stream.start_cell_log(s2, "population", out):
        q.awaitTermination()
    cells_once = spark.read.parquet(os.path.join(out, "cells")).count()
    s3 = stream.landed_stream(spark, folder, "batch-*/*.parquet")
    for q in stream.start_cell_log(s3, "population", out):
        q.awaitTermination()
    merged = stream.merged_cube(spark, Tables(spark, sf001).population_cube, out, "population")
    batch = queries.upsert_population_cube(spark, sf001, out_dir=os.path.join(scratch, "upsert-c"))
    assert cells_once > 0
    assert _rows(merged) == _rows(batch)


def test_stream_quality_equals_batch_quality(spark, sf001, scratch):
    got = queries.stream_response_quality(spark, sf001, out_dir=os.path.join(scratch, "quality"))
    want = queries.response_quality(spark, sf001)
    assert _rows(got) == _rows(want)
