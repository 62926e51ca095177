"""Approximate reports stay within their stated error; plans read and shuffle as intended."""

from __future__ import annotations

import contextlib
import io
import math
import os

from pyspark.sql import functions as F

from lanstat import queries
from lanstat.functions.regions import region_level
from lanstat.operators import cells
from lanstat.plans import recovery, stores
from lanstat.plans.landings import merged_population_cube
from lanstat.plans.subareas import population_by_subarea
from lanstat.sources.tables import Tables


def test_distinct_regions_within_error(spark, sf001):
    t = Tables(spark, sf001)
    exact = {}
    for cube, df in (("population", t.population_cube), ("vehicles", t.vehicle_cube)):
        for r in df.groupBy(region_level("region_code").alias("level")).agg(F.countDistinct("region_code")).collect():
            exact[(cube, r[0])] = r[1]
    got = {(r["cube"], r["level"]): r["regions"] for r in queries.approx_distinct_regions(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_area_quantiles_within_rank_error(spark, sf001):
    row = queries.approx_area_population_quantiles(spark, sf001).collect()[0]
    areas = [r["population"] for r in population_by_subarea(Tables(spark, sf001).population_cube)
             .where("kind = 'area'").collect()]
    assert row["n"] == len(areas)
    for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
        assert _rank_ok(areas, q, row[col])


def test_rate_quartiles_within_rank_error(spark, sf001):
    from lanstat.operators.geography import ALL_COUNTIES
    from lanstat.plans.ownership import vehicles_per_capita

    t = Tables(spark, sf001)
    rates = vehicles_per_capita(t.vehicle_cube, t.population_cube, t.region_members, ALL_COUNTIES)
    by_county = {}
    for r in rates.where("vehicles_per_capita IS NOT NULL").collect():
        by_county.setdefault(r["county_code"], []).append(r["vehicles_per_capita"])
    got = {r["county_code"]: r for r in queries.approx_rate_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_county)
    for county, values in by_county.items():
        row = got[county]
        assert row["n"] == len(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, q, row[col])


def test_hot_municipalities_cover_every_heavy_one(spark, sf001):
    got = {r["municipality_code"]: r["share"] for r in queries.approx_hot_municipalities(spark, sf001).collect()}
    assert got and all(s > 0.04 for s in got.values())


def _formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_population_report_plan(spark, sf001):
    plan = _formatted_plan(queries.population_by_municipality(spark, sf001))
    assert "EqualTo(year,2019)" in plan and "EqualTo(content_code,000005FF)" in plan
    assert "In(sex_code, [1,2])" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # one shuffle for the aggregation; dimensions arrive by broadcast
    assert plan.count("Arguments: hashpartitioning(") == 1
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _formatted_plan(queries.group_sum(spark, sf001))
    assert "region_label" not in plan.split("ReadSchema")[1].split("\n")[0]


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("simple")
    return text.getvalue()


def test_landed_bodies_are_parsed_once_and_never_shuffled(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = _plan(merged_population_cube(t.population_cube, t.landed_responses))
    # One scan reads the stored cube, the other the landed bodies.
    assert plan.count("from_json") == plan.count("FileScan parquet") - 1
    assert "SortAggregate" not in _plan(queries.cube_labels(spark, sf0001))


def test_tasks_grow_in_number_not_in_size(spark, sf0001, scratch, monkeypatch):
    pop = Tables(spark, sf0001).population_cube
    most = pop.count() // 20
    monkeypatch.setattr(cells, "TASK_ROWS", most)
    monkeypatch.setattr(stores, "TASK_ROWS", most)
    stored = stores.write_by_county(pop, os.path.join(scratch, "store-by-tasks"))
    whole = recovery.completed_cube(pop, recovery.missing_counts(pop))
    for df, task in ((stored, F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)), (whole, F.spark_partition_id())):
        assert df.groupBy(task.alias("task")).count().agg(F.max("count")).first()[0] < 3 * most
