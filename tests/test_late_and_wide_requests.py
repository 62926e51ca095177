"""Landings out of order, repeated stream runs, and parameters beyond the dashboard's own choices."""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from lanstat import queries
from lanstat.plans import landings
from lanstat.sources.tables import Tables
from tests.compare import rows_of


def _rows(df):
    return rows_of(tuple(r) for r in df.collect())


def _reversed_landings(spark, tables, folder):
    """A table folder whose landing files were written latest first."""
    for name in ("population_cube", "vehicle_cube", "region_members"):
        os.makedirs(folder, exist_ok=True)
        os.symlink(os.path.join(tables, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    ranked = Tables(spark, tables).landed_responses.withColumn("part", F.ntile(3).over(Window.orderBy("landed_at", "response_id")))
    for part in (3, 2, 1):
        ranked.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(os.path.join(folder, "landed_responses.parquet"))
        time.sleep(1.1)


def test_streams_keep_late_files_and_run_again(spark, sf0001, scratch):
    folder = os.path.join(scratch, "reversed")
    _reversed_landings(spark, sf0001, folder)
    for kind in ("population", "vehicle"):
        out = os.path.join(scratch, f"reversed-{kind}")
        want = _rows(getattr(queries, f"upsert_{kind}_cube")(spark, sf0001, out_dir=out + "-batch"))
        assert _rows(getattr(queries, f"stream_{kind}_upsert")(spark, folder, out_dir=out)) == want
        assert _rows(getattr(queries, f"stream_{kind}_upsert")(spark, folder, out_dir=out)) == want
    quality = _rows(queries.response_quality(spark, sf0001))
    for _ in range(2):
        assert _rows(queries.stream_response_quality(spark, folder, out_dir=os.path.join(scratch, "reversed-quality"))) == quality


def test_rates_exist_for_later_years(spark, sf0001):
    for year in ("2020", "2021"):
        rates = queries.vehicles_per_capita(spark, sf0001, county=None, year=year).collect()
        people = {r["region_code"]: r["population"] for r in queries.population.adult_population_sums(Tables(spark, sf0001).population_cube, years=[year]).collect()}
        known = [r for r in rates if people.get(r["municipality_code"]) and r["vehicles"] is not None]
        assert known
        assert all(abs(r["vehicles_per_capita"] - r["vehicles"] / people[r["municipality_code"]]) < 1e-12 for r in known)


def test_age_distribution_of_all_counties_is_each_countys_own(spark, sf0001):
    everywhere = _rows(queries.age_distribution(spark, sf0001, county=None))
    names = [r["county_name"] for r in queries.county_dimension(spark, sf0001).collect()]
    single = [tuple(r) for name in names for r in queries.age_distribution(spark, sf0001, county=name).collect()]
    assert everywhere == rows_of(single)
    assert len(everywhere) == 14 * len(names)


def test_members_diff_sees_an_emptied_list(spark):
    # Three fetches made up for this test: the list is full, then empty, then full again.
    body = lambda codes: json.dumps({"title": "t", "variables": [{"code": "Kon", "text": "sex", "values": codes, "valueTexts": codes}]})
    rows = [(k, "population", f"2024-01-0{k} 00:00:00", body(codes)) for k, codes in ((1, ["1", "2"]), (2, []), (3, ["1", "2"]))]
    docs = spark.createDataFrame(rows, "doc_id long, cube string, fetched_at string, body string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    found = {(r["doc_id"], r["code"], r["change"]) for r in landings.members_diff(docs).collect()}
    assert found == {(2, "1", "removed"), (2, "2", "removed"), (3, "1", "added"), (3, "2", "added")}
