"""Jobs write the tables their pages need, and a re-run writes a fresh, equal set."""

from __future__ import annotations

import os

from lanstat import queries
from lanstat.sources.export import read_csv_text
from tests.compare import rows_of


def _rows(df):
    return rows_of(tuple(r) for r in df.collect())


def test_population_report_job_writes_every_table(spark, sf001, scratch):
    out = os.path.join(scratch, "population-report")
    table = queries.population_report_job(spark, sf001, out_dir=out)
    assert sorted(os.listdir(out)) == [
        "age_distribution", "counties", "municipalities", "municipality_table", "municipality_table_csv",
    ]
    assert spark.read.parquet(os.path.join(out, "age_distribution")).count() == 14
    csv = read_csv_text(spark, os.path.join(out, "municipality_table_csv"), table.columns)
    assert csv.count() == table.count()
    codes = {r["municipality_code"] for r in csv.collect()}
    assert all(len(c) == 4 for c in codes) and any(c.startswith("0") for c in codes)
    again = queries.population_report_job(spark, sf001, out_dir=os.path.join(scratch, "population-report-2"))
    assert _rows(again) == _rows(table)


def test_all_county_reports_write_by_county(spark, sf001, scratch):
    out = os.path.join(scratch, "all-counties")
    table = queries.all_county_reports(spark, sf001, out_dir=out)
    parts = {p for p in os.listdir(os.path.join(out, "municipality_tables")) if p.startswith("county_code=")}
    assert parts == {f"county_code={c}" for c in {r["county_code"] for r in table.collect()}}
    counties = queries.county_dimension(spark, sf001).count()
    assert spark.read.parquet(os.path.join(out, "age_distributions")).count() == 14 * counties
    for name in ("rates_2019", "rates_series", "population_by_year"):
        assert os.path.isdir(os.path.join(out, name))


def test_ingest_jobs_write_quarantine(spark, sf001, scratch):
    out = os.path.join(scratch, "ingest-meta")
    members = queries.ingest_cube_metadata(spark, sf001, out_dir=out)
    assert members.count() > 0
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0
    out = os.path.join(scratch, "ingest-landed")
    cells = queries.ingest_landed_responses(spark, sf001, out_dir=out)
    assert cells.count() > 0
    reasons = {r["reason"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert reasons
