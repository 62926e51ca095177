"""Stored layouts read only the files they need, and running totals equal a recount."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lanstat import queries
from lanstat.plans import stores
from lanstat.sources.export import read_parquet
from lanstat.sources.tables import SCHEMAS, Tables
from tests.compare import rows_of


def _rows(df):
    return rows_of(tuple(r) for r in df.collect())


def _files_read(df) -> int:
    """Files that the rows come from."""
    return df.select(F.input_file_name()).distinct().count()


def _pruned(df, *columns: str) -> bool:
    """Whether the scan picks its folders by the given columns."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("simple")
    filters = text.getvalue().split("PartitionFilters: [")[1].split("]")[0]
    return all(c in filters for c in columns)


def test_one_county_reads_its_own_files(spark, sf0001, scratch):
    out, pop = os.path.join(scratch, "county-store"), Tables(spark, sf0001).population_cube
    held = queries.county_store(spark, sf0001, out_dir=out)
    schema = StructType([*SCHEMAS["population_cube"], StructField("county_code", StringType())])
    store = read_parquet(spark, f"{out}/population", schema)
    assert _rows(store.select(*pop.columns)) == _rows(pop.distinct())
    code = held.where("cube = 'population'").orderBy("cells").first()["county_code"]
    cells = stores.county_cells(store, code)
    assert _pruned(cells, "county_code") and 0 < _files_read(cells) < _files_read(store)


def test_one_page_reads_one_file(spark, sf001, scratch):
    out = os.path.join(scratch, "pages")
    every = queries.ranking_pages(spark, sf001, out_dir=out)
    last = every.where("year = '2019'").orderBy("position", ascending=False).first()["page"]
    for page in (1, 2, last):
        alone = stores.open_pages(spark, f"{out}/pages", "2019", page)
        assert _rows(alone) == _rows(every.where(f"year = '2019' AND page = {page}")) and 0 < alone.count() <= stores.PAGE_ROWS
        assert _pruned(alone, "year", "shelf") and _files_read(alone) == 1


def test_totals_of_split_and_repeated_landings(spark, sf0001, scratch):
    responses = Tables(spark, sf0001).landed_responses
    folder = lambda name: os.path.join(scratch, f"totals-{name}")
    one = queries.running_county_totals(spark, sf0001, out_dir=folder("all"))
    queries.running_county_totals(spark, sf0001, out_dir=folder("even"), responses=responses.where("response_id % 2 = 0"))
    two = queries.running_county_totals(spark, sf0001, out_dir=folder("both"), previous_dir=folder("even"), responses=responses.where("response_id % 2 = 1"))
    again = queries.running_county_totals(spark, sf0001, out_dir=folder("again"), previous_dir=folder("both"))
    assert _rows(one) == _rows(two) == _rows(again)
