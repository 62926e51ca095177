"""Tables laid out for their readers: cubes by county, and rankings by page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanstat.functions.regions import is_area_group, is_small_area
from lanstat.operators.cells import TASK_ROWS, distinct_cells
from lanstat.operators.ranking import with_position
from lanstat.sources.export import read_parquet, write_parquet

PAGE_ROWS = 10
SHELF_PAGES = 1000  # pages that share a file


def write_by_county(cube: DataFrame, path: str) -> DataFrame:
    """Write every distinct cell of a cube under its county; return the stored table.

    An area group's county follows its prefix; the nation is stored under its
    own code.  Cells are laid down in order of county and region, so a large
    county is spread over several tasks and a small one fills few files.
    Copies of a cell fall together there and are dropped in place.
    """
    county = F.when(is_area_group("region_code"), F.substring("region_code", 6, 2)).otherwise(F.substring("region_code", 1, 2))
    order = ["county_code", "region_code", "year"]
    cells = distinct_cells(cube.withColumn("county_code", county).repartitionByRange(max(1, -(-cube.count() // TASK_ROWS)), *order))
    write_parquet(cells.sortWithinPartitions(*order), path, ["county_code"])
    return read_parquet(cube.sparkSession, path, cells.schema)


def county_cells(store: DataFrame, county_code: str) -> DataFrame:
    """One county's cells of a stored cube; only that county's files are read."""
    return store.where(F.col("county_code") == F.lit(county_code))


def ranking(rates: DataFrame) -> DataFrame:
    """Small areas ranked within each year by their rate, highest first and NULL last, then by code."""
    order = ["year", F.col("vehicles_per_capita").desc_nulls_last(), "region_code"]
    placed = with_position(rates.where(is_small_area("region_code")), order, "place", "long")
    starts = placed.groupBy("year").agg(F.min("place").alias("first"))
    ranked = placed.join(starts, "year").withColumn("position", F.col("place") - F.col("first") + 1)
    page = F.floor((F.col("position") - 1) / PAGE_ROWS) + 1
    return ranked.select("year", page.alias("page"), "position", "region_code", "vehicles", "population", "vehicles_per_capita")


def write_pages(ranked: DataFrame, path: str) -> None:
    """Store a ranking in shelves of SHELF_PAGES pages, each a folder with one file in order."""
    shelves = ranked.withColumn("shelf", _shelf(F.col("page")))
    write_parquet(shelves.repartition("year", "shelf").sortWithinPartitions("year", "shelf", "position"), path, ["year", "shelf"])


def _shelf(page):
    return F.floor((page - 1) / SHELF_PAGES).cast("int")


def open_pages(spark: SparkSession, path: str, year: str | None = None, page: int | None = None) -> DataFrame:
    """The stored ranking, or one year or page of it; a page reads the file of its shelf only."""
    schema = "page long, position long, region_code string, vehicles long, population long, vehicles_per_capita double, year string, shelf int"
    rows = spark.read.schema(schema).parquet(path)
    if year is not None:
        rows = rows.where(F.col("year") == F.lit(year))
    if page is not None:
        rows = rows.where((F.col("shelf") == (page - 1) // SHELF_PAGES) & (F.col("page") == page))
    return rows.select("year", "page", "position", "region_code", "vehicles", "population", "vehicles_per_capita")
