"""Jobs that write their results: the dashboard pages, all counties, ingest, upserts.

Every run writes under its own folder (see ``lanstat.session.new_run_dir``)
with ``errorifexists``, so a re-run or a restart after a stop produces a
complete new set of tables and never touches an earlier run's files.  A job
returns its main table read back from what it wrote, which also cuts the
lineage for anything computed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanstat.codes import PASSENGER_CARS, REPORT_YEAR, SERIES_YEARS, VEHICLES_IN_USE
from lanstat.operators import geography as geo
from lanstat.operators.cells import distinct_cells
from lanstat.operators.geography import ALL_COUNTIES, FIRST_COUNTY
from lanstat.operators.merge import landed_candidates, merge_into_merged, merge_into_stored
from lanstat.plans import county_totals, history, landings, ownership, population, recovery, stores, vehicles
from lanstat.session import new_run_dir
from lanstat.sources import landing
from lanstat.sources.export import read_csv_text, read_parquet, write_csv, write_parquet
from lanstat.sources.tables import POPULATION_KEY, VEHICLE_KEY, Tables


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` to a new folder and return the written table (lineage cut at the files)."""
    schema = df.schema
    write_parquet(df, path, partition_by)
    return read_parquet(spark, path, schema)


def population_report_job(
    spark: SparkSession, base_dir: str, county=FIRST_COUNTY, year: str = REPORT_YEAR, out_dir: str | None = None
) -> DataFrame:
    """The population page of one county.

    Writes ``counties`` and ``municipalities`` (dimensions),
    ``municipality_table``, ``age_distribution`` (from the written table)
    and ``municipality_table_csv`` (the whole table as CSV with a header).
    Returns the municipality table.
    """
    out = out_dir or new_run_dir(spark, "population_report")
    t = Tables(spark, base_dir)
    write_parquet(geo.county_dimension(t.region_members), f"{out}/counties")
    write_parquet(geo.municipality_dimension(t.region_members), f"{out}/municipalities")
    table = write_and_read(
        spark, population.population_by_municipality(t.population_cube, t.region_members, county, year),
        f"{out}/municipality_table",
    )
    write_parquet(population.age_distribution(table, t.region_members, county), f"{out}/age_distribution")
    write_csv(table, f"{out}/municipality_table_csv")
    return table


def car_ownership_report_job(
    spark: SparkSession, base_dir: str, county=FIRST_COUNTY, year: str = REPORT_YEAR,
    years=SERIES_YEARS, out_dir: str | None = None,
) -> DataFrame:
    """The car-ownership page of one county: the year's rates and the series.

    The denominator (``population_by_year``) is written once and both
    outputs are computed from it, so their rates for ``year`` agree.
    Returns the rate table of ``year``.
    """
    out = out_dir or new_run_dir(spark, "car_ownership_report")
    t = Tables(spark, base_dir)
    munis = geo.municipalities_in_county(t.region_members, county)
    denom = write_and_read(
        spark, population.population_by_year(t.population_cube, munis, sorted({*years, year})), f"{out}/population_by_year"
    )
    snapshot = ownership.rates(ownership.vehicle_counts(t.vehicle_cube, munis, [year]), denom)
    series = ownership.rates(ownership.vehicle_counts(t.vehicle_cube, munis, years), denom).withColumn(
        "year", F.col("year").cast("int")
    )
    rates = write_and_read(spark, snapshot, f"{out}/rates_{year}")
    write_parquet(series, f"{out}/rates_series")
    return rates


def all_county_reports(
    spark: SparkSession, base_dir: str, year: str = REPORT_YEAR, years=SERIES_YEARS, out_dir: str | None = None
) -> DataFrame:
    """Both pages for every county in one job, written partitioned by county_code.

    One pass computes every county at once: the same plans as the
    one-county pages with the county filter removed, so each municipality
    appears once, under its own county.  Age distributions are written for
    every county of the dimension, also those without data.  Returns the
    union of the municipality tables.
    """
    out = out_dir or new_run_dir(spark, "all_county_reports")
    t = Tables(spark, base_dir)
    table = write_and_read(
        spark, population.population_by_municipality(t.population_cube, t.region_members, ALL_COUNTIES, year),
        f"{out}/municipality_tables", ["county_code"],
    )
    counties = geo.county_dimension(t.region_members)
    write_parquet(population.age_distribution_by_county(table, counties), f"{out}/age_distributions", ["county_code"])
    munis = geo.municipalities_in_county(t.region_members, ALL_COUNTIES)
    denom = write_and_read(
        spark, population.population_by_year(t.population_cube, munis, sorted({*years, year})), f"{out}/population_by_year",
        ["county_code"],
    )
    snapshot = ownership.rates(ownership.vehicle_counts(t.vehicle_cube, munis, [year]), denom)
    series = ownership.rates(ownership.vehicle_counts(t.vehicle_cube, munis, years), denom).withColumn(
        "year", F.col("year").cast("int")
    )
    write_parquet(snapshot, f"{out}/rates_{year}", ["county_code"])
    write_parquet(series, f"{out}/rates_series", ["county_code"])
    return table


def csv_export(spark: SparkSession, base_dir: str, year: str = REPORT_YEAR, out_dir: str | None = None) -> DataFrame:
    """Export one year of the population cube (distinct rows, all levels) as CSV; return it read back."""
    out = out_dir or new_run_dir(spark, "csv_export")
    cols = ["region_code", "region_label", "age_code", "sex_code", "content_code", "year", "population"]
    cells = Tables(spark, base_dir).population_cube.where(F.col("year") == year)
    write_csv(distinct_cells(cells.select(*cols)), f"{out}/population_{year}")
    return read_csv_text(spark, f"{out}/population_{year}", cols)


def ingest_cube_metadata(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed metadata documents to a member table, with rejected documents and variables quarantined."""
    out = out_dir or new_run_dir(spark, "ingest_cube_metadata")
    docs = Tables(spark, base_dir).cube_metadata
    members = landing.metadata_members(docs).drop("page")
    write_parquet(landing.metadata_quarantine(docs), f"{out}/quarantine")
    return write_and_read(spark, members, f"{out}/members")


def ingest_landed_responses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed responses to a cell table (one row per cell and content), malformed parts quarantined.

    Repeated deliveries are written once.
    """
    out = out_dir or new_run_dir(spark, "ingest_landed_responses")
    responses = Tables(spark, base_dir).landed_responses
    write_parquet(landing.landed_quarantine(responses), f"{out}/quarantine")
    cells = landing.landed_cells(responses).select(*landing.CELL_COLUMNS)
    return write_and_read(spark, cells, f"{out}/cells")


def upsert_population_cube(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The population cube with every landed population cell merged in (latest fetch wins)."""
    out = out_dir or new_run_dir(spark, "upsert_population_cube")
    t = Tables(spark, base_dir)
    return write_and_read(spark, landings.merged_population_cube(t.population_cube, t.landed_responses), f"{out}/cube", ["year"])


def upsert_vehicle_cube(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vehicle cube with every landed vehicle cell merged in (latest fetch wins)."""
    out = out_dir or new_run_dir(spark, "upsert_vehicle_cube")
    t = Tables(spark, base_dir)
    return write_and_read(spark, landings.merged_vehicle_cube(t.vehicle_cube, t.landed_responses), f"{out}/cube", ["year"])


def recover_missing_cells(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Work out missing population counts from the published totals.

    Writes ``missing_counts`` and ``cube``, the whole population cube with the
    recovered counts filled in; returns the missing counts with their status.
    """
    out = out_dir or new_run_dir(spark, "recover_missing_cells")
    pop = Tables(spark, base_dir).population_cube
    missing = write_and_read(spark, recovery.missing_counts(pop), f"{out}/missing_counts")
    write_parquet(recovery.completed_cube(pop, missing), f"{out}/cube", ["year"])
    return missing


def cube_history(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, previous_dir: str | None = None, responses: DataFrame | None = None
) -> DataFrame:
    """Record when each population cell had which value.

    Without ``previous_dir`` the stored cube is the starting state; with it, the
    history that an earlier run wrote there goes on.  ``responses`` defaults to
    the stored landed responses.  Writes ``arrivals`` and ``history``; only the
    cells that landed are worked out again.  Returns the history.
    """
    out = out_dir or new_run_dir(spark, "cube_history")
    t = Tables(spark, base_dir)
    responses = t.landed_responses if responses is None else responses
    responses = responses.where(F.col("cube") == "population")
    new = history.arrivals(landing.landed_cells(responses, copies=True), landing.about_landed_cells(responses))
    if previous_dir is None:
        landed = write_and_read(spark, new, f"{out}/arrivals")
        return write_and_read(spark, history.periods(t.population_cube, landed), f"{out}/history")
    new = write_and_read(spark, new, f"{out}/new_arrivals")
    earlier = read_parquet(spark, f"{previous_dir}/arrivals", new.schema)
    landed = write_and_read(spark, history.latest_of_each_landing(earlier.unionByName(new), earlier.count() + new.count()), f"{out}/arrivals")
    previous = spark.read.parquet(f"{previous_dir}/history")
    return write_and_read(spark, history.continued_history(previous, landed, new), f"{out}/history")


def running_county_totals(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, previous_dir: str | None = None, responses: DataFrame | None = None
) -> DataFrame:
    """Keep stored county totals in step with the landed population cells.

    Without ``previous_dir`` the totals start from the stored cube; with it, from
    what an earlier run wrote there.  Writes ``cells``, all that have landed, and
    ``totals``; returns the totals.
    """
    out = out_dir or new_run_dir(spark, "running_county_totals")
    t = Tables(spark, base_dir)
    responses = t.landed_responses if responses is None else responses
    landed = landed_candidates(landing.landed_cells(responses.where(F.col("cube") == "population"), copies=True), POPULATION_KEY, "population")
    previous = None if previous_dir is None else spark.read.parquet(f"{previous_dir}/cells")
    touched = write_and_read(spark, county_totals.revised(t.population_cube, landed, previous), f"{out}/changes")
    kept = touched if previous is None else previous.join(touched, county_totals.CELL, "left_anti").unionByName(touched)
    write_parquet(kept, f"{out}/cells")
    totals = county_totals.starting_totals(t.population_cube) if previous_dir is None else spark.read.parquet(f"{previous_dir}/totals")
    return write_and_read(spark, county_totals.updated_totals(totals, touched), f"{out}/totals")


def county_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store both cubes by county, so that a county's pages read that county's files only.

    Writes ``population`` and ``vehicles``; returns what each holds by county.
    """
    out = out_dir or new_run_dir(spark, "county_store")
    t, parts = Tables(spark, base_dir), []
    for value, cube in (("population", t.population_cube), ("vehicles", t.vehicle_cube)):
        stored = stores.write_by_county(cube, f"{out}/{value}")
        held = [F.count_distinct("region_code").alias("regions"), F.count(F.lit(1)).alias("cells"), F.count_if(F.col(value).isNull()).alias("missing_cells")]
        parts.append(stored.groupBy(F.lit(value).alias("cube"), "county_code").agg(*held))
    return parts[0].unionByName(parts[1])


def ranking_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each year's nationwide ranking of small areas by cars per adult in pages; return all pages.

    ``lanstat.plans.stores.open_pages`` opens one of them.
    """
    out = out_dir or new_run_dir(spark, "ranking_pages")
    t = Tables(spark, base_dir)
    stores.write_pages(stores.ranking(vehicles.subarea_vehicles_per_capita(t.vehicle_cube, t.population_cube)), f"{out}/pages")
    return stores.open_pages(spark, f"{out}/pages")


def dashboard_refresh(
    spark: SparkSession, base_dir: str, year: str = REPORT_YEAR, out_dir: str | None = None,
    previous_dir: str | None = None, responses: DataFrame | None = None,
) -> DataFrame:
    """Merge landings into both cubes, then rebuild the year's car-ownership rates of all counties.

    The merge is latest-wins per cell, so applying landings in several runs
    gives the same cubes as applying them all at once.

    Without ``previous_dir`` the stored cubes are the starting point; with
    it, the merged cubes an earlier run wrote there.  ``responses`` defaults
    to the stored landed responses.  Writes ``population_cube``,
    ``vehicle_cube`` (by year) and ``rates_<year>`` (by county); returns the rates.
    """
    out = out_dir or new_run_dir(spark, "dashboard_refresh")
    t = Tables(spark, base_dir)
    responses = t.landed_responses if responses is None else responses
    merged = []
    for table, key, value in (("population_cube", POPULATION_KEY, "population"), ("vehicle_cube", VEHICLE_KEY, "vehicles")):
        arrived = responses.where(F.col("cube") == value)
        landed = landed_candidates(landing.landed_cells(arrived, copies=True), key, value)
        if previous_dir is None:
            now = merge_into_stored(getattr(t, table), landed, key, value, landing.about_landed_cells(arrived))
        else:
            previous = read_parquet(spark, f"{previous_dir}/{table}", landed.schema)
            now = merge_into_merged(previous, landed, key, value)
        merged.append(write_and_read(spark, now, f"{out}/{table}", ["year"]))
    pop, veh = merged
    rates = ownership.vehicles_per_capita(
        veh, pop, t.region_members, ALL_COUNTIES, year, PASSENGER_CARS, VEHICLES_IN_USE
    )
    return write_and_read(spark, rates, f"{out}/rates_{year}", ["county_code"])
