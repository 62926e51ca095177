"""Named reports over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<name>.parquet``) and returns a lazy DataFrame; nothing runs until the
caller acts on it.  Parameters default to the dashboard's choices: the
county listed first, year 2019, the years 2015-2019, passenger cars in use
and the 14 age bands from 15 up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanstat.codes import MEN, PASSENGER_CARS, REPORT_YEAR, SERIES_YEARS, SEXES, VEHICLES_IN_USE, WOMEN
from lanstat.functions.collation import swedish
from lanstat.functions.labels import after_first_token, code_from_label, first_token, trim_leading_space
from lanstat.functions.regions import is_municipality, region_level
from lanstat.operators import approx, reshape, trends
from lanstat.operators import geography as geo
from lanstat.operators.cells import distinct_cells, select_cells
from lanstat.operators.geography import ALL_COUNTIES, FIRST_COUNTY
from lanstat.operators.ranking import with_position
from lanstat.plans import jobs, landings, ownership, population, projection, subareas, vehicles
from lanstat.session import new_run_dir
from lanstat.sources.tables import POPULATION_KEY, Tables
from lanstat.streaming import landings as landings_stream
from lanstat.streaming import live_rates


# --- dimensions -------------------------------------------------------------

def county_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counties: code and display name."""
    return geo.county_dimension(Tables(spark, base_dir).region_members)


def municipality_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipalities with name, county and Swedish name-order position."""
    return geo.municipality_dimension(Tables(spark, base_dir).region_members).select(
        "municipality_code", "municipality_name", "county_code", "position"
    )


def subarea_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area groups (``RegSO`` codes) with their labels."""
    return geo.subarea_dimension(Tables(spark, base_dir).region_members)


# --- population page ----------------------------------------------------------

def population_by_municipality(
    spark: SparkSession, base_dir: str, county=FIRST_COUNTY, year: str = REPORT_YEAR
) -> DataFrame:
    """One county's population per municipality by sex and age band (ages 15+)."""
    t = Tables(spark, base_dir)
    return population.population_by_municipality(t.population_cube, t.region_members, county, year)


def population_by_municipality_skip_nulls(
    spark: SparkSession, base_dir: str, county=FIRST_COUNTY, year: str = REPORT_YEAR
) -> DataFrame:
    """As population_by_municipality, with NULL cells skipped instead of zeroing their band."""
    t = Tables(spark, base_dir)
    return population.population_by_municipality(
        t.population_cube, t.region_members, county, year, skip_nulls=True
    )


def population_by_municipality_as_reference(
    spark: SparkSession, base_dir: str, county=FIRST_COUNTY, year: str = REPORT_YEAR
) -> DataFrame:
    """The dashboard's original table, including its undercount of repeated (men, women) pairs."""
    t = Tables(spark, base_dir)
    return population.population_by_municipality(
        t.population_cube, t.region_members, county, year, as_reference=True
    )


def age_distribution(
    spark: SparkSession, base_dir: str, county=FIRST_COUNTY, year: str = REPORT_YEAR
) -> DataFrame:
    """One county's population per age band from 15 up."""
    t = Tables(spark, base_dir)
    table = population.population_by_municipality(t.population_cube, t.region_members, county, year)
    return population.age_distribution(table, t.region_members, county)


def population_by_year(
    spark: SparkSession, base_dir: str, county=FIRST_COUNTY, years=SERIES_YEARS
) -> DataFrame:
    """Dense municipality x year adult population of one county."""
    t = Tables(spark, base_dir)
    munis = geo.municipalities_in_county(t.region_members, county)
    return population.population_by_year(t.population_cube, munis, years)


# --- car-ownership page ---------------------------------------------------------

def vehicles_per_capita(
    spark: SparkSession, base_dir: str, county=FIRST_COUNTY, year: str = REPORT_YEAR
) -> DataFrame:
    """Passenger cars in use per adult, per municipality of one county, one year."""
    t = Tables(spark, base_dir)
    return ownership.vehicles_per_capita(t.vehicle_cube, t.population_cube, t.region_members, county, year)


def vehicles_per_capita_series(
    spark: SparkSession, base_dir: str, county=FIRST_COUNTY, years=SERIES_YEARS
) -> DataFrame:
    """The same rate for 2015-2019 with an integer year."""
    t = Tables(spark, base_dir)
    return ownership.vehicles_per_capita_series(
        t.vehicle_cube, t.population_cube, t.region_members, county, years
    )


def county_car_ownership(spark: SparkSession, base_dir: str, year: str = REPORT_YEAR) -> DataFrame:
    """Cars per adult of every county from summed municipal counts."""
    t = Tables(spark, base_dir)
    r = ownership.vehicles_per_capita(t.vehicle_cube, t.population_cube, t.region_members, ALL_COUNTIES, year)
    return ownership.county_car_ownership(r, t.region_members)


def latest_vehicle_ownership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles of every type per adult in every municipality, for the latest year both cubes publish."""
    t = Tables(spark, base_dir)
    return ownership.latest_vehicle_ownership(t.vehicle_cube, t.population_cube, t.region_members, t.vehicle_types)


# --- projections ------------------------------------------------------------------

def cohort_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population of 2024 by region, sex and age band, following each cohort from 2014 to 2019."""
    return projection.cohort_projection(Tables(spark, base_dir).population_cube)


def projection_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well cohorts and straight lines up to 2017 foretell the adult population of 2022."""
    return projection.projection_backtest(Tables(spark, base_dir).population_cube).select("level", "method", "regions", "mean_error", "mean_absolute_error")


# --- cube operators -------------------------------------------------------------

def cube_slice(spark: SparkSession, base_dir: str, county_code: str = "01") -> DataFrame:
    """Population cells of one county's municipalities, adult bands, both sexes, 2015-2019.

    Every matching row is returned unchanged, repeated rows included.
    """
    t = Tables(spark, base_dir)
    munis = geo.municipalities(t.region_members).where(F.col("county_code") == county_code)
    cells = population.adult_cells(t.population_cube, list(SERIES_YEARS))
    return cells.join(
        munis.select(F.col("municipality_code").alias("region_code")), "region_code", "left_semi"
    )


def cube_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vehicle cells with the vehicle type's name beside its code."""
    t = Tables(spark, base_dir)
    return vehicles.labelled_cells(t.vehicle_cube, t.vehicle_types)


def group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adult population per region and year, with and without the missing-value rule."""
    sums = population.adult_population_sums(Tables(spark, base_dir).population_cube)
    return sums.select("region_code", "year", "population", "population_skip_nulls")


def pivot_wider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality adult population with one column per year 2015-2019."""
    return subareas.municipal_population_wide(Tables(spark, base_dir).population_cube)


def pivot_longer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide municipality-by-year table back to one row per municipality and year."""
    wide = subareas.municipal_population_wide(Tables(spark, base_dir).population_cube)
    cols = ["y" + y for y in SERIES_YEARS]
    return reshape.pivot_longer(wide, ["region_code"], cols, "year", "population", lambda c: c[1:])


def densify_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observed municipality gets a population row for each year 2015-2019 (0 if missing)."""
    sums = population.adult_population_sums(
        Tables(spark, base_dir).population_cube, region_filter=is_municipality("region_code"),
        years=list(SERIES_YEARS),
    )
    return reshape.densify(sums, ["region_code"], "year", "population", list(SERIES_YEARS)).select(
        "region_code", "year", F.col("population").cast("bigint").alias("population")
    )


def split_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct cell of sex 1 or 2 split into a men and a women column."""
    pop = Tables(spark, base_dir).population_cube
    cells = subareas.distinct_population_cells(select_cells(pop, sex_code=list(SEXES)))
    return reshape.split_measure(cells, "sex_code", "population", {"men": MEN, "women": WOMEN}).select(
        *POPULATION_KEY, "men", "women"
    )


def join_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each municipality's passenger cars in use beside its adult population of the same year."""
    t = Tables(spark, base_dir)
    cars = (
        select_cells(t.vehicle_cube, vehicle_code=PASSENGER_CARS, content_code=VEHICLES_IN_USE)
        .where(is_municipality("region_code"))
        .groupBy("region_code", "year").agg(F.max("vehicles").alias("vehicles"))
    )
    people = population.adult_population_sums(t.population_cube, region_filter=is_municipality("region_code"))
    return cars.join(people.select("region_code", "year", "population"), ["region_code", "year"], "left")


def attach_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality-level vehicle cells with county and municipality names, unmatched rows kept."""
    t = Tables(spark, base_dir)
    cells = distinct_cells(t.vehicle_cube.where(is_municipality("region_code")))
    return geo.attach_geography(cells, t.region_members).select(
        "region_code", "vehicle_code", "content_code", "year", "vehicles", "county_code", "county_name",
        "municipality_name",
    )


def municipalities_in_county(spark: SparkSession, base_dir: str, county=FIRST_COUNTY) -> DataFrame:
    """Distinct population rows of one county's municipalities, all columns unchanged."""
    t = Tables(spark, base_dir)
    cells = geo.cells_of_county(t.population_cube, t.region_members, county)
    return distinct_cells(cells)


def clean_region_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct population-cube labels without leading white space, split into code and name."""
    labels = Tables(spark, base_dir).population_cube.select("region_label").distinct()
    clean = trim_leading_space("region_label")
    return labels.select(
        "region_label", clean.alias("clean_label"), first_token(clean).alias("label_code"),
        after_first_token(clean).alias("label_name"),
    )


def normalize_region_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality and county codes recovered from the population cube's printed labels."""
    labels = Tables(spark, base_dir).population_cube.select("region_label").distinct()
    code = code_from_label("region_label")
    return labels.select("region_label", code.alias("municipality_code")).where(
        F.col("municipality_code").isNotNull()
    ).withColumn("county_code", F.substring("municipality_code", 1, 2))


# --- all-county tables and views ------------------------------------------------------

def _all_county_table(t: Tables, year: str = REPORT_YEAR) -> DataFrame:
    return population.population_by_municipality(t.population_cube, t.region_members, ALL_COUNTIES, year)


def _national_rates(t: Tables, year: str = REPORT_YEAR) -> DataFrame:
    return ownership.vehicles_per_capita(t.vehicle_cube, t.population_cube, t.region_members, ALL_COUNTIES, year)


def national_population_table(spark: SparkSession, base_dir: str, year: str = REPORT_YEAR) -> DataFrame:
    """Population per municipality nationwide, positioned in Swedish name order."""
    table = _all_county_table(Tables(spark, base_dir), year)
    return with_position(table, [swedish("municipality_name"), F.col("municipality_code")])


def column_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row grand totals of the count columns of the national municipality table."""
    return reshape.column_totals(_all_county_table(Tables(spark, base_dir)), population.count_columns())


# --- vehicle reports -----------------------------------------------------------------------

def vehicle_type_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles in use per municipality and year, one column per vehicle type."""
    return vehicles.vehicle_type_table(Tables(spark, base_dir).vehicle_cube)


def vehicle_mix_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle type's share of the vehicles in use per municipality and year."""
    t = Tables(spark, base_dir)
    return vehicles.vehicle_mix_share(t.vehicle_cube, t.vehicle_types)


def vehicles_laid_up_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of registered vehicles that are laid up, per municipality, type and year."""
    return vehicles.vehicles_laid_up_share(Tables(spark, base_dir).vehicle_cube)


def vehicle_label_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipalities whose vehicle-cube name differs from the member list's name."""
    t = Tables(spark, base_dir)
    return vehicles.vehicle_label_mismatch(t.vehicle_cube, t.region_members)


def subarea_vehicles_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cars in use per adult for every small area and area group and published year."""
    t = Tables(spark, base_dir)
    return vehicles.subarea_vehicles_per_capita(t.vehicle_cube, t.population_cube)


# --- sub-areas and consistency checks ---------------------------------------------------------

def population_by_subarea(spark: SparkSession, base_dir: str, year: str = REPORT_YEAR) -> DataFrame:
    """Adult population by sex of every small area and area group in one year."""
    return subareas.population_by_subarea(Tables(spark, base_dir).population_cube, year)


def largest_areas(spark: SparkSession, base_dir: str, n: int = 20, year: str = REPORT_YEAR) -> DataFrame:
    """The largest small areas by adult population, nationwide."""
    return subareas.largest_areas(subareas.population_by_subarea(Tables(spark, base_dir).population_cube, year), n)


def subarea_rollup_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality cells against the sums of their small areas' cells."""
    return subareas.subarea_rollup_check(Tables(spark, base_dir).population_cube)


def county_rollup_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """County cells against the sums of their municipalities' cells."""
    return subareas.county_rollup_check(Tables(spark, base_dir).population_cube)


def total_member_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells where a total member disagrees with its detail members."""
    return subareas.total_member_check(Tables(spark, base_dir).population_cube)


def cube_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per level and year: present, missing, NULL and repeated population cells."""
    return subareas.cube_completeness(Tables(spark, base_dir).population_cube)


def age_sex_pyramid(spark: SparkSession, base_dir: str, year: str = REPORT_YEAR) -> DataFrame:
    """Population by county, all 17 age bands and sex, in one year."""
    return subareas.age_sex_pyramid(Tables(spark, base_dir).population_cube, year)


def county_population_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adult population of every county and year from its municipalities' cells."""
    return subareas.county_population_series(Tables(spark, base_dir).population_cube)


def population_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in adult population per municipality, 2015 to 2019."""
    return subareas.population_change(subareas.municipal_population_wide(Tables(spark, base_dir).population_cube))


# --- trends and forecasts ---------------------------------------------------------------------

def ownership_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares trend of each municipality's cars per adult over 2015-2019."""
    t = Tables(spark, base_dir)
    series = ownership.vehicles_per_capita_series(t.vehicle_cube, t.population_cube, t.region_members, ALL_COUNTIES)
    fit = trends.linear_trend(series, "municipality_code", "year", "vehicles_per_capita", 2019)
    return fit.select("municipality_code", "points", "slope", F.col("fitted").alias("fitted_2019"))


def ownership_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """2020 cars per adult from each municipality's 2015-2019 trend (3 points or more)."""
    fit = ownership_trend(spark, base_dir).where(F.col("points") >= 3)
    return fit.select("municipality_code", "points", (F.col("fitted_2019") + F.col("slope")).alias("forecast_2020"))


def population_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """2020 adult population from each municipality's 2015-2019 straight-line trend."""
    dense = densify_years(spark, base_dir)
    fit = trends.linear_trend(dense, "region_code", "year", "population", 2020)
    return fit.select("region_code", F.col("fitted").alias("forecast_2020"))


# --- approximate aggregates ---------------------------------------------------------------------

def approx_distinct_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct region codes per cube and geographic level."""
    t = Tables(spark, base_dir)
    parts = []
    for cube, df in (("population", t.population_cube), ("vehicles", t.vehicle_cube)):
        parts.append(
            df.groupBy(region_level("region_code").alias("level"))
            .agg(approx.approx_distinct("region_code").alias("regions"))
            .withColumn("cube", F.lit(cube))
        )
    return parts[0].unionByName(parts[1]).select("cube", "level", "regions")


def approx_rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of 2019 cars per adult across each county's municipalities."""
    rates = _national_rates(Tables(spark, base_dir)).where(F.col("vehicles_per_capita").isNotNull())
    q = rates.groupBy("county_code").agg(
        F.count(F.lit(1)).alias("n"), approx.approx_quantiles("vehicles_per_capita", [0.25, 0.5, 0.75]).alias("q")
    )
    return q.select("county_code", "n", *[F.col("q")[i].alias(f"q{p}") for i, p in enumerate((25, 50, 75))])


def approx_area_population_quantiles(spark: SparkSession, base_dir: str, year: str = REPORT_YEAR) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of small-area adult population."""
    areas = subareas.population_by_subarea(Tables(spark, base_dir).population_cube, year).where(F.col("kind") == "area")
    q = areas.agg(
        F.count(F.lit(1)).alias("n"), approx.approx_quantiles("population", [0.1, 0.5, 0.9]).alias("q")
    )
    return q.select("n", *[F.col("q")[i].cast("bigint").alias(f"p{p}") for i, p in enumerate((10, 50, 90))])


def approx_hot_municipalities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipalities holding over 5% of the landed cells (skew watch)."""
    return landings.hot_municipalities(Tables(spark, base_dir).landed_responses)


# --- landings ---------------------------------------------------------------------------------------

def response_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cube: deliveries, repeats, rejected deliveries and cells, accepted cells, missing values."""
    return landings.response_quality(Tables(spark, base_dir).landed_responses)


def late_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cube and fetch day: deliveries landed over a day late and the longest delay."""
    return landings.late_landings(Tables(spark, base_dir).landed_responses)


def revision_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing history of every restated population cell against the cube's value."""
    t = Tables(spark, base_dir)
    return landings.revision_log(t.population_cube, t.landed_responses)


def latest_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current member list of every cube variable from the landed metadata."""
    return landings.latest_members(Tables(spark, base_dir).cube_metadata)


def members_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members added, removed or relabelled between consecutive full metadata fetches."""
    return landings.members_diff(Tables(spark, base_dir).cube_metadata)


def unknown_region_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region codes in the cubes or landed cells that the member list does not know."""
    t = Tables(spark, base_dir)
    return landings.unknown_region_codes(t.population_cube, t.vehicle_cube, t.landed_responses, t.region_members)


# --- jobs that write tables ------------------------------------------------------------------

population_report_job = jobs.population_report_job
car_ownership_report_job = jobs.car_ownership_report_job
all_county_reports = jobs.all_county_reports
csv_export = jobs.csv_export
ingest_cube_metadata = jobs.ingest_cube_metadata
ingest_landed_responses = jobs.ingest_landed_responses
upsert_population_cube = jobs.upsert_population_cube
upsert_vehicle_cube = jobs.upsert_vehicle_cube
dashboard_refresh = jobs.dashboard_refresh
recover_missing_cells = jobs.recover_missing_cells
cube_history = jobs.cube_history
running_county_totals = jobs.running_county_totals
county_store = jobs.county_store
ranking_pages = jobs.ranking_pages


# --- streaming ---------------------------------------------------------------------------------

def _stream_landings(spark: SparkSession, base_dir: str):
    return landings_stream.landed_stream(spark, base_dir, "landed_responses.parquet*")


def stream_population_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply landed population responses, read as a stream, to the population cube.

    Runs the stream until the landed files are consumed (restartable from
    ``out_dir``'s checkpoints), then writes the merged cube table to a folder
    of its own below ``<out_dir>/cubes`` and returns it.
    """
    out = out_dir or new_run_dir(spark, "stream_population_upsert")
    for query in landings_stream.start_cell_log(_stream_landings(spark, base_dir), "population", out):
        query.awaitTermination()
    cube = landings_stream.merged_cube(spark, Tables(spark, base_dir).population_cube, out, "population")
    return jobs.write_and_read(spark, cube, f"{out}/cubes/{uuid.uuid4().hex}", ["year"])


def stream_vehicle_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply landed vehicle responses, read as a stream, to the vehicle cube."""
    out = out_dir or new_run_dir(spark, "stream_vehicle_upsert")
    for query in landings_stream.start_cell_log(_stream_landings(spark, base_dir), "vehicles", out):
        query.awaitTermination()
    cube = landings_stream.merged_cube(spark, Tables(spark, base_dir).vehicle_cube, out, "vehicles")
    return jobs.write_and_read(spark, cube, f"{out}/cubes/{uuid.uuid4().hex}", ["year"])


def stream_response_quality(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-cube landing quality counts kept up to date from the landing stream."""
    out = out_dir or new_run_dir(spark, "stream_response_quality")
    for query in landings_stream.start_quality_log(_stream_landings(spark, base_dir), out):
        query.awaitTermination()
    return landings_stream.quality_counts(spark, out)


def live_ownership_rates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cars per adult of every municipality and year, kept current while responses arrive.

    Runs the stream until the landed files are consumed; a later run with the
    same ``out_dir`` goes on where this one stopped.
    """
    out = out_dir or new_run_dir(spark, "live_ownership_rates")
    live_rates.start(_stream_landings(spark, base_dir), base_dir, out).awaitTermination()
    return live_rates.current_rates(spark, out)


# --- analyses ------------------------------------------------------------------------------------

def reference_name_join_rates(spark: SparkSession, base_dir: str, county=FIRST_COUNTY) -> DataFrame:
    """The dashboard's original 2019 rates, joined on municipality name (for comparison)."""
    t = Tables(spark, base_dir)
    return ownership.dashboard_rates_by_name(t.vehicle_cube, t.population_cube, t.region_members, county)


def ownership_change(spark: SparkSession, base_dir: str, first: int = 2015, last: int = 2019) -> DataFrame:
    """Change in cars per adult between two years, per municipality of every county."""
    t = Tables(spark, base_dir)
    years = sorted({*SERIES_YEARS, str(first), str(last)})
    series = ownership.vehicles_per_capita_series(t.vehicle_cube, t.population_cube, t.region_members, ALL_COUNTIES, years)
    a = F.max(F.when(F.col("year") == first, F.col("vehicles_per_capita")))
    b = F.max(F.when(F.col("year") == last, F.col("vehicles_per_capita")))
    return series.groupBy("municipality_code", "municipality_name", "county_code").agg(
        a.alias(f"rate_{first}"), b.alias(f"rate_{last}")
    ).withColumn("change", F.col(f"rate_{last}") - F.col(f"rate_{first}"))


def band_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population per municipality, age band and year, with the change from the year before."""
    return subareas.band_growth(Tables(spark, base_dir).population_cube)
