"""Car ownership: vehicles in use per person aged 15 and over.

Vehicles join the population denominator on municipality code and year;
names come from the member list afterwards, never from the vehicle
cube's labels, so a municipality whose printed name differs keeps its
rate.  A rate is NULL when either count is NULL or the population is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.codes import ADULT_BANDS, PASSENGER_CARS, REPORT_YEAR, SERIES_YEARS, VEHICLES_IN_USE
from lanstat.functions.regions import is_municipality
from lanstat.operators.cells import select_cells
from lanstat.operators.geography import FIRST_COUNTY, county_dimension, municipalities, municipalities_in_county
from lanstat.plans.population import NAMES, adult_cells, adult_population_sums, population_by_year

RATE_COLUMNS = [
    "municipality_code", "municipality_name", "vehicle_code", "year", "vehicles",
    "population", "county_code", "county_name", "vehicles_per_capita",
]


def ratio(numerator, denominator):
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def vehicle_counts(
    veh: DataFrame,
    munis: DataFrame,
    years: Sequence[str],
    vehicle_code: str = PASSENGER_CARS,
    content_code: str = VEHICLES_IN_USE,
) -> DataFrame:
    """One row per distinct vehicle cell of the chosen municipalities, type and measure.

    Cells are filtered by a semi-join on the municipality codes, counted per
    (code, year), and named afterwards, so the aggregation is keyed by the
    join key of the rates and its partitioning carries through.
    """
    cells = select_cells(veh, vehicle_code=vehicle_code, content_code=content_code, year=list(years))
    codes = munis.select(F.col("municipality_code").alias("region_code"))
    counts = cells.join(codes, "region_code", "left_semi").groupBy("region_code", "year").agg(
        F.max("vehicles").alias("vehicles")
    )
    names = munis.withColumnRenamed("municipality_code", "region_code")
    return counts.join(names, "region_code").select(
        F.col("region_code").alias("municipality_code"), "year",
        F.lit(vehicle_code).alias("vehicle_code"), "vehicles", *NAMES,
    )


def rates(vehicles: DataFrame, population: DataFrame) -> DataFrame:
    """Left join of vehicle counts to the dense denominator on (municipality, year)."""
    denom = population.select("municipality_code", "year", "population")
    return (
        vehicles.join(denom, ["municipality_code", "year"], "left")
        .withColumn("vehicles_per_capita", ratio("vehicles", "population"))
        .select(*RATE_COLUMNS)
    )


def vehicles_per_capita(
    veh: DataFrame,
    pop: DataFrame,
    members: DataFrame,
    county=FIRST_COUNTY,
    year: str = REPORT_YEAR,
    vehicle_code: str = PASSENGER_CARS,
    content_code: str = VEHICLES_IN_USE,
    years: Sequence[str] = SERIES_YEARS,
    ages: Sequence[str] = ADULT_BANDS,
) -> DataFrame:
    """Rate per municipality of a county for one year (``county=None``: all counties).

    The denominator is the dense population of ``years`` and ``year``, so a
    municipality observed in another of them but not this one has population 0.
    """
    munis = municipalities_in_county(members, county)
    population = population_by_year(pop, munis, sorted({*years, str(year)}), ages)
    return rates(vehicle_counts(veh, munis, [year], vehicle_code, content_code), population)


def vehicles_per_capita_series(
    veh: DataFrame,
    pop: DataFrame,
    members: DataFrame,
    county=FIRST_COUNTY,
    years: Sequence[str] = SERIES_YEARS,
    vehicle_code: str = PASSENGER_CARS,
    content_code: str = VEHICLES_IN_USE,
    population: DataFrame | None = None,
    ages: Sequence[str] = ADULT_BANDS,
) -> DataFrame:
    """The same rate for every year of ``years``, with an integer year.

    Pass ``population`` (from ``population_by_year``) to share one
    denominator between the snapshot and the series.
    """
    munis = municipalities_in_county(members, county)
    if population is None:
        population = population_by_year(pop, munis, years, ages)
    out = rates(vehicle_counts(veh, munis, years, vehicle_code, content_code), population)
    return out.withColumn("year", F.col("year").cast("int"))


def latest_common_year(veh: DataFrame, pop: DataFrame) -> str | None:
    """The latest year with both vehicle and population cells: two narrow aggregates, so that later scans can be pruned to it."""
    years = [df.select("year").distinct() for df in (veh, pop)]
    return years[0].join(years[1], "year").agg(F.max("year")).first()[0]


def latest_vehicle_ownership(veh: DataFrame, pop: DataFrame, members: DataFrame, types: DataFrame, ages: Sequence[str] = ADULT_BANDS) -> DataFrame:
    """Vehicles of every type per adult in each municipality, for the latest year both cubes publish.

    A municipality without cells or with a NULL one in that year has population
    0 and no rates.  Names come from the member and type lists.
    """
    munis = municipalities(members)
    known = munis.select(F.col("municipality_code").alias("region_code"))
    vehicles = select_cells(veh, content_code=VEHICLES_IN_USE).join(known, "region_code", "left_semi")
    year = latest_common_year(vehicles, adult_cells(pop, None, ages).join(known, "region_code", "left_semi"))
    people = adult_population_sums(pop, is_municipality("region_code"), [str(year)], ages).select("region_code", "population")
    cells = vehicles.where(F.col("year") == F.lit(year)).groupBy("region_code", "vehicle_code", "year").agg(F.max("vehicles").alias("vehicles"))
    named = (
        cells.join(people, "region_code", "left")
        .withColumn("population", F.coalesce("population", F.lit(0)).cast("bigint"))
        .join(munis.withColumnRenamed("municipality_code", "region_code"), "region_code")
        .join(county_dimension(members), "county_code", "left").join(types, "vehicle_code", "left")
    )
    return named.select(
        F.col("region_code").alias("municipality_code"), "municipality_name", "county_code", "county_name", "vehicle_code", "vehicle_name",
        "year", "vehicles", "population", ratio("vehicles", "population").alias("vehicles_per_capita"),
    )


def county_car_ownership(municipal_rates: DataFrame, members: DataFrame) -> DataFrame:
    """County rates from summed counts (not averaged rates).

    Only municipalities with both counts enter; the rate is NULL when the
    summed population is 0 or no municipality qualifies.
    """
    both = F.col("vehicles").isNotNull() & F.col("population").isNotNull()
    sums = municipal_rates.groupBy("county_code").agg(
        F.count_if(both).alias("municipalities"),
        F.sum(F.when(both, F.col("vehicles"))).alias("vehicles"),
        F.sum(F.when(both, F.col("population"))).alias("population"),
    )
    return (
        sums.join(county_dimension(members), "county_code", "left")
        .withColumn("vehicles_per_capita", ratio("vehicles", "population"))
        .select("county_code", "county_name", "municipalities", "vehicles", "population", "vehicles_per_capita")
    )


def dashboard_rates_by_name(
    veh: DataFrame,
    pop: DataFrame,
    members: DataFrame,
    county=FIRST_COUNTY,
    year: str = REPORT_YEAR,
    years: Sequence[str] = SERIES_YEARS,
    vehicle_code: str = PASSENGER_CARS,
    content_code: str = VEHICLES_IN_USE,
    ages: Sequence[str] = ADULT_BANDS,
) -> DataFrame:
    """The dashboard's original car-ownership rates, which join on municipality *name*.

    The dashboard rebuilt municipality codes from the population cube's
    printed labels, summed each (label, year) with a NULL cell zeroing the
    year, named the result from the member list, and joined the vehicle
    rows to it on (vehicle label = municipality name, year).  A vehicle
    label spelled differently finds no population; a name shared by two
    municipalities matches both.  Division is unguarded as in R: x/0 is
    +Infinity and 0/0 is NaN.  Kept for comparison with ``vehicles_per_capita``.
    """
    from lanstat.functions.labels import code_from_label, trim_leading_space

    munis = municipalities_in_county(members, county)
    codes = munis.select(F.col("municipality_code").alias("region_code"))
    cells = adult_cells(pop, list(years), ages).join(codes, "region_code", "left_semi")
    label = trim_leading_space("region_label")
    per_label = (
        cells.dropDuplicates(["region_code", "age_code", "sex_code", "year"])
        .groupBy(label.alias("label"), "year")
        .agg(F.when(F.count("population") == F.count(F.lit(1)), F.sum("population")).alias("population"))
    )
    wide = per_label.groupBy("label").agg(*[
        F.coalesce(F.max(F.when(F.col("year") == y, F.col("population"))), F.lit(0)).alias(f"y{y}") for y in years
    ])
    longp = wide.unpivot(["label"], [f"y{y}" for y in years], "year", "population").withColumn(
        "year", F.substring("year", 2, 4)
    )
    named = longp.withColumn("municipality_code", code_from_label("label")).where(
        F.col("municipality_code").isNotNull()
    ).join(
        municipalities(members).select(
            F.col("municipality_code"), F.col("municipality_name").alias("population_name")),
        "municipality_code", "left",
    )
    cars = (
        select_cells(veh, vehicle_code=vehicle_code, content_code=content_code, year=list(years))
        .join(codes, "region_code", "left_semi")
        .dropDuplicates(["region_code", "year"])
        .select("region_code", F.col("region_label").alias("vehicle_label"), "year", "vehicles")
    )
    joined = cars.join(
        named.select("population_name", "year", "population", "municipality_code"),
        (cars["vehicle_label"] == named["population_name"]) & (cars["year"] == named["year"]),
        "left",
    ).drop(named["year"])
    v, p = F.col("vehicles").cast("double"), F.col("population").cast("double")
    rate = (
        F.when(p.isNull() | v.isNull(), F.lit(None).cast("double"))
        .when(p != 0, F.try_divide(v, p))
        .when(v == 0, F.lit(float("nan")))
        .when(v > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )
    return joined.where(F.col("year") == year).select(
        "region_code", "vehicle_label", F.lit(vehicle_code).alias("vehicle_code"), "year", "vehicles",
        F.col("municipality_code").alias("matched_code"), "population", rate.alias("vehicles_per_capita"),
    )
