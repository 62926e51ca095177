"""Vehicle-cube reports: type mix, laid-up share, name mismatches, sub-area rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.codes import PASSENGER_CARS, VEHICLE_CODES, VEHICLES_IN_USE, VEHICLES_LAID_UP
from lanstat.functions.regions import is_municipality
from lanstat.functions.text import comparable_name
from lanstat.operators.cells import distinct_cells, select_cells, sql_text
from lanstat.operators.geography import municipalities
from lanstat.plans.ownership import ratio
from lanstat.plans.population import adult_population_sums


def labelled_cells(veh: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Distinct vehicle cells with the vehicle type's name beside its code (NULL if unknown)."""
    types = vehicle_types.select("vehicle_code", "vehicle_name")
    return distinct_cells(veh).join(types, "vehicle_code", "left").select(
        "region_code", "region_label", "vehicle_code", "vehicle_name", "content_code", "year", "vehicles"
    )


def vehicle_type_table(veh: DataFrame, codes=VEHICLE_CODES, content_code: str = VEHICLES_IN_USE) -> DataFrame:
    """Municipality x year with one column per vehicle type (``v10`` ...), 0 when absent or NULL.

    Reading each type's cell through ``max`` makes copies count once, so the
    single aggregation is the only shuffle.
    """
    cells = select_cells(veh, content_code=content_code).where(is_municipality("region_code"))
    wide = cells.groupBy("region_code", "year").agg(*[
        F.expr(f"CAST(coalesce(max(CASE WHEN vehicle_code = {sql_text(c)} THEN vehicles END), 0) AS BIGINT) AS v{c}")
        for c in codes
    ])
    return wide.withColumn("total", F.expr("CAST(" + " + ".join(f"v{c}" for c in codes) + " AS BIGINT)"))


def vehicle_mix_share(veh: DataFrame, vehicle_types: DataFrame, content_code: str = VEHICLES_IN_USE) -> DataFrame:
    """Each vehicle type's share of all vehicles in use per municipality and year.

    One aggregation per (region, year) collects its distinct (type, count)
    cells; ``collect_set`` drops copies map-side, so a cell repeated many
    times never travels more than once per task.  The total and the shares
    are then computed on that small set.
    """
    cells = (
        select_cells(veh, content_code=content_code)
        .where(is_municipality("region_code") & F.col("vehicles").isNotNull())
        .groupBy("region_code", "year")
        .agg(F.collect_set(F.struct("vehicle_code", "vehicles")).alias("cells"))
        .selectExpr(
            "region_code", "year", "aggregate(cells, 0L, (acc, c) -> acc + c.vehicles) AS total", "inline(cells)"
        )
    )
    types = vehicle_types.select("vehicle_code", "vehicle_name")
    return cells.join(types, "vehicle_code", "left").select(
        "region_code", "year", "vehicle_code", "vehicle_name", "vehicles",
        F.col("total").cast("bigint").alias("total"), ratio("vehicles", "total").alias("share"),
    )


def vehicles_laid_up_share(veh: DataFrame) -> DataFrame:
    """Laid-up vehicles as a share of registered ones (in use + laid up) per type and year."""
    cells = select_cells(veh, content_code=[VEHICLES_IN_USE, VEHICLES_LAID_UP]).where(is_municipality("region_code"))
    both = cells.groupBy("region_code", "vehicle_code", "year").agg(
        F.max(F.when(F.col("content_code") == VEHICLES_IN_USE, F.col("vehicles"))).alias("in_use"),
        F.max(F.when(F.col("content_code") == VEHICLES_LAID_UP, F.col("vehicles"))).alias("laid_up"),
    )
    return both.withColumn(
        "laid_up_share", F.try_divide(F.col("laid_up").cast("double"), (F.col("in_use") + F.col("laid_up")).cast("double"))
    )


def vehicle_label_mismatch(veh: DataFrame, members: DataFrame) -> DataFrame:
    """Municipality codes whose vehicle-cube label differs from the member list's name.

    Such pairs break a join on names.  same_after_normalizing tells whether
    the two agree after Unicode NFC and trimming (NULL without a member);
    shared_name counts other municipalities with the same name.
    """
    pairs = veh.where(is_municipality("region_code")).select(
        "region_code", F.col("region_label").alias("vehicle_label")
    ).distinct()
    munis = municipalities(members)
    shared = munis.groupBy("municipality_name").agg((F.count(F.lit(1)) - 1).alias("shared_name"))
    names = munis.join(shared, "municipality_name").select(
            F.col("municipality_code").alias("region_code"), "municipality_name", "shared_name"
        )
    joined = pairs.join(names, "region_code", "left")
    differs = F.col("municipality_name").isNull() | (F.col("vehicle_label") != F.col("municipality_name"))
    return joined.where(differs).select(
        "region_code", "vehicle_label", "municipality_name",
        F.when(F.col("municipality_name").isNotNull(),
               comparable_name("vehicle_label") == comparable_name("municipality_name")).alias("same_after_normalizing"),
        F.col("shared_name").cast("bigint").alias("shared_name"),
    )


def subarea_vehicles_per_capita(
    veh: DataFrame, pop: DataFrame, vehicle_code: str = PASSENGER_CARS, content_code: str = VEHICLES_IN_USE
) -> DataFrame:
    """Cars in use per adult for every small area and area group, every published year.

    Both sides are aggregated by (region_code, year) before the join, so
    they arrive co-partitioned on the join key.
    """
    sub = ~((F.col("region_code") == "00") | F.length("region_code").isin(2, 4))
    cars = (
        select_cells(veh, vehicle_code=vehicle_code, content_code=content_code).where(sub)
        .groupBy("region_code", "year").agg(F.max("vehicles").alias("vehicles"))
    )
    people = adult_population_sums(pop, region_filter=sub).select("region_code", "year", "population")
    return cars.join(people, ["region_code", "year"], "left").select(
        "region_code", "year", "vehicles", "population", ratio("vehicles", "population").alias("vehicles_per_capita")
    )
