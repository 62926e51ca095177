"""Population reports: per-municipality tables, age distributions, yearly denominators.

All of them read the population cube through one selection (content
``000005FF``, sexes 1 and 2, the chosen age bands, the chosen years,
municipality codes of the chosen counties) and one aggregation per
municipality that reads each (age band, sex) cell through ``spread_cells``,
so repeated cells count once and the only shuffle carries at most one
partial row per municipality and task.

Missing values follow the dashboard: a NULL cell zeroes its age band (and,
in the yearly denominator, its whole year), while the sex totals skip it.
``skip_nulls=True`` skips NULL cells everywhere instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanstat.codes import (
    ADULT_BANDS,
    MEN,
    POPULATION_CONTENT,
    REPORT_YEAR,
    SERIES_YEARS,
    SEXES,
    WOMEN,
    band_column,
    band_label,
)
from lanstat.functions.regions import is_municipality
from lanstat.operators.cells import (
    CLASS_INDEX,
    any_of,
    cell_value,
    class_index,
    class_number,
    has_null,
    is_present,
    select_cells,
    spread_cells,
    sql_name,
    total,
)
from lanstat.operators.geography import FIRST_COUNTY, municipalities_in_county, select_counties
from lanstat.operators.reshape import pivot_longer

NAMES = ["county_code", "county_name", "municipality_name"]


def cell_class(age_code: str, sex_code: str) -> str:
    """Internal column name of one (age band, sex) cell, e.g. ``c_15_19_1``."""
    return "c" + band_column(age_code)[3:] + "_" + sex_code


def table_columns(ages: Sequence[str] = ADULT_BANDS) -> list[str]:
    """Columns of the municipality population table, in order."""
    return ["municipality_code", "men", "women", *[band_column(a) for a in ages],
            "population", *NAMES]


def count_columns(ages: Sequence[str] = ADULT_BANDS) -> list[str]:
    return ["men", "women", *[band_column(a) for a in ages], "population"]


def adult_cells(pop: DataFrame, years, ages: Sequence[str] = ADULT_BANDS) -> DataFrame:
    """Population cells of the selected age bands, both sexes, the given year(s)."""
    return select_cells(
        pop, content_code=POPULATION_CONTENT, sex_code=list(SEXES), age_code=list(ages), year=years
    )


def _cells_with_names(pop: DataFrame, munis: DataFrame, years, ages: Sequence[str]) -> DataFrame:
    """Selected cells of the chosen municipalities, carrying both names (one dimension join)."""
    cells = adult_cells(pop, years, ages).where(is_municipality("region_code"))
    names = munis.withColumnRenamed("municipality_code", "region_code")
    return cells.join(names, "region_code")


def _dims(ages: Sequence[str]) -> list[tuple[str, Sequence[str]]]:
    return [("age_code", list(ages)), ("sex_code", list(SEXES))]


def _index(ages: Sequence[str]) -> str:
    """SQL: a row's (age band, sex) class as one integer."""
    return class_index(_dims(ages))


def _classes(ages: Sequence[str]) -> list[tuple[str, str]]:
    """(column, SQL predicate on the class index) of every (age band, sex) cell."""
    return [
        (cell_class(a, s), f"{CLASS_INDEX} = {class_number(_dims(ages), (a, s))}")
        for a in ages
        for s in SEXES
    ]


def population_table(
    pop: DataFrame,
    munis: DataFrame,
    year: str = REPORT_YEAR,
    ages: Sequence[str] = ADULT_BANDS,
    skip_nulls: bool = False,
    as_reference: bool = False,
) -> DataFrame:
    """One row per municipality of ``munis`` with a selected cell in ``year``.

    men and women sum the non-NULL cells of each sex.  Each age band sums
    both sexes; by default a NULL cell makes the band 0.  population is men
    plus women.  ``as_reference`` reproduces the dashboard's original table,
    which sums men and women over the distinct (men, women) pairs of the
    bands, so two bands with equal pairs count once.
    """
    keys = ["region_code", *NAMES]
    spread = spread_cells(
        _cells_with_names(pop, munis, [year], ages), keys, "population", _classes(ages), index=_index(ages)
    )

    def c(a: str, s: str) -> str:
        return cell_class(a, s)

    bands = {}
    for a in ages:
        both = total([c(a, MEN), c(a, WOMEN)])
        if skip_nulls:
            bands[a] = both
        else:
            bands[a] = f"CASE WHEN {has_null(c(a, MEN))} OR {has_null(c(a, WOMEN))} THEN 0 ELSE {both} END"

    if as_reference:
        def cell_or_zero(a: str, s: str) -> str:
            return f"CASE WHEN {is_present(c(a, s))} THEN {cell_value(c(a, s))} ELSE 0 END"

        pairs = "array_distinct(array(" + ", ".join(
            f"named_struct('m', {cell_or_zero(a, MEN)}, 'w', {cell_or_zero(a, WOMEN)})" for a in ages
        ) + "))"
        men = f"aggregate({pairs}, 0L, (acc, p) -> acc + coalesce(p.m, 0))"
        women = f"aggregate({pairs}, 0L, (acc, p) -> acc + coalesce(p.w, 0))"
    else:
        men = total([c(a, MEN) for a in ages])
        women = total([c(a, WOMEN) for a in ages])

    return spread.selectExpr(
        "region_code AS municipality_code",
        f"CAST({men} AS BIGINT) AS men",
        f"CAST({women} AS BIGINT) AS women",
        *[f"CAST({bands[a]} AS BIGINT) AS {band_column(a)}" for a in ages],
        "CAST(men + women AS BIGINT) AS population",
        *NAMES,
    ).select(*table_columns(ages))


def population_by_municipality(
    pop: DataFrame,
    members: DataFrame,
    county=FIRST_COUNTY,
    year: str = REPORT_YEAR,
    ages: Sequence[str] = ADULT_BANDS,
    skip_nulls: bool = False,
    as_reference: bool = False,
) -> DataFrame:
    """Population per municipality of a county by sex and age band (``county=None``: all)."""
    munis = municipalities_in_county(members, county)
    return population_table(pop, munis, year, ages, skip_nulls, as_reference)


def age_distribution(
    table: DataFrame,
    members: DataFrame,
    county=FIRST_COUNTY,
    ages: Sequence[str] = ADULT_BANDS,
) -> DataFrame:
    """One row per age band: the band column summed over a county's municipality table.

    Exactly one row per band, 0 when the table is empty; county_code is
    NULL for an unknown county.  ``county=None`` gives every county its bands.
    """
    if county is None:
        return age_distribution_by_county(table, select_counties(members, None), ages)
    code = select_counties(members, county).select(F.min("county_code")).scalar()
    labels = [band_label(a) for a in ages]
    totals = table.agg(*[
        F.expr(f"CAST(coalesce(sum({band_column(a)}), 0) AS BIGINT) AS {sql_name(band_label(a))}") for a in ages
    ]).withColumn("county_code", code)
    return pivot_longer(totals, ["county_code"], labels, "age_band", "population").select(
        "county_code", "age_band", "population"
    )


def age_distribution_by_county(
    table: DataFrame, counties: DataFrame, ages: Sequence[str] = ADULT_BANDS
) -> DataFrame:
    """Age distribution of every listed county from an all-county municipality table.

    Counties without rows still get their bands, all 0.
    """
    labels = [band_label(a) for a in ages]
    sums = table.groupBy("county_code").agg(*[
        F.expr(f"sum({band_column(a)}) AS {sql_name(band_label(a))}") for a in ages
    ])
    full = counties.select("county_code").join(sums, "county_code", "left").selectExpr(
        "county_code", *[f"CAST(coalesce({sql_name(x)}, 0) AS BIGINT) AS {sql_name(x)}" for x in labels]
    )
    return pivot_longer(full, ["county_code"], labels, "age_band", "population")


def population_by_year(
    pop: DataFrame,
    munis: DataFrame,
    years: Sequence[str] = SERIES_YEARS,
    ages: Sequence[str] = ADULT_BANDS,
) -> DataFrame:
    """Dense municipality x year population of ``munis``: the car-ownership denominator.

    A municipality is observed if it has a selected cell in any of the
    years; it then gets a row for every year.  A year's population is the
    sum of its cells, 0 if it has none, and also 0 if any of them is NULL.

    One hash aggregation per municipality reads every (year, age band, sex)
    cell, so the dense year columns are a projection; the names join the
    aggregated rows, one per municipality.
    """
    dims = [("year", list(years)), ("age_code", list(ages)), ("sex_code", list(SEXES))]

    def name(y: str, a: str, s: str) -> str:
        return f"y{y}" + cell_class(a, s)

    classes = [
        (name(y, a, s), f"{CLASS_INDEX} = {class_number(dims, (y, a, s))}")
        for y in years for a in ages for s in SEXES
    ]
    names = munis.groupBy(F.col("municipality_code").alias("region_code")).agg(*[F.max(c).alias(c) for c in NAMES])
    cells = adult_cells(pop, list(years), ages).where(is_municipality("region_code"))
    chosen = cells.join(names.select("region_code"), "region_code", "left_semi")
    spread = spread_cells(chosen, ["region_code"], "population", classes, index=class_index(dims)).join(names, "region_code")
    per_year = {}
    for y in years:
        columns = [name(y, a, s) for a in ages for s in SEXES]
        per_year[y] = f"CAST(CASE WHEN {any_of([has_null(n) for n in columns])} THEN 0 ELSE {total(columns)} END AS BIGINT)"
    wide = spread.selectExpr("region_code", *NAMES, *[f"{per_year[y]} AS y{y}" for y in years])
    dense = pivot_longer(wide, ["region_code", *NAMES], [f"y{y}" for y in years], "year", "population", lambda c: c[1:])
    return dense.select(
        F.col("region_code").alias("municipality_code"), "year", "population", *NAMES,
    )


def adult_population_sums(
    pop: DataFrame,
    region_filter: Column | None = None,
    years=None,
    ages: Sequence[str] = ADULT_BANDS,
    keys: Sequence[str] = ("region_code", "year"),
) -> DataFrame:
    """Adult population per region_code and year over distinct cells.

    population is NULL when any cell is NULL; population_skip_nulls sums
    the non-NULL cells and is NULL only when all are NULL; null_cells counts
    the NULL cells, men and women sum the non-NULL cells of each sex.
    """
    cells = adult_cells(pop, years, ages)
    if region_filter is not None:
        cells = cells.where(region_filter)
    values = _classes(ages)
    names = [n for n, _ in values]
    spread = spread_cells(cells, list(keys), "population", values, index=_index(ages))
    nulls = " + ".join(f"CAST({has_null(n)} AS INT)" for n in names)
    return spread.selectExpr(
        *keys,
        f"CAST(CASE WHEN NOT {any_of([has_null(n) for n in names])} THEN {total(names)} END AS BIGINT) AS population",
        f"CAST(CASE WHEN {any_of([cell_value(n) + ' IS NOT NULL' for n in names])} THEN {total(names)} END AS BIGINT)"
        " AS population_skip_nulls",
        f"CAST({nulls} AS BIGINT) AS null_cells",
        f"CAST({total([cell_class(a, MEN) for a in ages])} AS BIGINT) AS men",
        f"CAST({total([cell_class(a, WOMEN) for a in ages])} AS BIGINT) AS women",
    )
