"""Sub-area reports and consistency checks of the population cube.

Levels are published separately and need not add up, so these reports
compare them: small areas against their municipality, municipalities
against their county, total members against their detail members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanstat.codes import (
    AGE_TOTAL,
    ALL_BANDS,
    POPULATION_CONTENT,
    REPORT_YEAR,
    SERIES_YEARS,
    SEX_TOTAL,
    SEXES,
)
from lanstat.functions.regions import (
    is_county,
    is_municipality,
    is_small_area,
    parent_county,
    region_level,
    subarea_kind,
    subarea_municipality,
)
from lanstat.operators.cells import (
    CLASS_INDEX,
    cell_value,
    sql_text,
    total,
    class_index,
    class_number,
    has_null,
    is_present,
    select_cells,
    spread_cells,
    sql_text,
)
from lanstat.operators.ranking import top_n
from lanstat.operators.reshape import pivot_wider
from lanstat.plans.population import adult_population_sums
from lanstat.sources.tables import POPULATION_KEY

CELL_DIMS = ["age_code", "sex_code", "content_code", "year"]


def population_by_subarea(pop: DataFrame, year: str = REPORT_YEAR) -> DataFrame:
    """Adult population by sex of every small area and area group in one year."""
    sub = subarea_kind("region_code").isNotNull()
    sums = adult_population_sums(pop, region_filter=sub, years=[year])
    return sums.select(
        "region_code",
        subarea_kind("region_code").alias("kind"),
        subarea_municipality("region_code").alias("municipality_code"),
        "men", "women",
        (F.col("men") + F.col("women")).alias("population"),
        "null_cells",
    )


def largest_areas(subareas: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` small areas with the largest population (ties by code), ranked 1..n."""
    areas = subareas.where(F.col("kind") == "area").select("region_code", "municipality_code", "population")
    ranked = top_n(areas, [F.col("population").desc_nulls_last(), F.col("region_code")], n)
    return ranked.select("rank", "region_code", "municipality_code", "population")


def distinct_population_cells(pop: DataFrame, region_filter: Column | None = None) -> DataFrame:
    """One row per population cell (copies once), without shuffling every cell.

    The 54 (age, sex) members of each (region, year, content) are gathered
    in one aggregation (see ``spread_cells``) and expanded back to cells, so
    the shuffle carries one row per region-year and task with its key once,
    instead of every cell with its full key.  Rows with an age or sex code
    outside the 54 members are de-duplicated exactly on their own.
    """
    cells = pop if region_filter is None else pop.where(region_filter)
    ages = (AGE_TOTAL, *ALL_BANDS)
    sexes = (*SEXES, SEX_TOTAL)
    dims = [("age_code", list(ages)), ("sex_code", list(sexes))]
    members = [(a, s) for a in ages for s in sexes]
    classes = [(f"k{class_number(dims, m)}", f"{CLASS_INDEX} = {class_number(dims, m)}") for m in members]
    spread = spread_cells(cells, ["region_code", "year", "content_code"], "population", classes, index=class_index(dims))
    structs = ", ".join(
        f"named_struct('age_code', {sql_text(a)}, 'sex_code', {sql_text(s)}, "
        f"'present', {is_present(k)}, 'population', {cell_value(k)})"
        for (a, s), (k, _) in zip(members, classes)
    )
    known = spread.selectExpr("region_code", "year", "content_code", f"inline(array({structs}))").where("present")
    odd = (
        cells.withColumn(CLASS_INDEX, F.expr(class_index(dims)))
        .where(F.coalesce(F.col(CLASS_INDEX), F.lit(-1)) < 0)
        .select(*POPULATION_KEY, "population")
        .dropDuplicates(list(POPULATION_KEY))
    )
    return known.select(*POPULATION_KEY, "population").unionByName(odd)


def _child_sums(children: DataFrame, parent: Column, parent_name: str, prefix: str) -> DataFrame:
    """Per parent cell: number of child cells, how many are NULL, sum of the others."""
    return children.groupBy(parent.alias(parent_name), *CELL_DIMS).agg(
        F.count(F.lit(1)).alias(prefix),
        F.count_if(F.col("population").isNull()).alias("null_" + prefix),
        F.sum("population").alias(prefix + "_sum"),
    )


def subarea_rollup_check(pop: DataFrame) -> DataFrame:
    """Each municipality cell against the sum of its small areas' cells (all members)."""
    cells = distinct_population_cells(pop, is_small_area("region_code") | is_municipality("region_code"))
    areas = _child_sums(cells.where(is_small_area("region_code")), F.substring("region_code", 1, 4),
                        "municipality_code", "areas")
    own = cells.where(is_municipality("region_code")).select(
        F.col("region_code").alias("municipality_code"), *CELL_DIMS, F.col("population").alias("municipality_value")
    )
    return areas.join(own, ["municipality_code", *CELL_DIMS], "left").select(
        "municipality_code", "age_code", "sex_code", "year", "areas", "null_areas", "areas_sum",
        "municipality_value", (F.col("municipality_value") - F.col("areas_sum")).alias("difference"),
    )


def county_rollup_check(pop: DataFrame) -> DataFrame:
    """Each county cell against the sum of its municipalities' cells."""
    cells = distinct_population_cells(pop, is_municipality("region_code") | is_county("region_code"))
    munis = _child_sums(cells.where(is_municipality("region_code")), parent_county("region_code"),
                        "county_code", "municipalities")
    county = cells.where(is_county("region_code")).select(
        F.col("region_code").alias("county_code"), *CELL_DIMS, F.col("population").alias("county_value")
    )
    joined = county.join(munis, ["county_code", *CELL_DIMS], "left")
    return joined.select(
        "county_code", "age_code", "sex_code", "year", "county_value",
        F.coalesce("municipalities", F.lit(0)).alias("municipalities"),
        F.coalesce("null_municipalities", F.lit(0)).alias("null_municipalities"),
        "municipalities_sum",
        (F.col("county_value") - F.col("municipalities_sum")).alias("difference"),
    )


def total_member_check(pop: DataFrame) -> DataFrame:
    """Cells where a total member disagrees with the detail members it stands for.

    Age check per sex: ``totalt`` against the 17 bands.  Sex check per age:
    ``1+2`` against ``1`` plus ``2``.  A check is reported when its total
    exists and any involved cell is NULL or absent or the values differ.
    All 54 (age, sex) cells of a region-year are read in one aggregation.
    """
    ages = (AGE_TOTAL, *ALL_BANDS)
    sexes = (*SEXES, SEX_TOTAL)

    def name(a: str, s: str) -> str:
        return f"k{ages.index(a)}_{sexes.index(s)}"

    dims = [("age_code", list(ages)), ("sex_code", list(sexes))]
    classes = [(name(a, s), f"{CLASS_INDEX} = {class_number(dims, (a, s))}") for a in ages for s in sexes]
    spread = spread_cells(pop, ["region_code", "year", "content_code"], "population", classes, index=class_index(dims))

    def check(kind: str, member: str, total_cell: str, parts: list[str]) -> str:
        missing = " + ".join(f"CAST(NOT {is_present(p)} OR {has_null(p)} AS BIGINT)" for p in parts)
        known = ", ".join(cell_value(p) for p in parts)
        parts_sum = (
            f"aggregate(filter(array({known}), x -> x IS NOT NULL), CAST(NULL AS BIGINT), "
            "(acc, x) -> coalesce(acc, 0) + x)"
        )
        return (
            f"named_struct('check', {sql_text(kind)}, 'member', {sql_text(member)}, "
            f"'has_total', {is_present(total_cell)}, 'total', {cell_value(total_cell)}, "
            f"'parts_sum', {parts_sum}, 'missing_parts', {missing})"
        )

    checks = [check("age", s, name(AGE_TOTAL, s), [name(a, s) for a in ALL_BANDS]) for s in sexes]
    checks += [check("sex", a, name(a, SEX_TOTAL), [name(a, s) for s in SEXES]) for a in ages]
    rows = spread.selectExpr("region_code", "year", f"inline(array({', '.join(checks)}))")
    bad = F.col("total").isNull() | (F.col("missing_parts") > 0) | (F.col("total") != F.col("parts_sum"))
    return rows.where(F.col("has_total") & bad).select(
        "region_code", "year", "check", "member", "total", "parts_sum", "missing_parts"
    )


def cube_completeness(pop: DataFrame) -> DataFrame:
    """Per level and year: regions, expected, present, NULL and repeated cells.

    The 54 (age, sex) members of each (region, year, content) are read in
    one aggregation (see ``spread_cells``), so only one row per region-year
    and task is shuffled rather than every cell.  Rows whose age or sex code
    is not one of the 54 members are de-duplicated exactly on their own.
    """
    ages = (AGE_TOTAL, *ALL_BANDS)
    sexes = (*SEXES, SEX_TOTAL)
    dims = [("age_code", list(ages)), ("sex_code", list(sexes))]
    names = [f"k{n}" for n in range(len(ages) * len(sexes))]
    classes = [(k, f"{CLASS_INDEX} = {n}") for n, k in enumerate(names)]
    spread = spread_cells(
        pop, ["region_code", "year", "content_code"], "population", classes,
        extra=[f"count_if({CLASS_INDEX} >= 0) AS known_rows"], index=class_index(dims),
    )
    known = spread.selectExpr(
        "region_code", "year",
        "CAST(" + " + ".join(f"CAST({is_present(k)} AS INT)" for k in names) + " AS BIGINT) AS cells",
        "CAST(" + " + ".join(f"CAST({has_null(k)} AS INT)" for k in names) + " AS BIGINT) AS nulls",
        "known_rows AS rows",
    )
    odd = (
        pop.withColumn(CLASS_INDEX, F.expr(class_index(dims)))
        .where(F.coalesce(F.col(CLASS_INDEX), F.lit(-1)) < 0)
        .groupBy(*POPULATION_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.max(F.col("population").isNull()).alias("is_null"))
        .groupBy("region_code", "year")
        .agg(
            F.count(F.lit(1)).alias("cells"), F.count_if("is_null").cast("bigint").alias("nulls"),
            F.sum("copies").alias("rows"),
        )
    )
    per_region = known.unionByName(odd).groupBy("region_code", "year").agg(
        F.sum("cells").alias("cells"), F.sum("nulls").alias("nulls"), F.sum("rows").alias("rows")
    )
    return per_region.groupBy(region_level("region_code").alias("level"), "year").agg(
        F.count(F.lit(1)).alias("regions"),
        (F.count(F.lit(1)) * 54).alias("expected_cells"),
        F.sum("cells").cast("bigint").alias("present_cells"),
        F.sum("nulls").cast("bigint").alias("null_cells"),
        F.sum(F.col("rows") - F.col("cells")).cast("bigint").alias("repeated_rows"),
    )


def age_sex_pyramid(pop: DataFrame, year: str = REPORT_YEAR) -> DataFrame:
    """Population by county, all 17 age bands and sex, from municipality cells."""
    cells = select_cells(pop, content_code=POPULATION_CONTENT, sex_code=list(SEXES), age_code=list(ALL_BANDS),
                         year=year).where(is_municipality("region_code"))
    distinct = cells.groupBy("region_code", "age_code", "sex_code").agg(
        F.max("population").alias("population"), F.max(F.col("population").isNull()).alias("is_null")
    )
    return distinct.groupBy(parent_county("region_code").alias("county_code"), "age_code", "sex_code").agg(
        F.sum("population").alias("population"), F.count_if("is_null").alias("null_cells")
    )


def county_population_series(pop: DataFrame) -> DataFrame:
    """Adult population of every county and year, summed from its municipalities' cells."""
    sums = adult_population_sums(pop, region_filter=is_municipality("region_code"))
    return sums.groupBy(parent_county("region_code").alias("county_code"), "year").agg(
        F.sum("population_skip_nulls").alias("population"),
        F.sum("null_cells").alias("null_cells"),
        F.count(F.lit(1)).alias("municipalities"),
    )


def municipal_population_wide(pop: DataFrame, years=SERIES_YEARS) -> DataFrame:
    """Municipality x year adult population with one column ``yYYYY`` per year (NULL if any cell is)."""
    sums = adult_population_sums(pop, region_filter=is_municipality("region_code"), years=list(years))
    return pivot_wider(sums, ["region_code"], "year", "population", list(years), lambda y: "y" + y)


def population_change(wide: DataFrame, first: str = "2015", last: str = "2019") -> DataFrame:
    """Change in population between two year columns, absolute and relative."""
    a, b = F.col("y" + first), F.col("y" + last)
    change = b - a
    return wide.select(
        "region_code", a.alias("y" + first), b.alias("y" + last), change.alias("change"),
        F.try_divide(change.cast("double"), a.cast("double")).alias("relative_change"),
    )


def band_growth(pop: DataFrame) -> DataFrame:
    """Population of each municipality and age band per year, and its change from the year before.

    population sums the band's non-NULL cells of both sexes (NULL when all
    are NULL); change is NULL when the previous calendar year has no row or
    either value is NULL.  The window runs over one municipality and band,
    whose size is the number of years.
    """
    cells = select_cells(
        pop, content_code=POPULATION_CONTENT, sex_code=list(SEXES), age_code=list(ALL_BANDS)
    ).where(is_municipality("region_code"))
    classes = [("m", f"sex_code = {sql_text(SEXES[0])}"), ("w", f"sex_code = {sql_text(SEXES[1])}")]
    spread = spread_cells(cells, ["region_code", "age_code", "year"], "population", classes)
    per_year = spread.selectExpr(
        "region_code AS municipality_code", "age_code", "year",
        f"CASE WHEN {cell_value('m')} IS NULL AND {cell_value('w')} IS NULL THEN NULL "
        f"ELSE CAST({total(['m', 'w'])} AS BIGINT) END AS population",
        f"CAST(CAST({has_null('m')} AS INT) + CAST({has_null('w')} AS INT) AS BIGINT) AS null_cells",
    )
    by_year = Window.partitionBy("municipality_code", "age_code").orderBy("year")
    prev_year = F.lag("year").over(by_year)
    prev_pop = F.lag("population").over(by_year)
    follows = prev_year.cast("int") == F.col("year").cast("int") - 1
    return per_year.withColumn("change", F.when(follows, F.col("population") - prev_pop))
