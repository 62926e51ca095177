"""Population projections: five-year cohorts followed through time, and how well that works."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanstat.codes import ADULT_BANDS, ALL_BANDS, SEXES, WOMEN
from lanstat.functions.regions import is_municipality, is_small_area
from lanstat.plans.recovery import filled_counts, place

OLDEST, NEXT_OLDEST = ALL_BANDS[-1], ALL_BANDS[-2]
MOTHERS = ALL_BANDS[3:10]  # ages 15 to 49


def _count(counts: str, sex: str, band: str) -> Column:
    return F.get(F.col(counts), F.lit(place(band, sex))).cast("double")


def adults(counts: str) -> Column:
    """Everyone aged 15 and over among a region's 54 counts; NULL if one is missing."""
    return reduce(add, (F.get(F.col(counts), F.lit(place(band, sex))) for sex in SEXES for band in ADULT_BANDS))


def cohorts(before: str, now: str) -> dict[tuple[str, str], Column]:
    """Each (sex, band) five years after ``now``, if cohorts shrink and grow as in the five years since ``before``.

    A band is the next younger one grown older; the oldest takes in two.
    Children follow the number of women aged 15 to 49.
    """
    ahead = {}
    for sex in SEXES:
        for younger, band in zip(ALL_BANDS[:-2], ALL_BANDS[1:-1]):
            ahead[sex, band] = F.try_divide(_count(now, sex, younger) * _count(now, sex, band), _count(before, sex, younger))
        both = {year: _count(year, sex, NEXT_OLDEST) + _count(year, sex, OLDEST) for year in (before, now)}
        ahead[sex, OLDEST] = F.try_divide(both[now] * _count(now, sex, OLDEST), both[before])
    women = reduce(add, (_count(now, WOMEN, band) for band in MOTHERS))
    women_ahead = reduce(add, (ahead[WOMEN, band] for band in MOTHERS))
    for sex in SEXES:
        ahead[sex, ALL_BANDS[0]] = F.try_divide(_count(now, sex, ALL_BANDS[0]) * women_ahead, women)
    return ahead


def counts_by_year(pop: DataFrame, years: dict[str, str]) -> DataFrame:
    """One row per region with a column of 54 counts for each named year, NULL where the region has no cell in it."""
    counts = filled_counts(pop, sorted(years.values()))
    return counts.groupBy("region_code").agg(*(F.max(F.when(F.col("year") == year, F.col("counts"))).alias(name) for name, year in years.items()))


def cohort_projection(pop: DataFrame, before: str = "2014", now: str = "2019", ahead: str = "2024") -> DataFrame:
    """Population of ``ahead`` by region, sex and age band, for regions with cells in both other years."""
    regions = counts_by_year(pop, {"before": before, "now": now}).where("before IS NOT NULL AND now IS NOT NULL")
    rows = [
        F.struct(F.lit(sex).alias("sex_code"), F.lit(band).alias("age_code"), _count("now", sex, band).cast("bigint").alias(f"population_{now}"), value.alias(f"projected_{ahead}"))
        for (sex, band), value in cohorts("before", "now").items()
    ]
    return regions.select("region_code", F.inline(F.array(*rows)))


def projection_backtest(pop: DataFrame, target: int = 2022) -> DataFrame:
    """Mean errors of the cohort method and of a straight line through five years, for municipalities and small areas.

    Both know the years up to five before ``target``, and are judged on the
    same regions: those where both give a figure and the true one isn't 0.
    """
    last = target - 5
    line = range(last - 4, last + 1)
    years = {"before": str(last - 5), "actual": str(target), **{f"y{year}": str(year) for year in line}}
    level = F.when(is_municipality("region_code"), "municipality").when(is_small_area("region_code"), "area")
    counts = counts_by_year(pop.where(level.isNotNull()), years)
    sums = {year: adults(f"y{year}").cast("double") for year in line}
    middle = last - 2
    slope = reduce(add, ((year - middle) * total for year, total in sums.items())) / sum((year - middle) ** 2 for year in line)
    ahead = cohorts("before", f"y{last}")
    figures = counts.select(
        level.alias("level"), adults("actual").cast("double").alias("actual"),
        reduce(add, (ahead[sex, band] for sex in SEXES for band in ADULT_BANDS)).alias("cohort"),
        (reduce(add, sums.values()) / len(line) + slope * (target - middle)).alias("line"),
    ).where("actual <> 0 AND cohort IS NOT NULL AND line IS NOT NULL")
    errors = figures.unpivot(["level", "actual"], ["cohort", "line"], "method", "projected").withColumn("error", (F.col("projected") - F.col("actual")) / F.col("actual"))
    return errors.groupBy("level", "method").agg(
        F.count(F.lit(1)).alias("regions"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_absolute_error")
    )
