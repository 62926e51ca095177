"""The dashboard's pages on a hand-sized table set with every awkward case."""

from __future__ import annotations

import math

from lanstat.operators.geography import ALL_COUNTIES, county_dimension, municipality_dimension, subarea_dimension
from lanstat.plans import ownership, population
from tests import fixture_tables as fx


def _by_code(df):
    return {r["municipality_code"]: r.asDict() for r in df.collect()}


def test_dimensions(spark):
    m = fx.members(spark)
    assert sorted(tuple(r) for r in county_dimension(m).collect()) == [("01", "Norra"), ("23", "Södra")]
    order = [r["municipality_name"] for r in municipality_dimension(m).orderBy("position").collect()]
    assert order == ["Ystorp", "Åkra", "Älvby", "Övre Dal"]
    assert [r["region_code"] for r in subarea_dimension(m).collect()] == ["RegSO0114001"]


def test_population_table_counts_each_cell_once(spark):
    t = population.population_by_municipality(
        fx.population(spark), fx.members(spark), ALL_COUNTIES, "2019", fx.AGES
    )
    got = _by_code(t)
    assert set(got) == {"0114", "0117", "2321"}
    assert (got["0114"]["men"], got["0114"]["women"], got["0114"]["age_15_19"], got["0114"]["age_20_24"],
            got["0114"]["population"]) == (23, 27, 22, 28, 50)
    # two bands with the same (men, women) pair both count
    assert (got["0117"]["men"], got["0117"]["women"], got["0117"]["population"]) == (10, 12, 22)
    # a missing cell zeroes its band; the sex totals skip it
    assert (got["2321"]["men"], got["2321"]["women"], got["2321"]["age_15_19"], got["2321"]["age_20_24"],
            got["2321"]["population"]) == (3, 6, 0, 5, 9)
    assert got["0117"]["county_name"] == "Norra" and got["2321"]["municipality_name"] == "Åkra"


def test_reference_table_keeps_the_dashboard_undercount(spark):
    t = population.population_by_municipality(
        fx.population(spark), fx.members(spark), ALL_COUNTIES, "2019", fx.AGES, as_reference=True
    )
    got = _by_code(t)
    assert (got["0117"]["men"], got["0117"]["women"], got["0117"]["population"]) == (5, 6, 11)
    assert got["0114"]["population"] == 50


def test_skip_nulls_variant(spark):
    t = population.population_by_municipality(
        fx.population(spark), fx.members(spark), ALL_COUNTIES, "2019", fx.AGES, skip_nulls=True
    )
    got = _by_code(t)
    assert got["2321"]["age_15_19"] == 4
    assert got["2321"]["population"] == got["2321"]["age_15_19"] + got["2321"]["age_20_24"]


def test_age_distribution_of_one_county(spark):
    m = fx.members(spark)
    t = population.population_by_municipality(fx.population(spark), m, "Norra", "2019", fx.AGES)
    rows = {r["age_band"]: (r["county_code"], r["population"])
            for r in population.age_distribution(t, m, "Norra", fx.AGES).collect()}
    assert rows == {"15-19 år": ("01", 33), "20-24 år": ("01", 39)}


def test_unknown_county_gives_empty_table_and_zero_bands(spark):
    m = fx.members(spark)
    t = population.population_by_municipality(fx.population(spark), m, "Nowhere", "2019", fx.AGES)
    assert t.count() == 0
    rows = population.age_distribution(t, m, "Nowhere", fx.AGES).collect()
    assert [(r["county_code"], r["population"]) for r in rows] == [(None, 0), (None, 0)]


def test_rate_series(spark):
    s = ownership.vehicles_per_capita_series(
        fx.vehicles(spark), fx.population(spark), fx.members(spark), ALL_COUNTIES, fx.YEARS, ages=fx.AGES
    )
    got = {(r["municipality_code"], r["year"]): (r["vehicles"], r["population"], r["vehicles_per_capita"])
           for r in s.collect()}
    assert got[("0114", 2018)] == (20, 40, 0.5)
    assert got[("0114", 2019)] == (30, 50, 0.6)
    assert got[("0117", 2018)] == (3, 0, None)      # observed in 2019 only: 0 people in 2018
    assert got[("0117", 2019)] == (11, 22, 0.5)
    assert got[("0120", 2019)] == (8, None, None)   # never observed: no population
    assert got[("2321", 2018)] == (5, 10, 0.5)
    assert got[("2321", 2019)] == (0, 0, None)      # a NULL cell zeroes the year
    assert len(got) == 7


def test_snapshot_equals_series_year(spark):
    args = (fx.vehicles(spark), fx.population(spark), fx.members(spark), ALL_COUNTIES)
    snap = ownership.vehicles_per_capita(*args, "2019", years=fx.YEARS, ages=fx.AGES)
    series = ownership.vehicles_per_capita_series(*args, fx.YEARS, ages=fx.AGES).where("year = 2019")
    a = sorted((r["municipality_code"], r["vehicles_per_capita"]) for r in snap.collect())
    b = sorted((r["municipality_code"], r["vehicles_per_capita"]) for r in series.collect())
    assert a == b


def test_name_join_keeps_dashboard_division(spark):
    rows = ownership.dashboard_rates_by_name(
        fx.vehicles(spark), fx.population(spark), fx.members(spark), "Norra", "2018", fx.YEARS, ages=fx.AGES
    ).collect()
    got = {x["region_code"]: (x["population"], x["vehicles_per_capita"]) for x in rows}
    assert got["0114"] == (40, 0.5)
    assert got["0117"][0] == 0 and math.isinf(got["0117"][1])   # 3 / 0 is +Infinity on the dashboard
    assert set(got) == {"0114", "0117"}                         # 0120 has no 2018 vehicle row
