"""Reshaping helpers on small frames built here."""

from __future__ import annotations

from lanstat.functions.labels import number_or_label, pad_code
from lanstat.operators.reshape import (
    column_totals,
    densify,
    pivot_longer,
    pivot_wider,
    rename_by_pattern,
    select_by_suffix,
    split_measure,
    sum_across,
)


def test_pivot_round_trip_keeps_empty_cells(spark):
    long = spark.createDataFrame(
        [("a", "2018", 1), ("a", "2019", None), ("b", "2019", 5)], "id string, year string, n bigint"
    )
    wide = pivot_wider(long, ["id"], "year", "n", ["2018", "2019"], lambda y: "y" + y)
    assert sorted(tuple(r) for r in wide.collect()) == [("a", 1, None), ("b", None, 5)]
    back = pivot_longer(wide, ["id"], ["y2018", "y2019"], "year", "n", lambda c: c[1:])
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted(
        [("a", "2018", 1), ("a", "2019", None), ("b", "2018", None), ("b", "2019", 5)], key=str
    )


def test_densify_fills_missing_years_without_cross_join(spark):
    df = spark.createDataFrame([("a", "2018", 3), ("b", "2019", 4)], "id string, year string, n bigint")
    out = densify(df, ["id"], "year", "n", ["2018", "2019"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", "2018", 3), ("a", "2019", 0), ("b", "2018", 0), ("b", "2019", 4)]


def test_split_sum_and_totals(spark):
    df = spark.createDataFrame([("a", "1", 3), ("a", "2", None), ("b", "2", 4)], "id string, sex string, n bigint")
    split = split_measure(df, "sex", "n", {"men": "1", "women": "2"})
    rows = sorted((r["id"], r["men"], r["women"]) for r in split.collect())
    assert rows == [("a", 0, None), ("a", 3, 0), ("b", 0, 4)]
    summed = sorted(tuple(r) for r in sum_across(split, ["id"], ["men", "women"]).collect())
    assert summed == [("a", 3, None), ("b", 0, 4)]
    assert tuple(column_totals(split.limit(0), ["men", "women"]).collect()[0]) == (0, 0)


def test_column_selection_and_renaming(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`15-19 år` bigint, `20-24 ÅR` bigint, men bigint")
    assert select_by_suffix(df, "år").columns == ["15-19 år", "20-24 ÅR"]
    renamed = rename_by_pattern(spark.createDataFrame([(1, 2)], "a_1_1 bigint, b bigint"), "_1", "")
    assert renamed.columns == ["a_1", "b"]


def test_code_text_helpers(spark):
    df = spark.createDataFrame([("114 Dal",), ("Riket",), ("0042 X",)], "s string")
    got = [tuple(r) for r in df.select(number_or_label("s"), pad_code(number_or_label("s"))).collect()]
    assert got == [("114", "0114"), ("Riket", "Riket"), ("42", "42")]
