"""Label and code functions on printed labels, including malformed ones."""

from __future__ import annotations


from lanstat.functions.labels import (
    after_first_token,
    code_from_label,
    first_token,
    remove_first,
    replace_first,
    substring_between,
    to_number,
    trim_leading_space,
)
from lanstat.functions.regions import landed_municipality, region_level, subarea_kind, subarea_municipality

# Printed labels, made up for the test, including malformed ones.
LABELS = [
    (" 0114 Övre Dal", "0114"),
    ("114 Övre Dal", "0114"),
    ("2321 Åkra", "2321"),
    ("12345 Long", "12345"),
    (" 0114 Övre Dal", "0114"),   # no-break space before the code
    ("  0114  Övre Dal", "0114"),
    ("01 Norra county", None),
    ("0099 Low", None),
    ("0114A0010", None),
    ("Övre Dal (Centrum)", None),
    ("1e3 Odd", None),
    ("", None),
]


def test_code_from_label(spark):
    df = spark.createDataFrame([(lbl,) for lbl, _ in LABELS], "label string")
    got = [r[0] for r in df.select(code_from_label("label")).collect()]
    assert got == [want for _, want in LABELS]


def test_trim_and_split(spark):
    df = spark.createDataFrame([("  0114 Övre Dal ",), ("Riket",)], "s string")
    rows = df.select(
        trim_leading_space("s").alias("c"), first_token(trim_leading_space("s")).alias("t"),
        after_first_token(trim_leading_space("s")).alias("rest"),
    ).collect()
    assert tuple(rows[0]) == ("0114 Övre Dal ", "0114", "Övre Dal ")
    assert tuple(rows[1]) == ("Riket", "Riket", None)


def test_first_match_only(spark):
    df = spark.createDataFrame([("Ny county county",), ("Berg",)], "s string")
    assert [r[0] for r in df.select(remove_first("s", " county")).collect()] == ["Ny county", "Berg"]
    assert [r[0] for r in df.select(replace_first("s", "c(o)unty", "x")).collect()] == ["Ny x county", "Berg"]


def test_substring_and_numbers(spark):
    df = spark.createDataFrame([("01 Norra county", "0042"), ("x", "..")], "s string, n string")
    rows = df.select(substring_between("s", 4), substring_between("s", 1, 2), to_number("n")).collect()
    assert tuple(rows[0]) == ("Norra county", "01", 42)
    assert tuple(rows[1]) == ("", "x", None)


def test_region_levels(spark):
    codes = ["00", "01", "0114", "0114A000123", "RegSO011400012", "9999X"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    rows = df.select(region_level("c"), subarea_kind("c"), subarea_municipality("c"), landed_municipality("c")).collect()
    assert [tuple(r) for r in rows] == [
        ("nation", None, None, None),
        ("county", None, None, None),
        ("municipality", None, None, "0114"),
        ("area", "area", "0114", "0114"),
        ("group", "group", "0114", "0114"),
        ("area", None, None, None),
    ]
