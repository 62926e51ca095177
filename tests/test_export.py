"""CSV export keeps codes, blanks, Swedish letters and NULLs."""

from __future__ import annotations

import os

from lanstat.sources.export import read_csv_text, write_csv


def test_csv_round_trip(spark, scratch):
    # Made-up rows with a leading zero, leading and trailing blanks, a comma, a quote and a NULL.
    rows = [("01", " 0114 Övre Dal", "a,b", 12), ("0114", "Åkra ", 'say "hi"', None), ("2321", "", "x", 0)]
    df = spark.createDataFrame(rows, "code string, label string, note string, n bigint")
    path = os.path.join(scratch, "csv-round-trip")
    write_csv(df, path)
    back = read_csv_text(spark, path, df.columns)
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted([("01", " 0114 Övre Dal", "a,b", "12"), ("0114", "Åkra ", 'say "hi"', None), ("2321", "", "x", "0")])
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "Övre" in text and text.startswith("code,label,note,n")
