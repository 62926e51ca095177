"""Name matching against all pairs, matched one by one.  The names are made up for the test."""

from __future__ import annotations

import random

from lanstat.operators.names import match_names, municipalities_by_name, similar_names


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _names(rng: random.Random, count: int) -> list[str]:
    parts = ["norr", "söder", "berg", "vik", "å", "sta", "mora", " ", "lund", "ö", "näs", "x"]
    return sorted({"".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(count)})


def test_pairs_and_matches_equal_all_pairs(spark):
    rng = random.Random(2)
    others = _names(rng, 150)
    names = set(_names(rng, 60))
    for other in rng.sample(others, 80):
        letters = list(other)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "e", "rg"])
        names.add("".join(letters))
    a = spark.createDataFrame([(n,) for n in [*names, None, next(iter(names))]], "name string")
    b = spark.createDataFrame([(n,) for n in [*others, None]], "other string")
    close = sorted((d, x, y) for x in names for y in others if (d := _distance(x, y)) * 4 <= max(len(x), len(y)))
    found = similar_names(a.distinct(), b).collect()
    assert sorted((r["distance"], r["name"], r["other"]) for r in found) == close
    taken, expected = set(), []
    for d, x, y in close:
        if ("a", x) not in taken and ("b", y) not in taken:
            taken |= {("a", x), ("b", y)}
            expected.append((d, x, y))
    assert sorted((r["distance"], r["name"], r["other"]) for r in match_names(a, b).collect()) == expected


def test_municipalities_by_name(spark):
    listed = spark.createDataFrame([("  NORRBEG ",), ("norrbeg",), ("Xyz",), (None,)], "name string")
    known = spark.createDataFrame([("0101", "Norrberg"), ("0202", "norrberg"), ("0202", "norrberg"), ("0303", "Viken"), ("0404", None)], "municipality_code string, municipality_name string")
    rows = {tuple(r) for r in municipalities_by_name(listed, known).collect()}
    assert rows == {("norrbeg", "norrberg", 1, 2), ("xyz", None, None, 0)}
    assert municipalities_by_name(listed.limit(0), known).count() == 0
    assert municipalities_by_name(listed, known.limit(0)).where("municipalities = 0").count() == 2
