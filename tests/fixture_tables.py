"""A hand-sized set of tables with one instance of each awkward case.

All names and counts are made up for the tests.  Ages 15-19 and 20-24,
years 2018 and 2019, vehicle type 10.
"""

from __future__ import annotations

from lanstat.sources.tables import SCHEMAS

MEMBERS = [
    ("00", "00 Sweden", 0),
    ("01", "01 Norra county", 1),
    ("0114", "0114 Övre Dal", 2),
    ("0114A0010", "0114A0010", 3),
    ("0117", "0117 Älvby", 4),
    ("0120", "0120 Ystorp", 5),
    ("23", "23 Södra county", 6),
    ("2321", "2321 Åkra", 7),
    ("RegSO0114001", "Övre Dal (Centrum)", 8),
]

LABELS = {code: label for code, label, _ in MEMBERS}

# (region, year, age, men, women): each line is two cells, one per sex.
CELLS = [
    ("0114", "2018", "15-19", 10, 10),   # ordinary
    ("0114", "2018", "20-24", 12, 8),
    ("0114", "2019", "10-14", 7, 7),     # under 15: never counted
    ("0114", "2019", "15-19", 10, 12),
    ("0114", "2019", "20-24", 13, 15),
    ("0117", "2019", "15-19", 5, 6),     # same (men, women) pair as the next line
    ("0117", "2019", "20-24", 5, 6),     # and no 2018 cells for this municipality
    ("2321", "2018", "15-19", 4, 4),     # county code without a leading zero
    ("2321", "2018", "20-24", 1, 1),
    ("2321", "2019", "15-19", None, 4),  # a missing cell
    ("2321", "2019", "20-24", 3, 2),
]

# (region, label, year, vehicles)
VEHICLES = [
    ("0114", "Övre Dal", "2018", 20),
    ("0114", "Övre Dal", "2019", 30),
    ("0117", "Älvby", "2018", 3),
    ("0117", "Älvby", "2019", 11),
    ("0120", "Ystorp", "2019", 8),
    ("2321", "Åkra", "2018", 5),
    ("2321", "Åkra", "2019", 0),
]

AGES = ("15-19", "20-24")
YEARS = ("2018", "2019")


def members(spark):
    return spark.createDataFrame(MEMBERS, SCHEMAS["region_members"])


def population(spark, repeat_first: bool = True):
    rows = []
    for region, year, age, men, women in CELLS:
        for sex, label, value in (("1", "men", men), ("2", "women", women)):
            rows.append((region, " " + LABELS[region], age, age + " years", sex, label, "000005FF", year, value))
    if repeat_first:
        rows.append(rows[0])  # an exact copy of a cell
    return spark.createDataFrame(rows, SCHEMAS["population_cube"])


def vehicles(spark):
    rows = [(r, label, "10", "TK1001AC", y, v) for r, label, y, v in VEHICLES]
    rows.append(rows[0])  # an exact copy of a cell
    return spark.createDataFrame(rows, SCHEMAS["vehicle_cube"])
