"""Member codes and defaults of the two statistics cubes.

The population cube counts people by region, age band, sex and year under
content code ``000005FF``; the vehicle cube counts vehicles by region,
vehicle type and year under ``TK1001AC`` (in use) and ``TK1001AD`` (laid
up).  Total members (``totalt``, ``1+2``, region ``00``) sit beside the
detail members, so every report constrains every dimension.
"""

from __future__ import annotations

NATION = "00"
POPULATION_CONTENT = "000005FF"
VEHICLES_IN_USE = "TK1001AC"
VEHICLES_LAID_UP = "TK1001AD"
PASSENGER_CARS = "10"

AGE_TOTAL = "totalt"
SEX_TOTAL = "1+2"
MEN = "1"
WOMEN = "2"
SEXES = (MEN, WOMEN)

# The 17 five-year age bands of the population cube, youngest first.
ALL_BANDS = (
    "0-4", "5-9", "10-14", "15-19", "20-24", "25-29", "30-34", "35-39",
    "40-44", "45-49", "50-54", "55-59", "60-64", "65-69", "70-74", "75-79", "80-",
)
# The dashboard counts "population" as everyone aged 15 and over.
ADULT_BANDS = ALL_BANDS[3:]

# The 12 vehicle types of the vehicle cube, in code order.
VEHICLE_CODES = ("10", "20", "21", "22", "30", "40", "50", "60", "70", "71", "72", "80")

REPORT_YEAR = "2019"
SERIES_YEARS = ("2015", "2016", "2017", "2018", "2019")


def band_column(age_code: str) -> str:
    """Column name of an age band: ``15-19`` -> ``age_15_19``, ``80-`` -> ``age_80_plus``."""
    if age_code.endswith("-"):
        return f"age_{age_code[:-1]}_plus"
    return "age_" + age_code.replace("-", "_")


def band_label(age_code: str) -> str:
    """Display label of an age band on the dashboard: the code followed by `` år``."""
    return f"{age_code} år"
