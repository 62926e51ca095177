"""Geographic levels of the coded region dimension.

One code list holds every level: ``00`` is the nation, 2 characters a
county, 4 digits a municipality (county code + 2 digits), ``CCMM`` + a
letter + 6 digits a small area, and ``RegSO`` + ``CCMM`` + digits a group
of small areas.  A lower level's parent is found from its code alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanstat.codes import NATION

GROUP_PREFIX = "RegSO"
_SMALL_AREA = r"^[0-9]{4}\p{L}[0-9]{6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_level(code: Column | str) -> Column:
    """'nation', 'county', 'municipality', 'group' or 'area' for a region code."""
    code = _col(code)
    return (
        F.when(code == NATION, "nation")
        .when(F.length(code) == 2, "county")
        .when(F.length(code) == 4, "municipality")
        .when(code.startswith(GROUP_PREFIX), "group")
        .otherwise("area")
    )


def is_county(code: Column | str) -> Column:
    code = _col(code)
    return (F.length(code) == 2) & (code != NATION)


def is_municipality(code: Column | str) -> Column:
    return F.length(_col(code)) == 4


def is_small_area(code: Column | str) -> Column:
    """4 digits, one letter and 6 digits."""
    return _col(code).rlike(_SMALL_AREA)


def is_area_group(code: Column | str) -> Column:
    return _col(code).startswith(GROUP_PREFIX)


def parent_county(code: Column | str) -> Column:
    """First two characters: the county of a municipality code."""
    return F.substring(_col(code), 1, 2)


def subarea_municipality(code: Column | str) -> Column:
    """Municipality of a small area (its first 4 characters) or of an area group
    (characters 6-9); NULL for other levels."""
    code = _col(code)
    return (
        F.when(is_small_area(code), F.substring(code, 1, 4))
        .when(is_area_group(code), F.substring(code, 6, 4))
    )


def subarea_kind(code: Column | str) -> Column:
    """'area' for a small area, 'group' for an area group, NULL otherwise."""
    code = _col(code)
    return F.when(is_small_area(code), "area").when(is_area_group(code), "group")


def landed_municipality(code: Column | str) -> Column:
    """Municipality a landed cell belongs to: a small area's or group's parent,
    or the code itself when it has 4 characters; NULL for other levels."""
    code = _col(code)
    return F.when(F.length(code) == 4, code).otherwise(subarea_municipality(code))
