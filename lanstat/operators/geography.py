"""County, municipality and sub-area dimensions from the region member list.

The member list has one coded list for all levels.  Counties are the
2-character codes other than the nation; their label is ``NN Name county``.
Municipalities are the 4-character codes; their label is ``NNNN Name`` and
their county is the first two characters of the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.functions.collation import swedish
from lanstat.functions.labels import remove_first, substring_between
from lanstat.functions.regions import (
    is_area_group,
    is_county,
    is_municipality,
    parent_county,
)
from lanstat.operators.ranking import with_position


class _FirstCounty:
    """The county listed first in the member list: the dashboard's default choice."""

    def __repr__(self) -> str:
        return "FIRST_COUNTY"


FIRST_COUNTY = _FirstCounty()
ALL_COUNTIES = None


def counties(members: DataFrame) -> DataFrame:
    """county_code, county_name, ordinal."""
    label = F.col("region_label")
    return members.where(is_county("region_code")).select(
        F.col("region_code").alias("county_code"),
        remove_first(substring_between(label, 4), " county").alias("county_name"),
        "ordinal",
    )


def county_dimension(members: DataFrame) -> DataFrame:
    """Counties with their display names: ``01 Norra county`` -> (``01``, ``Norra``).

    The name is the label from its 4th character with the first `` county``
    removed; a trailing blank is kept.
    """
    return counties(members).select("county_code", "county_name")


def select_counties(members: DataFrame, county=FIRST_COUNTY) -> DataFrame:
    """Counties chosen by name (exact text), all of them (None) or the first listed one."""
    c = counties(members)
    if county is ALL_COUNTIES:
        return c.select("county_code", "county_name")
    if county is FIRST_COUNTY:
        first = c.select(F.min("ordinal")).scalar()
        return c.where(F.col("ordinal") == first).select("county_code", "county_name")
    return c.where(F.col("county_name") == F.lit(county)).select("county_code", "county_name")


def municipalities(members: DataFrame) -> DataFrame:
    """municipality_code, municipality_name (label from its 6th character), county_code."""
    return members.where(is_municipality("region_code")).select(
        F.col("region_code").alias("municipality_code"),
        substring_between("region_label", 6).alias("municipality_name"),
        parent_county("region_code").alias("county_code"),
    )


def municipality_dimension(members: DataFrame) -> DataFrame:
    """Municipalities with their position in Swedish name order (ties by code)."""
    return with_position(
        municipalities(members), [swedish("municipality_name"), F.col("municipality_code")]
    )


def subarea_dimension(members: DataFrame) -> DataFrame:
    """Area groups: members whose code starts with ``RegSO``, labels unchanged."""
    return members.where(is_area_group("region_code")).select("region_code", "region_label")


def municipalities_in_county(members: DataFrame, county=FIRST_COUNTY) -> DataFrame:
    """The chosen counties' municipalities with both names.

    Columns: municipality_code, municipality_name, county_code, county_name.
    With ``county=None`` every municipality whose county is listed.
    """
    chosen = select_counties(members, county)
    return municipalities(members).join(chosen, "county_code").select(
        "municipality_code", "municipality_name", "county_code", "county_name"
    )


def cells_of_county(cube: DataFrame, members: DataFrame, county=FIRST_COUNTY) -> DataFrame:
    """Cells of a cube whose region is a municipality of the chosen county (a semi-join)."""
    munis = municipalities_in_county(members, county).select(F.col("municipality_code").alias("region_code"))
    return cube.join(munis, "region_code", "left_semi")


def attach_geography(fact: DataFrame, members: DataFrame, code: str = "region_code") -> DataFrame:
    """Add county_code, county_name and municipality_name to rows keyed by a municipality code.

    Both are left joins by code, so a row without a matching member (a
    retired code, say) is kept with NULL names.
    """
    county_names = county_dimension(members)
    muni_names = municipalities(members).select(F.col("municipality_code").alias(code), "municipality_name")
    return (
        fact.withColumn("county_code", parent_county(code))
        .join(county_names, "county_code", "left")
        .join(muni_names, code, "left")
    )
