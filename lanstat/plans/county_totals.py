"""County totals by year, age band and sex, kept in step with revised cells without a recount.

Beside the totals, the cells that have landed are stored with the value they
started from.  New landings then change the totals by the difference that each
cell they touch makes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanstat.codes import ALL_BANDS, POPULATION_CONTENT, SEXES
from lanstat.functions.regions import is_municipality, parent_county
from lanstat.operators.cells import select_cells
from lanstat.operators.merge import latest_wins

CELL = ["region_code", "year", "age_code", "sex_code"]
TOTAL = ["county_code", "year", "age_code", "sex_code"]
MEASURES = ["starting_population", "population", "missing_cells", "changed_cells"]


def counted(cells: DataFrame) -> DataFrame:
    """The municipalities' cells of single age bands and sexes."""
    return select_cells(cells, content_code=POPULATION_CONTENT, age_code=ALL_BANDS, sex_code=SEXES).where(is_municipality("region_code"))


def _totals(rows: DataFrame, **measures: Column) -> DataFrame:
    return rows.groupBy(parent_county("region_code").alias("county_code"), *TOTAL[1:]).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in measures.items()))


def starting_totals(pop: DataFrame) -> DataFrame:
    """The totals of the stored cube, before any landing."""
    cells = counted(pop).select(*CELL, "population").dropDuplicates(CELL)
    value, none = F.col("population"), F.lit(0)
    return _totals(cells, starting_population=value, population=value, missing_cells=value.isNull().cast("int"), changed_cells=none)


def revised(pop: DataFrame, landed: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """The cells that ``landed`` (merge candidates) touches, as they were and as they are.

    ``previous`` holds the cells touched by earlier landings.  ``start`` is a
    cell's value in the stored cube, ``old`` the one before these landings, and
    ``known`` tells whether it existed then.
    """
    landed = counted(landed).select(*CELL, "population", "updated_at", "response_id")
    touched = landed.select(*CELL).distinct()
    start = counted(pop).join(touched, CELL, "left_semi").select(*CELL, F.col("population").alias("start")).dropDuplicates(CELL).withColumn("stored", F.lit(True))
    if previous is None:
        before = touched.select(*CELL, F.lit(None).cast("long").alias("old"), F.lit(False).alias("landed_before"))
        every = landed
    else:
        again = previous.join(touched, CELL, "left_semi")
        before = touched.join(again.select(*CELL, F.col("population").alias("old"), F.lit(True).alias("landed_before")), CELL, "left")
        every = landed.unionByName(again.select(*landed.columns))
    now = latest_wins(every, CELL, "population")
    both = now.join(before, CELL).join(start, CELL, "left")
    seen, stored = F.coalesce("landed_before", F.lit(False)), F.coalesce("stored", F.lit(False))
    return both.select(*CELL, "population", "updated_at", "response_id", "start", F.when(seen, F.col("old")).otherwise(F.col("start")).alias("old"), (seen | stored).alias("known"))


def updated_totals(totals: DataFrame, cells: DataFrame) -> DataFrame:
    """``totals`` after the changes in ``cells`` (see :func:`revised`)."""
    new, old, start = F.col("population"), F.col("old"), F.col("start")
    changes = _totals(
        cells,
        starting_population=F.lit(0),
        population=F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0)),
        missing_cells=new.isNull().cast("int") - (F.col("known") & old.isNull()).cast("int"),
        changed_cells=(~new.eqNullSafe(start)).cast("int") - (~old.eqNullSafe(start)).cast("int"),
    )
    return totals.unionByName(changes).groupBy(*TOTAL).agg(*(F.sum(m).alias(m) for m in MEASURES))
