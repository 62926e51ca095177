"""Counts that the service left out, worked out from the totals it published.

A region's year has 54 counts: all ages and the 17 bands, each for men, women
and both.  Two kinds of sums bind them: both sexes are men plus women, and all
ages are the sum of the bands.  Taken together, they often leave a missing
count only one value, even where no single sum does.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanstat.codes import AGE_TOTAL, ALL_BANDS, POPULATION_CONTENT, SEX_TOTAL, SEXES
from lanstat.operators.cells import CLASS_INDEX, cell_value, class_index, select_cells, spread_cells, together
from lanstat.sources.tables import POPULATION_KEY

AGES = (AGE_TOTAL, *ALL_BANDS)
COUNTED = (*SEXES, SEX_TOTAL)


def place(age_code: str, sex_code: str) -> int:
    """Where a count stands among the 54 of its region and year."""
    return AGES.index(age_code) * len(COUNTED) + COUNTED.index(sex_code)


def region_counts(pop: DataFrame, years=None) -> DataFrame:
    """(``region_code``, ``year``, ``counts``): the 54 counts of each region and year with a cell, NULL where missing."""
    cells = select_cells(pop, content_code=POPULATION_CONTENT, year=years)
    names = [f"c{n}" for n in range(len(AGES) * len(COUNTED))]
    classes = [(name, f"{CLASS_INDEX} = {n}") for n, name in enumerate(names)]
    index = class_index([("age_code", AGES), ("sex_code", COUNTED)])
    spread = spread_cells(cells, ["region_code", "year"], "population", classes, index=index)
    return spread.selectExpr("region_code", "year", f"array({', '.join(map(cell_value, names))}) AS counts")


def _sums() -> np.ndarray:
    """One row for each sum, with the factor of each count; all rows come to 0."""
    rows = np.zeros((len(AGES) + len(COUNTED), len(AGES), len(COUNTED)), dtype=np.int64)
    for k in range(len(AGES)):
        rows[k, k] = [1, 1, -1]
    for k in range(len(COUNTED)):
        rows[len(AGES) + k, :, k] = [-1, *[1] * len(ALL_BANDS)]
    return rows.reshape(len(rows), -1)


SUMS = _sums()


@lru_cache(maxsize=4096)
def _solution(missing: tuple[int, ...]) -> tuple[np.ndarray, list[tuple[int, int]], np.ndarray]:
    """How to combine the sums so that each gives one missing count.

    Returns the combinations, (combination, count) for each count with a single
    value, and the combinations that hold no missing count: those must come to 0.
    Every factor stays -1, 0 or 1, so whole numbers are exact.
    """
    left, steps = SUMS[:, missing].copy(), np.eye(len(SUMS), dtype=np.int64)
    row, leading = 0, []
    for column in range(len(missing)):
        found = np.flatnonzero(left[row:, column])
        if not len(found):
            continue
        for m in (left, steps):
            m[[row, row + found[0]]] = m[[row + found[0], row]]
        sign = left[row, column]
        left[row] *= sign
        steps[row] *= sign
        factor = left[:, column].copy()
        factor[row] = 0
        left -= factor[:, None] * left[row]
        steps -= factor[:, None] * steps[row]
        leading.append(column)
        row += 1
        if row == len(SUMS):
            break
    single = [(r, missing[c]) for r, c in enumerate(leading) if np.count_nonzero(left[r]) == 1]
    return steps, single, np.arange(row, len(SUMS))


def solve(known: np.ndarray, missing: np.ndarray) -> tuple[str, dict[int, int]]:
    """The status of the counts that stay unknown and the values of the others, by place.

    ``known`` holds the 54 counts, 0 where ``missing`` is true.
    """
    steps, single, idle = _solution(tuple(np.flatnonzero(missing).tolist()))
    rest = steps @ -(SUMS @ known)
    if rest[idle].any():
        return "conflict", {}
    return "open", {at: int(rest[r]) for r, at in single}


def _complete(counts: pa.Array) -> pa.Array:
    flat = counts.flatten()
    missing = flat.is_null().to_numpy(zero_copy_only=False).reshape(len(counts), -1)
    values = flat.fill_null(0).to_numpy(zero_copy_only=False).reshape(len(counts), -1)
    out = []
    for known, gaps in zip(values, missing, strict=True):
        unknown, found = solve(known, gaps) if gaps.any() else ("", {})
        row = [{"status": None, "population": int(v)} for v in known]
        for at in np.flatnonzero(gaps).tolist():
            row[at] = {"status": "recovered" if at in found else unknown, "population": found.get(at)}
        out.append(row)
    return pa.array(out, pa.list_(pa.struct([("status", pa.string()), ("population", pa.int64())])))


def _completed(counts: str) -> Column:
    """Each of the 54 counts with its status (NULL if published) and its value, if it has one."""
    return F.arrow_udf(_complete, "array<struct<status: string, population: bigint>>")(F.col(counts))


def filled_counts(pop: DataFrame, years=None) -> DataFrame:
    """``region_counts`` with every recoverable count filled in."""
    return region_counts(pop, years).withColumn("counts", F.transform(_completed("counts"), lambda c: c["population"]))


def missing_counts(pop: DataFrame) -> DataFrame:
    """One row for each missing count: ``recovered`` with its value, ``open``, or ``conflict`` if the published counts contradict each other."""
    gaps = region_counts(pop).where(F.exists("counts", lambda c: c.isNull()))
    each = gaps.select("region_code", "year", F.posexplode(_completed("counts")).alias("place", "count")).where("count.status IS NOT NULL")
    ages, sexes = (F.array(*map(F.lit, codes)) for codes in (AGES, COUNTED))
    return each.select(
        "region_code", "year", F.get(ages, F.floor(F.col("place") / len(COUNTED)).cast("int")).alias("age_code"),
        F.get(sexes, F.col("place") % len(COUNTED)).alias("sex_code"), "count.status", "count.population",
    )


def completed_cube(pop: DataFrame, missing: DataFrame) -> DataFrame:
    """Every cell once by its key, with the recovered counts of ``missing`` in place; published counts stay as they are."""
    key = list(POPULATION_KEY)
    found = missing.where("status = 'recovered'").withColumn("content_code", F.lit(POPULATION_CONTENT)).select(*key, "population")
    number = pop.count()
    once = lambda cells: together(cells.select(*key, "population"), key, number).dropDuplicates(key)
    published = once(pop.where(F.col("population").isNotNull()))
    still = once(pop.where(F.col("population").isNull())).join(found.select(*key), key, "left_anti")
    flagged = [df.withColumn("recovered", F.lit(new)) for df, new in ((published, False), (found, True), (still, False))]
    return flagged[0].unionByName(flagged[1]).unionByName(flagged[2])
