"""Recovered counts, projections, cell history and live rates against plain recounts."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from lanstat import queries
from lanstat.codes import ADULT_BANDS, ALL_BANDS
from lanstat.plans import recovery
from lanstat.sources.tables import SCHEMAS, Tables
from lanstat.streaming import landings as stream
from lanstat.streaming import live_rates
from tests.compare import rows_of

AGES, SEXES = ("totalt", *ALL_BANDS), ("1", "2", "1+2")


def _rows(df):
    return rows_of(tuple(r) for r in df.collect())


def _by_rank(counts):
    """Status and value of each missing count from ranks of the equations: {place: (status, value)}."""
    sums = []
    for a in range(18):
        sums.append([(a * 3, 1), (a * 3 + 1, 1), (a * 3 + 2, -1)])
    for s in range(3):
        sums.append([(s, -1), *(((a * 3 + s), 1) for a in range(1, 18))])
    missing = [k for k, v in enumerate(counts) if v is None]
    left = np.array([[dict(row).get(k, 0) for k in missing] for row in sums], dtype=float)
    right = np.array([-sum(f * counts[k] for k, f in row if counts[k] is not None) for row in sums], dtype=float)
    rank = np.linalg.matrix_rank
    if rank(np.column_stack([left, right])) > rank(left):
        return {k: ("conflict", None) for k in missing}
    any_value = np.linalg.lstsq(left, right, rcond=None)[0]
    single = [rank(left * (np.arange(len(missing)) != c)) < rank(left) for c in range(len(missing))]
    return {k: ("recovered", round(v)) if one else ("open", None) for k, v, one in zip(missing, any_value, single, strict=True)}


def _cube(spark, regions):
    """Cells of {(region, year): 54 counts}, missing ones by turns NULL and absent; every fifth row repeats."""
    rows = []
    for (region, year), counts in regions.items():
        for k, v in enumerate(counts):
            if v is not None or k % 2:
                row = (region, region, AGES[k // 3], "", SEXES[k % 3], "", "000005FF", year, v)
                rows += [row] * (1 + (k % 5 == 0))
    return spark.createDataFrame(rows, SCHEMAS["population_cube"])


def _counts(rng, gaps):
    table = [[rng.randint(0, 900), rng.randint(0, 900)] for _ in ALL_BANDS]
    table.insert(0, [sum(c) for c in zip(*table)])
    counts = [v for men, women in table for v in (men, women, men + women)]
    for k in rng.sample(range(54), gaps):
        counts[k] = None
    return counts


def test_missing_counts_equal_equations_by_rank(spark):
    rng = random.Random(2)
    regions = {(f"{k:04}", "2019"): _counts(rng, gaps) for k, gaps in enumerate([0, 1, 2, 3, 4, 6, 8, 10, 12, 15, 18, 22, 30, 53, 54, *range(2, 20)])}
    regions["9001", "2018"] = [v if k != 7 or v is None else v + 1 for k, v in enumerate(_counts(rng, 3))]
    want = {(r, y, AGES[k // 3], SEXES[k % 3]): found for (r, y), counts in regions.items() if None in counts for k, found in _by_rank(counts).items()}
    cube = _cube(spark, regions)
    found = {tuple(r)[:4]: (r["status"], r["population"]) for r in recovery.missing_counts(cube).collect()}
    assert found == want
    assert {s for s, _ in found.values()} == {"recovered", "open", "conflict"}
    whole = recovery.completed_cube(cube, recovery.missing_counts(cube))
    values = {(r["region_code"], r["year"], r["age_code"], r["sex_code"]): r["population"] for r in whole.collect()}
    assert len(values) == whole.count()
    for (region, year), counts in regions.items():
        for k, v in enumerate(counts):
            at = (region, year, AGES[k // 3], SEXES[k % 3])
            assert values.get(at) == (v if v is not None else found.get(at, (None, None))[1])


def test_recovery_job_writes_the_whole_cube(spark, sf0001, scratch):
    out = os.path.join(scratch, "recovery")
    missing = queries.recover_missing_cells(spark, sf0001, out_dir=out)
    cube, pop = spark.read.parquet(f"{out}/cube"), Tables(spark, sf0001).population_cube
    key = ["region_code", "age_code", "sex_code", "content_code", "year"]
    absent = missing.where("status = 'recovered'").join(pop, ["region_code", "age_code", "sex_code", "year"], "left_anti").count()
    assert cube.count() == pop.select(*key).distinct().count() + absent
    published = pop.where("population IS NOT NULL").select(*key, "population").distinct()
    assert published.join(cube.where("NOT recovered"), [*key, "population"], "left_anti").count() == 0


def test_cohorts_and_backtest_equal_a_plain_recount(spark, sf001):
    counts = {(r["region_code"], r["year"]): r["counts"] for r in recovery.filled_counts(Tables(spark, sf001).population_cube).collect()}
    bands = list(ALL_BANDS)

    def project(region, before, now):
        a, b = counts[region, before], counts[region, now]
        of = lambda t, s, band: t[AGES.index(band) * 3 + SEXES.index(s)]
        div = lambda x, y: None if None in (*x, y) or y == 0 else x[0] * x[1] / y
        out = {}
        for s in ("1", "2"):
            for younger, band in zip(bands, bands[1:-1]):
                out[s, band] = div((of(b, s, younger), of(b, s, band)), of(a, s, younger))
            both = [None if None in (of(t, s, "75-79"), of(t, s, "80-")) else of(t, s, "75-79") + of(t, s, "80-") for t in (a, b)]
            out[s, "80-"] = div((both[1], of(b, s, "80-")), both[0])
        mothers = bands[3:10]
        now_women, then_women = [of(b, "2", m) for m in mothers], [out["2", m] for m in mothers]
        for s in ("1", "2"):
            known = None not in now_women and None not in then_women
            out[s, "0-4"] = div((of(b, s, "0-4"), sum(then_women)), sum(now_women)) if known else None
        return {k: (of(b, *k), v) for k, v in out.items()}

    regions = {r for r, y in counts if y == "2019"} & {r for r, y in counts if y == "2014"}
    want = [(r, s, a, n, v) for r in regions for (s, a), (n, v) in project(r, "2014", "2019").items()]
    assert _rows(queries.cohort_projection(spark, sf001)) == rows_of(want)

    errors: dict = {}
    adults = lambda t: None if t is None or any(t[AGES.index(a) * 3 + s] is None for a in ADULT_BANDS for s in (0, 1)) else sum(t[AGES.index(a) * 3 + s] for a in ADULT_BANDS for s in (0, 1))
    for region in {r for r, _ in counts}:
        level = "municipality" if len(region) == 4 else "area" if len(region) == 11 and region[:4].isdigit() and region[4].isalpha() else None
        actual, line = adults(counts.get((region, "2022"))), [adults(counts.get((region, str(y)))) for y in range(2013, 2018)]
        if level is None or not actual or None in line or (region, "2012") not in counts:
            continue
        ahead = [v for (_, a), (_, v) in project(region, "2012", "2017").items() if a in ADULT_BANDS]
        if None not in ahead:
            for method, value in (("cohort", sum(ahead)), ("line", float(np.polyval(np.polyfit(range(-2, 3), line, 1), 7)))):
                errors.setdefault((level, method), []).append((value - actual) / actual)
    got = {(r["level"], r["method"]): tuple(r)[2:] for r in queries.projection_backtest(spark, sf001).collect()}
    assert set(got) == set(errors) and len(errors) == 4
    for k, e in errors.items():
        assert got[k][0] == len(e) and np.allclose(got[k][1:], [np.mean(e), np.mean(np.abs(e))], rtol=1e-9)


def test_history_of_split_and_repeated_landings(spark, sf0001, scratch):
    responses = Tables(spark, sf0001).landed_responses
    folder = lambda name: os.path.join(scratch, f"history-{name}")
    one = queries.cube_history(spark, sf0001, out_dir=folder("all"))
    queries.cube_history(spark, sf0001, out_dir=folder("odd"), responses=responses.where("response_id % 2 = 1"))
    two = queries.cube_history(spark, sf0001, out_dir=folder("both"), previous_dir=folder("odd"), responses=responses.where("response_id % 2 = 0"))
    again = queries.cube_history(spark, sf0001, out_dir=folder("again"), previous_dir=folder("both"))
    assert _rows(one) == _rows(two) == _rows(again)
    current = one.where("valid_to IS NULL").drop("valid_from", "valid_to")
    merged = queries.upsert_population_cube(spark, sf0001, out_dir=folder("upsert"))
    assert _rows(current) == _rows(merged.select(*current.columns))


def test_live_rates_over_several_batches_and_a_restart(spark, sf0001, scratch):
    landed, folder, out = Tables(spark, sf0001).landed_responses, os.path.join(scratch, "live-landing"), os.path.join(scratch, "live")
    ranked = landed.withColumn("part", F.ntile(3).over(Window.orderBy(F.col("response_id") % 7, "landed_at")))
    for p in range(1, 4):
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"batch-{p}"))
    for pattern in ("batch-1/*.parquet", "batch-*/*.parquet"):
        live_rates.start(stream.landed_stream(spark, folder, pattern, max_files_per_trigger=1), sf0001, out).awaitTermination()
    batches = live_rates.published(spark, out)
    assert list(batches) == [-1, 0, 1, 2]
    assert _rows(live_rates.current_rates(spark, out)) == _rows(queries.live_ownership_rates(spark, sf0001, out_dir=os.path.join(scratch, "live-once")))
    cube = live_rates.current_cube(spark, sf0001, [f for n, f in batches.items() if n >= 0], "vehicles")
    assert _rows(cube) == _rows(queries.upsert_vehicle_cube(spark, sf0001, out_dir=os.path.join(scratch, "live-upsert")).select(*cube.columns))
