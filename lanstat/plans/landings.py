"""Reports on the landing process: delivery quality, delays, revisions, member changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanstat.functions.labels import is_digits
from lanstat.functions.regions import landed_municipality
from lanstat.operators.cells import together
from lanstat.operators.merge import CELL_HASH, landed_candidates, merge_into_stored
from lanstat.sources import landing
from lanstat.sources.tables import POPULATION_KEY, VEHICLE_KEY

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def response_quality(responses: DataFrame) -> DataFrame:
    """Per cube: deliveries, repeated rows, rejected deliveries, accepted and rejected cells,
    and missing values ('..') of accepted cells, counted once per content."""
    rows = responses.select("response_id", "cube").groupBy("cube").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("response_id").alias("deliveries")
    )
    parsed = landing.parse_responses(landing.distinct_deliveries(responses))
    rejected = parsed.groupBy("cube").agg(F.count_if(~F.col("accepted")).alias("rejected_deliveries"))
    cells = landing.response_cells(parsed).select(
        "cube", "cell_ok",
        F.when(F.col("cell_ok"), F.size(F.filter("cell.values", lambda v: ~F.coalesce(is_digits(v), F.lit(False)))))
        .alias("nulls"),
    )
    cell_counts = cells.groupBy("cube").agg(
        F.count_if("cell_ok").alias("accepted_cells"),
        F.count_if(~F.col("cell_ok")).alias("rejected_cells"),
        F.sum("nulls").alias("null_values"),
    )
    return (
        rows.join(rejected, "cube", "left").join(cell_counts, "cube", "left")
        .select(
            "cube", "deliveries", (F.col("rows") - F.col("deliveries")).alias("repeated_rows"),
            F.coalesce("rejected_deliveries", F.lit(0)).cast("bigint").alias("rejected_deliveries"),
            F.coalesce("accepted_cells", F.lit(0)).cast("bigint").alias("accepted_cells"),
            F.coalesce("rejected_cells", F.lit(0)).cast("bigint").alias("rejected_cells"),
            F.coalesce("null_values", F.lit(0)).cast("bigint").alias("null_values"),
        )
    )


def utc_date(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def late_landings(responses: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per cube and UTC fetch day: deliveries, those landed over a day late, longest delay in hours."""
    d = responses.select("response_id", "cube", "fetched_at", "landed_at").dropDuplicates(["response_id"])
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(_MICROS_PER_HOUR)
    return d.groupBy("cube", utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(delay > late_hours).alias("late"),
        F.max(delay).cast("double").alias("max_delay_hours"),
    )


def revision_log(pop: DataFrame, responses: DataFrame) -> DataFrame:
    """Per landed population cell: landings, distinct values, the cube's value, the latest landed
    value (latest fetch, ties by larger response), and whether the latest differs from the cube."""
    responses, key = responses.where(F.col("cube") == "population"), list(POPULATION_KEY)
    landed = landing.landed_cells(responses, copies=True).select(*key, "response_id", "fetched_at", "value", F.lit(None).cast("long").alias("cube_value"))
    none = {"response_id": F.lit(None).cast("long"), "fetched_at": F.lit(None).cast("timestamp"), "value": F.lit(None).cast("long")}
    stored = pop.select(*key, F.col("population").alias("cube_value")).withColumns(none)
    # Stored and landed cells meet in one shuffle; a cell's landings are counted where they meet.
    rows = together(landed.unionByName(stored), key, pop.count() + landing.about_landed_cells(responses)).withColumn(CELL_HASH, F.xxhash64(*key))
    fetch = F.when(F.col("response_id").isNotNull(), F.struct("fetched_at", "response_id"))
    found = rows.groupBy(CELL_HASH, *key).agg(
        F.size(F.collect_set("response_id")).cast("long").alias("landings"),
        F.size(F.collect_set("value")).cast("long").alias("distinct_values"),
        F.max("cube_value").alias("cube_value"),
        F.max_by("value", fetch).alias("latest_value"),
    ).where("landings > 0")
    return found.select(
        *key, "landings", "distinct_values", "cube_value", "latest_value",
        (~F.col("latest_value").eqNullSafe(F.col("cube_value"))).alias("changed"),
    )


def latest_members(docs: DataFrame) -> DataFrame:
    """Current member list of every variable: each code's label from the latest document listing it."""
    m = landing.metadata_members(docs)
    pick = F.max_by(F.struct("label", "doc_id"), F.struct("fetched_at", "doc_id"))
    return m.groupBy("cube", "variable_code", "code").agg(pick.alias("w")).select(
        "cube", "variable_code", "code", F.col("w.label").alias("label"), F.col("w.doc_id").alias("doc_id")
    )


def members_diff(docs: DataFrame) -> DataFrame:
    """Members added, removed or relabelled between consecutive full fetches of each variable.

    Documents are ordered per (cube, variable) by fetch time (ties by
    doc_id); each is compared with the previous one by a full outer join on
    the member code.  The window runs over one row per document, never
    over members.
    """
    m = landing.metadata_members(docs).where(F.col("page").isNull())
    # From the variables, not their members: an empty member list is a fetch too.
    accepted = landing.metadata_variables(docs).where(F.col("problem").isNull() & F.col("page").isNull())
    fetches = accepted.select("cube", F.col("var.code").alias("variable_code"), "doc_id", "fetched_at").distinct()
    seq = Window.partitionBy("cube", "variable_code").orderBy("fetched_at", "doc_id")
    pairs = fetches.select(
        "cube", "variable_code", "doc_id", F.lag("doc_id").over(seq).alias("previous_doc"),
    ).where(F.col("previous_doc").isNotNull())
    new = m.join(pairs.select("cube", "variable_code", "doc_id"), ["cube", "variable_code", "doc_id"]).select(
        "cube", "variable_code", "doc_id", "code", F.col("label").alias("new_label")
    )
    old = m.join(
        pairs.select("cube", "variable_code", F.col("previous_doc").alias("doc_id"), F.col("doc_id").alias("later")),
        ["cube", "variable_code", "doc_id"],
    ).select("cube", "variable_code", F.col("later").alias("doc_id"), "code", F.col("label").alias("old_label"))
    both = new.join(old, ["cube", "variable_code", "doc_id", "code"], "full")
    change = (
        F.when(F.col("old_label").isNull() & F.col("new_label").isNotNull(), "added")
        .when(F.col("new_label").isNull() & F.col("old_label").isNotNull(), "removed")
        .when(F.col("old_label") != F.col("new_label"), "relabelled")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "cube", "variable_code", "doc_id", "code", "change", "old_label", "new_label"
    )


def unknown_region_codes(pop: DataFrame, veh: DataFrame, responses: DataFrame, members: DataFrame) -> DataFrame:
    """Region codes used by the cubes or landed cells that the member list does not know.

    The anti-join against the member codes runs before anything is
    de-duplicated, so only the (few) unknown cells are ever shuffled.
    """
    known = members.select("region_code")
    pop_cells = pop.join(known, "region_code", "left_anti").select(*POPULATION_KEY).distinct()
    veh_cells = veh.join(known, "region_code", "left_anti").select(*VEHICLE_KEY).distinct()
    landed = landing.landed_cells(responses, copies=True).where(F.col("region_code").isNotNull()).join(
        known, "region_code", "left_anti"
    )
    landed_keys = landed.select("response_id", "cell_index", "content_index", "region_code").distinct()
    parts = [
        pop_cells.groupBy("region_code").agg(F.count(F.lit(1)).alias("cells")).withColumn("source", F.lit("population_cube")),
        veh_cells.groupBy("region_code").agg(F.count(F.lit(1)).alias("cells")).withColumn("source", F.lit("vehicle_cube")),
        landed_keys.groupBy("region_code").agg(F.count(F.lit(1)).alias("cells")).withColumn("source", F.lit("landed")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "region_code", "cells")


def hot_municipalities(responses: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Municipalities holding more than ``threshold`` of the landed cells that have one.

    Counts are per (cell, delivery).  They are exact: the per-municipality
    counters are combined map-side, so each task ships one counter per
    municipality it saw, which is within any sketch's error bound and
    smaller than a count-min sketch's table.
    """
    cells = landing.response_cells(landing.parse_responses(landing.distinct_deliveries(responses)))
    region = F.get(F.col("cell.key"), F.array_position("dimensions", F.lit("Region")).cast("int") - 1)
    munis = cells.where("cell_ok").select(landed_municipality(region).alias("municipality_code")).where(
        F.col("municipality_code").isNotNull()
    )
    counts = munis.groupBy("municipality_code").agg(F.count(F.lit(1)).alias("cells"))
    n = munis.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("cells") / n).where(F.col("share") > F.lit(threshold))


def merged_population_cube(pop: DataFrame, responses: DataFrame) -> DataFrame:
    """The population cube with landed cells merged in: latest fetch wins per cell."""
    key = list(POPULATION_KEY)
    responses = responses.where(F.col("cube") == "population")
    landed = landed_candidates(landing.landed_cells(responses, copies=True), key, "population")
    return merge_into_stored(pop, landed, key, "population", landing.about_landed_cells(responses)).select(*key, "population", "updated_at")


def merged_vehicle_cube(veh: DataFrame, responses: DataFrame) -> DataFrame:
    """The vehicle cube with landed cells merged in: latest fetch wins per cell."""
    key = list(VEHICLE_KEY)
    responses = responses.where(F.col("cube") == "vehicles")
    landed = landed_candidates(landing.landed_cells(responses, copies=True), key, "vehicles")
    return merge_into_stored(veh, landed, key, "vehicles", landing.about_landed_cells(responses)).select(*key, "vehicles", "updated_at")
