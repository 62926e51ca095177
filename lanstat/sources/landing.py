"""Landed documents from the statistics service: parsing, validation, quarantine.

Metadata documents list each variable's member codes and labels as two
parallel arrays; data responses list cells as ``{"key": [...], "values":
[...]}`` where the key follows the delivery's ``dimensions`` and the values
its ``contents``.  Both are parsed with declared schemas by ``from_json``
(JVM-side; a truncated or non-object body parses to NULL fields), checked,
and split into accepted rows and quarantined rows with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanstat.functions.labels import to_number
from lanstat.operators.joins import broadcast_if_small
from lanstat.session import ensure_checkpoint_dir

METADATA_BODY = (
    "title string, page int, variables array<struct<code: string, text: string, "
    "values: array<string>, valueTexts: array<string>>>"
)
RESPONSE_BODY = "data array<struct<key: array<string>, values: array<string>>>"

CELL_BYTES = 50  # of a cell in a body, more or less

# Dimension codes of the service and the columns they fill.
DIMENSION_COLUMNS = {
    "Region": "region_code",
    "Alder": "age_code",
    "Kon": "sex_code",
    "Fordonsslag": "vehicle_code",
    "Tid": "year",
}

CELL_COLUMNS = [
    "response_id", "cube", "fetched_at", "region_code", "age_code", "sex_code",
    "vehicle_code", "year", "content_code", "value",
]


# --- metadata -------------------------------------------------------------------

def parse_metadata(docs: DataFrame) -> DataFrame:
    """Documents with their parsed body in column ``doc`` (``doc.variables`` NULL if invalid)."""
    return docs.withColumn("doc", F.from_json("body", METADATA_BODY))


def metadata_variables(docs: DataFrame) -> DataFrame:
    """One row per variable of each valid document, with ``problem`` NULL when it is usable."""
    parsed = parse_metadata(docs).where(F.col("doc.variables").isNotNull())
    v = parsed.select(
        "doc_id", "cube", "fetched_at", F.col("doc.page").alias("page"),
        F.posexplode("doc.variables").alias("variable_index", "var"),
    )
    problem = (
        F.when(F.col("var").isNull(), "variable is not an object")
        .when(F.col("var.values").isNull() | F.col("var.valueTexts").isNull(), "values or valueTexts missing")
        .when(F.size("var.values") != F.size("var.valueTexts"), "values and valueTexts differ in length")
    )
    return v.withColumn("problem", problem)


def metadata_members(docs: DataFrame) -> DataFrame:
    """One row per member of each accepted variable: code and label paired by position."""
    v = metadata_variables(docs).where(F.col("problem").isNull())
    exploded = v.select(
        "doc_id", "cube", "fetched_at", "page",
        F.col("var.code").alias("variable_code"), F.col("var.text").alias("variable_text"),
        F.posexplode(F.arrays_zip(F.col("var.values").alias("code"), F.col("var.valueTexts").alias("label"))),
    )
    return exploded.select(
        "doc_id", "cube", "fetched_at", "variable_code", "variable_text",
        F.col("pos").cast("int").alias("position"), F.col("col.code").alias("code"),
        F.col("col.label").alias("label"), "page",
    )


def metadata_quarantine(docs: DataFrame) -> DataFrame:
    """Rejected documents and variables, with a reason."""
    bad_docs = parse_metadata(docs).where(F.col("doc.variables").isNull()).select(
        "doc_id", "cube", "fetched_at", F.lit(None).cast("string").alias("variable_code"),
        F.lit("body is not a JSON object with a variables array").alias("reason"), "body",
    )
    bad_vars = metadata_variables(docs).where(F.col("problem").isNotNull()).select(
        "doc_id", "cube", "fetched_at", F.col("var.code").alias("variable_code"),
        F.col("problem").alias("reason"), F.lit(None).cast("string").alias("body"),
    )
    return bad_docs.unionByName(bad_vars)


# --- data responses ---------------------------------------------------------------

def distinct_deliveries(responses: DataFrame) -> DataFrame:
    """One row per response_id (rows sharing a response_id are copies of one delivery).

    The repeated ids are found first, from the ids alone, so that only their
    rows are shuffled with their bodies; all others stay where they are.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    counts = responses.groupBy(F.col("response_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("copies"))
    repeated = broadcast_if_small(counts.where("copies > 1").select("repeated_id"))
    same = F.col("response_id").eqNullSafe(F.col("repeated_id"))
    copies = responses.join(repeated, same, "left_semi").dropDuplicates(["response_id"])
    return responses.join(repeated, same, "left_anti").unionByName(copies)


def parse_responses(deliveries: DataFrame) -> DataFrame:
    """Deliveries with parsed body ``doc``; ``accepted`` is false for NULL or unparseable bodies."""
    parsed = deliveries.withColumn("doc", F.from_json("body", RESPONSE_BODY))
    return parsed.withColumn("accepted", F.col("doc.data").isNotNull())


def response_cells(parsed: DataFrame) -> DataFrame:
    """One row per cell of each accepted delivery, with ``cell_ok`` telling whether its
    key has one element per dimension and its values one per content."""
    # Exploding a rejected delivery's NULL gives no rows; a filter would parse each body once more.
    cells = parsed.select(
        "response_id", "cube", "fetched_at", "landed_at", "dimensions", "contents",
        F.posexplode("doc.data").alias("cell_index", "cell"),
    )
    ok = (
        F.col("cell.key").isNotNull() & F.col("cell.values").isNotNull()
        & (F.size("cell.key") == F.size("dimensions")) & (F.size("cell.values") == F.size("contents"))
    )
    return cells.withColumn("cell_ok", F.coalesce(ok, F.lit(False)))


def _key_part(dimension: str) -> Column:
    """The key element of ``dimension``, NULL when the delivery has no such dimension."""
    return F.get(F.col("cell.key"), F.array_position("dimensions", F.lit(dimension)).cast("int") - 1)


def cell_values(cells: DataFrame) -> DataFrame:
    """One row per accepted cell and content: dimension codes, content code and parsed value."""
    good = cells.where("cell_ok").select(
        "response_id", "cube", "fetched_at", "landed_at", "cell_index",
        *[_key_part(d).alias(c) for d, c in DIMENSION_COLUMNS.items()],
        "contents", F.posexplode("cell.values").alias("content_index", "raw_value"),
    )
    return good.select(
        "response_id", "cube", "fetched_at", "landed_at", "cell_index", "content_index",
        *DIMENSION_COLUMNS.values(),
        F.get(F.col("contents"), F.col("content_index")).alias("content_code"),
        "raw_value",
        to_number("raw_value").alias("value"),
    )


def landed_cells(responses: DataFrame, copies: bool = False) -> DataFrame:
    """Accepted landed cells, one row per cell and content, from distinct deliveries.

    With ``copies`` a repeated delivery's cells repeat too, and no body is
    shuffled: for callers whose result is the same either way.
    """
    return cell_values(response_cells(parse_responses(responses if copies else distinct_deliveries(responses))))


def about_landed_cells(responses: DataFrame) -> int:
    """About how many cells ``responses`` hold, from the length of their bodies; nothing is parsed."""
    return (responses.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // CELL_BYTES


def landed_quarantine(responses: DataFrame) -> DataFrame:
    """Rejected deliveries (NULL or unparseable body) and rejected cells, with a reason."""
    return landed_quarantine_of(parse_responses(distinct_deliveries(responses)))


def landed_quarantine_of(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of already parsed deliveries (see ``parse_responses``)."""
    bad_deliveries = parsed.where(~F.col("accepted")).select(
        "response_id", "cube", "fetched_at", F.lit(None).cast("int").alias("cell_index"),
        F.when(F.col("body").isNull(), "body is NULL")
        .otherwise("body is not a JSON object with a data array").alias("reason"),
        F.lit(None).cast("string").alias("cell"),
    )
    bad_cells = response_cells(parsed).where(~F.col("cell_ok")).select(
        "response_id", "cube", "fetched_at", "cell_index",
        F.lit("key or values length does not match dimensions or contents").alias("reason"),
        F.to_json("cell").alias("cell"),
    )
    return bad_deliveries.unionByName(bad_cells)
