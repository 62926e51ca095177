"""Landed responses as a stream: cell log, quarantine, cube upserts and quality counts.

The stream keeps every delivery, however late or out of order its file
arrives: there is no watermark to drop rows behind.  Repeated deliveries are
exact copies, so the logs may hold them twice and readers count them once.

Each output is a Parquet file sink with its own checkpoint.  The file sink
records committed files per micro-batch, so a query stopped at any point
and restarted from its checkpoint neither loses nor repeats a batch.

The cube tables are logs plus a merge: landed cells are appended to a cell
log, and the current cube is ``latest_wins`` over the stored cube and the
log.  Because latest-wins is associative and idempotent, the result does
not depend on arrival order, on how the landings were split into batches,
or on a delivery being replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanstat.functions.labels import is_digits
from lanstat.operators.merge import landed_candidates, merge_into_stored
from lanstat.sources import landing
from lanstat.sources.tables import POPULATION_KEY, SCHEMAS, VEHICLE_KEY

def landed_stream(spark: SparkSession, folder: str, pattern: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed-response files of ``folder`` matching ``pattern``.

    A batch takes all files that wait, or ``max_files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(SCHEMAS["landed_responses"]).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)


def start_cell_log(
    stream: DataFrame, cube: str, out_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the queries that append the accepted cells of ``cube`` and its rejects to the logs.

    Copies of a delivery share their cube, so deliveries of other cubes are
    dropped before anything is parsed.
    """
    deliveries = landing.parse_responses(stream.where(F.col("cube") == cube))
    cells = landing.cell_values(landing.response_cells(deliveries))
    quarantine = landing.landed_quarantine_of(deliveries)
    return [
        _sink(cells.select(*landing.CELL_COLUMNS), f"{out_dir}/cells", f"{out_dir}/_checkpoints/cells", available_now),
        _sink(quarantine, f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine", available_now),
    ]


def merged_cube(spark: SparkSession, cube: DataFrame, out_dir: str, kind: str) -> DataFrame:
    """The cube with the cell log in ``out_dir`` merged in (latest fetch wins)."""
    key, value = (list(POPULATION_KEY), "population") if kind == "population" else (list(VEHICLE_KEY), "vehicles")
    log = spark.read.parquet(f"{out_dir}/cells")
    return merge_into_stored(cube, landed_candidates(log, key, value), key, value, log.count()).select(*key, value, "updated_at")


def quarantine_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejects logged in ``out_dir``, each once."""
    return spark.read.parquet(f"{out_dir}/quarantine").distinct()


def start_quality_log(stream: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the queries behind the streaming quality counts.

    One log has a row per landed row (for the repeat count); the other a
    row per delivery, copies included, with its accepted and rejected cells and
    missing values.
    """
    rows = stream.select("response_id", "cube")
    deliveries = landing.parse_responses(stream)
    cells = F.coalesce(F.col("doc.data"), F.array())

    def ok(c):
        return (F.size(c["key"]) == F.size("dimensions")) & (F.size(c["values"]) == F.size("contents"))

    stats = deliveries.select(
        "response_id", "cube", "accepted",
        F.size(F.filter(cells, lambda c: F.coalesce(ok(c), F.lit(False)))).alias("accepted_cells"),
        F.size(F.filter(cells, lambda c: ~F.coalesce(ok(c), F.lit(False)))).alias("rejected_cells"),
        F.aggregate(
            F.filter(cells, lambda c: F.coalesce(ok(c), F.lit(False))), F.lit(0),
            lambda acc, c: acc + F.size(F.filter(c["values"], lambda v: ~F.coalesce(is_digits(v), F.lit(False)))),
        ).alias("null_values"),
    )
    return [
        _sink(rows, f"{out_dir}/rows", f"{out_dir}/_checkpoints/rows", available_now),
        _sink(stats, f"{out_dir}/deliveries", f"{out_dir}/_checkpoints/deliveries", available_now),
    ]


def quality_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-cube landing quality from the logs written by ``start_quality_log``."""
    rows = spark.read.parquet(f"{out_dir}/rows").groupBy("cube").agg(F.count(F.lit(1)).alias("rows"))
    d = spark.read.parquet(f"{out_dir}/deliveries").dropDuplicates(["response_id"])
    per_cube = d.groupBy("cube").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(~F.col("accepted")).alias("rejected_deliveries"),
        F.sum("accepted_cells").alias("accepted_cells"),
        F.sum("rejected_cells").alias("rejected_cells"),
        F.sum("null_values").alias("null_values"),
    )
    return rows.join(per_cube, "cube", "left").select(
        "cube", "deliveries", (F.col("rows") - F.col("deliveries")).alias("repeated_rows"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("rejected_deliveries", "accepted_cells", "rejected_cells", "null_values")],
    )
