"""Both cubes and every municipality's car-ownership rates, current after each batch of landed responses.

A batch writes its cells and the rates they touch to a folder of its own, in
proportion to what landed, and is published last, by a row in ``published``.
Readers take published batches only, so they never see a part of one.  A
batch that is tried again after a stop writes a new folder, and one that was
published already is left alone.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanstat.codes import PASSENGER_CARS, VEHICLES_IN_USE
from lanstat.functions.regions import is_municipality
from lanstat.operators.cells import select_cells
from lanstat.operators.geography import municipalities
from lanstat.operators.merge import landed_candidates, merge_into_stored
from lanstat.plans.ownership import ratio
from lanstat.plans.population import adult_cells
from lanstat.sources import landing
from lanstat.sources.export import read_parquet, write_parquet
from lanstat.sources.tables import POPULATION_KEY, VEHICLE_KEY, Tables

CUBES = {"population": ("population_cube", POPULATION_KEY), "vehicles": ("vehicle_cube", VEHICLE_KEY)}
CELLS = "response_id long, cube string, fetched_at timestamp, region_code string, age_code string, sex_code string, vehicle_code string, year string, content_code string, value long"
RATES = "municipality_code string, year string, vehicles long, population long, vehicles_per_capita double, updated_at timestamp"


def ownership_rates(veh: DataFrame, pop: DataFrame, members: DataFrame) -> DataFrame:
    """Passenger cars in use per adult for each municipality and year of two merged cubes (with ``updated_at``).

    The population is 0 where a cell is NULL or there is none.
    """
    known = municipalities(members).select(F.col("municipality_code").alias("region_code"))
    cars = select_cells(veh, vehicle_code=PASSENGER_CARS, content_code=VEHICLES_IN_USE).join(known, "region_code", "left_semi")
    people = adult_cells(pop, None).where(is_municipality("region_code")).groupBy("region_code", "year").agg(
        F.when(F.count("population") == F.count(F.lit(1)), F.sum("population")).alias("population"), F.max("updated_at").alias("counted_at")
    )
    joined = cars.join(people, ["region_code", "year"], "left").withColumn("population", F.coalesce("population", F.lit(0)).cast("bigint"))
    return joined.select(
        F.col("region_code").alias("municipality_code"), "year", "vehicles", "population",
        ratio("vehicles", "population").alias("vehicles_per_capita"), F.greatest("updated_at", "counted_at").alias("updated_at"),
    )


def published(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """The folder of each published batch by its number, in order; -1 is the starting state."""
    try:
        rows = spark.read.schema("batch long, folder string").parquet(f"{out_dir}/published/*").collect()
    except AnalysisException:  # nothing is published yet
        return {}
    return {r["batch"]: r["folder"] for r in sorted(rows, key=lambda r: r["batch"])}


def _publish(spark: SparkSession, out_dir: str, batch: int, folder: str) -> None:
    row = spark.range(1).select(F.lit(batch).cast("long").alias("batch"), F.lit(folder).alias("folder"))
    write_parquet(row.coalesce(1), f"{out_dir}/published/batch-{batch}")


def current_cube(spark: SparkSession, base_dir: str, folders: list[str], kind: str, touched: DataFrame | None = None) -> DataFrame:
    """A cube with the cells of the given batches merged in (latest fetch wins); ``touched`` limits it to those regions and years."""
    table, key = CUBES[kind]
    stored = getattr(Tables(spark, base_dir), table)
    log = spark.read.schema(CELLS).parquet(*(f"{folder}/cells" for folder in folders)) if folders else spark.createDataFrame([], CELLS)
    log = log.where(F.col("cube") == kind)
    if touched is not None:
        stored, log = (df.join(touched, ["region_code", "year"], "left_semi") for df in (stored, log))
    return merge_into_stored(stored, landed_candidates(log, key, kind), key, kind, log.count()).select(*key, kind, "updated_at")


def current_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each rate as the last published batch that touched it left it."""
    parts = [read_parquet(spark, f"{folder}/rates", spark.createDataFrame([], RATES).schema).withColumn("batch", F.lit(batch)) for batch, folder in published(spark, out_dir).items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    names = [field.split()[0] for field in RATES.split(", ")]
    return rows.groupBy("municipality_code", "year").agg(F.max_by(F.struct(*names[2:]), "batch").alias("last")).select("municipality_code", "year", "last.*")


def start(stream: DataFrame, base_dir: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps cubes and rates in ``out_dir`` current; ``base_dir`` holds the starting state."""
    spark = stream.sparkSession
    members = Tables(spark, base_dir).region_members

    def refresh(session: SparkSession, folders: list[str], folder: str, touched: DataFrame | None) -> None:
        cubes = [current_cube(session, base_dir, folders, kind, touched) for kind in ("vehicles", "population")]
        write_parquet(ownership_rates(*cubes, members), f"{folder}/rates")

    def apply(batch: DataFrame, number: int) -> None:
        session, done = batch.sparkSession, published(batch.sparkSession, out_dir)
        if number in done:
            return
        folder = f"{out_dir}/batches/{number}-{uuid.uuid4().hex}"
        write_parquet(landing.landed_cells(batch, copies=True).select(*landing.CELL_COLUMNS), f"{folder}/cells")
        touched = session.read.schema(CELLS).parquet(f"{folder}/cells").where(is_municipality("region_code")).select("region_code", "year").distinct()
        refresh(session, [f for n, f in done.items() if n >= 0] + [folder], folder, touched)
        _publish(session, out_dir, number, folder)

    if -1 not in published(spark, out_dir):
        folder = f"{out_dir}/batches/start-{uuid.uuid4().hex}"
        refresh(spark, [], folder, None)
        _publish(spark, out_dir, -1, folder)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out_dir}/_checkpoints/rates")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
