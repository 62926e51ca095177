"""Declared schemas and readers of the stored tables.

Codes are strings everywhere: county ``01`` and municipality ``0114`` keep
their leading zeros only if nothing infers a number from them, so every
read passes a schema instead of inferring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    # Region variable of the population cube: every geographic level.
    "region_members": T.StructType([
        T.StructField("region_code", _S),
        T.StructField("region_label", _S),
        T.StructField("ordinal", _L),
    ]),
    # Population by region x age band x sex x year, one row per cell.
    "population_cube": T.StructType([
        T.StructField("region_code", _S),
        T.StructField("region_label", _S),
        T.StructField("age_code", _S),
        T.StructField("age_label", _S),
        T.StructField("sex_code", _S),
        T.StructField("sex_label", _S),
        T.StructField("content_code", _S),
        T.StructField("year", _S),
        T.StructField("population", _L),
    ]),
    # Vehicles by region x vehicle type x measure x year.
    "vehicle_cube": T.StructType([
        T.StructField("region_code", _S),
        T.StructField("region_label", _S),
        T.StructField("vehicle_code", _S),
        T.StructField("content_code", _S),
        T.StructField("year", _S),
        T.StructField("vehicles", _L),
    ]),
    "vehicle_types": T.StructType([
        T.StructField("vehicle_code", _S),
        T.StructField("vehicle_name", _S),
    ]),
    # Landed metadata documents (one JSON body per fetch or page).
    "cube_metadata": T.StructType([
        T.StructField("doc_id", _L),
        T.StructField("cube", _S),
        T.StructField("fetched_at", _TS),
        T.StructField("body", _S),
    ]),
    # Landed data responses, one row per delivery, in arrival order.
    "landed_responses": T.StructType([
        T.StructField("response_id", _L),
        T.StructField("cube", _S),
        T.StructField("fetched_at", _TS),
        T.StructField("landed_at", _TS),
        T.StructField("dimensions", T.ArrayType(_S)),
        T.StructField("contents", T.ArrayType(_S)),
        T.StructField("body", _S),
    ]),
}

# Cell keys: rows equal in these columns are copies of one cell.
POPULATION_KEY = ("region_code", "age_code", "sex_code", "content_code", "year")
VEHICLE_KEY = ("region_code", "vehicle_code", "content_code", "year")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the stored tables of one folder: ``Tables(spark, d).population_cube``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
