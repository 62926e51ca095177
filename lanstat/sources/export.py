"""Writing and reading back tables: Parquet for jobs, CSV for export.

CSV export keeps codes and labels exactly: every field is written as
text, leading and trailing blanks are kept (Spark's CSV writer trims
leading blanks by default), the encoding is UTF-8, and NULL is an empty
field.  Reading back passes an all-string schema, so ``01`` never becomes 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table to a new folder (fails rather than overwrite an existing one)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back with its schema (partition columns stay text)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_csv(df: DataFrame, path: str) -> None:
    """Export as UTF-8 CSV files with one header row each; every column written as text."""
    text = df.select(*[df[c].cast("string").alias(c) for c in df.columns])
    text.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


# Read-side stand-in for a quoted empty field, mapped back to "" after parsing, so
# that only an unquoted empty field (a NULL when written) reads back as NULL.
_EMPTY_MARK = "\u0001"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read exported CSV files back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = spark.read.schema(schema).options(**{**_CSV_OPTIONS, "multiLine": "true", "emptyValue": _EMPTY_MARK}).csv(path)
    return raw.select(*[
        F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns
    ])
