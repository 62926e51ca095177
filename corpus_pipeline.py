"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before
kept and ``folder`` holds the stored tables, and returns a DataFrame; all but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanstat.llm import credentials, decontamination, packing, shingle_join, toxicity
from lanstat.llm.batches import free_name
from lanstat.llm.queries import TOKENS, TOXIC, table, vocabulary
from lanstat.operators.joins import broadcast_if_small
from lanstat.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likely toxic."""
    score = free_name(docs, "toxicity")
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return toxicity.with_toxicity(docs, model, score).where(F.col(score) < TOXIC).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates: the one with the least id.

    A document is known by its id and its text, so the other texts of a repeated
    id stay, and of rows that repeat both one stays.  A null id is an id like
    any other, the least one.
    """
    key = free_name(docs, "key")
    digest = F.xxhash64("text").alias("digest")
    known = docs.withColumn(key, F.struct("doc_id", digest))
    classes = shingle_join.near_duplicates(known, key=key)
    copies = classes.where(F.col("component_id") < F.col(key)).select(key).distinct()
    repeated = classes.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(key)
    kept, again = known.join(broadcast_if_small(copies), key, "left_anti"), broadcast_if_small(repeated)
    once = kept.join(again, key, "left_anti").unionByName(kept.join(again, key, "left_semi").dropDuplicates([key]))
    return once.select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or lightly edited."""
    passages = free_name(docs, "passages")
    return decontamination.with_passages(docs, table(spark, folder, "benchmark"), passages).where(F.size(passages) == 0).drop(passages)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blot out credentials in the texts and bring ``n_chars`` up to date; every document stays."""
    spans = free_name(docs, "secrets")
    found = credentials.with_secrets(docs, name=spans)
    clean = found.withColumn("text", credentials.redact(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        changed = F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences of 2,048 tokens."""
    return packing.pack(docs, vocabulary(), size=TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the stored documents; each stage's result is written to the run's own shared folder."""
    out, docs = new_run_dir(spark, "corpus"), table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
