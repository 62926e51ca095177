"""The corpus jobs over a folder of stored tables: each reads whole tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanstat.llm import credentials, decontamination, embedding_dedup, infilling, licenses, merkle, packing, quality, sharding, shingle_join, text_rules, toxicity
from lanstat.llm import token_counts as counts
from lanstat.llm.samples import held_out

SHARDS = 40
TOKENS = 2048
TOXIC = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The vocabulary file: word-level byte-pair encoding of 49,408 ids, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and where to cut it to keep 2,048."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = counts.with_token_counts(docs, vocabulary(), limit=TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKENS).alias("over_limit"), "fitting_chars")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 40 equal shards holds each document, and where it would go if there were 41."""
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.shard(docs, [1.0] * SHARDS).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The license statements in each document."""
    found = licenses.with_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document: counts by pattern, a digest of their places, and all places."""
    found = credentials.with_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    known = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"), F.sha2(credentials.written(known), 256).alias("base_sha256"), credentials.written(F.col("secrets")).alias("spans")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2,048 tokens: one row per piece, with a checksum of its ids."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary(), size=TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of the same label: links and class of each vector."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; every third document is kept from fitting."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, table(spark, folder, "labels")), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; every third document is kept from fitting."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, quality.fit(docs, table(spark, folder, "labels")), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: classes of texts whose three-word shingles agree to 90 %."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"), words=3, percent=90)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, exact or lightly edited: one row for each document and item."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_passages(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("passages")).select("doc_id", F.col("id").alias("item_id"), "edits")


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it was cut, and digests of the example and of the text rebuilt from it."""
    cut = infilling.with_infilling(table(spark, folder, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select(
        "doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        digest(F.col("output")).alias("output_sha256"), digest(infilling.restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents by language, with each one's proof checked.

    To show that the check finds changes, every seventh document, by its id's
    checksum, is presented with a length that is off by one.
    """
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    altered = merkle.row_digest(*(F.col("n_chars") + 1 if c == "n_chars" else F.col(c) for c in columns))
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = table(spark, folder, "documents").select("doc_id", "lang", merkle.row_digest(*map(F.col, columns)).alias("leaf"), F.when(chosen, altered).alias("altered"))
    proved = merkle.with_proofs(leaves, "lang", "doc_id")
    path = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    checked = proved.withColumns({"proof_sha256": merkle.digest(path), "folded_root": merkle.folded(F.coalesce("altered", "leaf"), F.col("siblings"))})
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = text_rules.with_rules(docs, text_rules.references(docs))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")
