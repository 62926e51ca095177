"""The pipeline from documents to packed sequences, on small tables made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from lanstat.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghinorst") for _ in range(rng.randint(2, 9))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(key, text, "en", "s", len(text or "")) for key, text in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    a, b, c = map(prose, range(3))
    rows = [(1, a), (5, a), (5, b), (9, c), (9, c), (11, f"{c} end"), (None, b), (None, None), (12, ""), (13, "")]
    kept = corpus_pipeline.drop_copies(spark, table(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(1, a), (None, b), (9, c), (None, None), (12, ""), (13, "")], key=str)


def test_whole_pipeline(spark, scratch):
    folder, item = os.path.join(scratch, "pipeline"), prose(50, 20)
    clean, secret = prose(3), "AKIA" + "Q7ZT" * 5  # not a real credential
    rows = [(1, clean), (2, clean), (3, f"{prose(4)} {item} {prose(5)}"), (4, f"{prose(6)} {secret} {prose(7)}"), (5, prose(8)), (5, prose(9)), (6, None)]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p["doc_id"] for p in pieces} == {1, 4, 5, 6}
    ids = lambda text: [*Tokenizer.from_file(vocabulary()).encode(text, add_special_tokens=False).ids, 1]
    want = sorted(k for text in (clean, rows[3][1].replace(secret, "[secret]"), prose(8), prose(9), "") for k in ids(text))
    assert sorted(k for p in pieces for k in np.frombuffer(p["ids"], dtype="<u4").tolist()) == want
