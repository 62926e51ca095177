"""Toxicity scores that do not hang on which group a text mentions."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.llm.batches import texts_as_bytes
from lanstat.llm.samples import labelled
from lanstat.session import ensure_checkpoint_dir

#: Terms that name people by group; within a row, one stands for another.
IDENTITIES = [
    "women men", "woman man", "girls boys", "girl boy", "female male", "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist", "black white asian latino african european arab", "gay lesbian straight bisexual",
    "transgender cisgender", "immigrants refugees natives foreigners", "immigrant refugee native foreigner", "disabled deaf blind", "old young",
]
#: Lower-case words of letters and characters beyond ASCII.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
STEMS = (4, 5)


def features(text: bytes) -> set[bytes]:
    """The distinct words of a whole text and their first letters; a stem ends in an asterisk."""
    words = set(text.translate(_TO_WORDS).split())
    return words.union(*({w[:n] + b"*" for w in words} for n in STEMS))


def swaps() -> dict[bytes, list[bytes]]:
    """For each identity term, the terms to put in its place."""
    rows = [[w.encode() for w in row.split()] for row in IDENTITIES]
    return {w: [o for o in row if o != w] for row in rows for w in row}


@dataclass(frozen=True)
class Toxicity:
    """Log-odds by feature, and those of a text without any."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes) -> float:
        words = set(text.translate(_TO_WORDS).split())
        get, total = self.weights.get, self.bias
        total += math.fsum(get(w, 0.0) for w in words)
        for n in STEMS:
            total += math.fsum(get(stem + b"*", 0.0) for stem in {w[:n] for w in words})
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))


def fit_rows(rows: list[set[bytes]], labels: list[int], fairness: float = 10.0, steps: int = 600, rate: float = 0.1, decay: float = 1e-4) -> Toxicity:
    """Logistic regression on feature sets, with a penalty on what swapping identity terms changes.

    Each row that mentions a group gets a twin for each other group of its
    kind; ``fairness`` weighs the squared change of log-odds between twins.
    With rows of one class only, or none, every text scores that class's share
    (one half without rows).
    """
    if len(set(labels)) < 2:
        share = (sum(labels) + 1) / (len(labels) + 2)
        return Toxicity({}, math.log(share / (1 - share)))
    names = sorted(set().union(*rows))
    column = {f: k for k, f in enumerate(names)}
    x = np.zeros((len(rows), len(names)), dtype=np.float32)
    others, named = swaps(), Counter()
    for k, row in enumerate(rows):
        x[k, [column[f] for f in row]] = 1
        named.update(row & others.keys())
    pairs = [(term, other) for term in sorted(named) for other in others[term]]
    twins = np.zeros((len(pairs), len(names)), dtype=np.float32)  # a swap changes the same features in every row
    for change, (term, other) in zip(twins, pairs, strict=True):
        for gone, new in [(term, other), *((term[:n] + b"*", other[:n] + b"*") for n in STEMS)]:
            for f, by in ((gone, -1), (new, 1)):
                if f in column:
                    change[column[f]] += by
    times = np.array([named[term] for term, _ in pairs], dtype=np.float32)
    times /= max(1, times.sum())
    y = np.array(labels, dtype=np.float32)
    w, b = np.zeros(len(names), dtype=np.float32), 0.0
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        miss = 1 / (1 + np.exp(-np.clip(x @ w + b, -50, 50))) - y
        slope = np.append(x.T @ miss / len(y) + decay * w + fairness * (twins.T @ (times * (twins @ w))), miss.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1].astype(np.float32), b - float(move[-1])
    return Toxicity({f: float(v) for f, v in zip(names, w, strict=True)}, b)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 3000, width: int = 1000, key: str = "doc_id", text: str = "text") -> Toxicity:
    """Fit on at most ``most`` labelled documents of each class, which :func:`labelled` chooses.

    Spark counts the features of the sample; the ``width`` that differ most
    between the classes, and all identity terms, take part.
    """

    @F.arrow_udf("array<binary>")
    def found(column: pa.Array) -> pa.Array:
        return pa.array([list(features(t)) for t in texts_as_bytes(column)], pa.list_(pa.binary()))

    ensure_checkpoint_dir(docs.sparkSession)
    sample = labelled(docs, labels, label, most, key, text).select(F.col(label).cast("int").alias("y"), found(F.col(text)).alias("features")).checkpoint()
    sizes = {r["y"]: r["n"] for r in sample.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = sample.select("y", F.explode("features").alias("f")).groupBy("f").agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean"))
    apart = F.abs(F.col("toxic") / sizes.get(1, 1) - F.col("clean") / sizes.get(0, 1)) / F.sqrt((F.col("toxic") + F.col("clean") + 5) / sum(sizes.values(), 1))
    best = [r["f"] for r in counts.orderBy(apart.desc(), "f").limit(width).collect()]
    terms = swaps()
    kept = {bytes(f) for f in best} | set(terms) | {t[:n] + b"*" for t in terms for n in STEMS}
    rows = sample.select("y", F.array_intersect("features", F.array(*(F.lit(f) for f in sorted(kept)))).alias("f")).collect()
    return fit_rows([{bytes(f) for f in r["f"]} for r in rows], [r["y"] for r in rows])


def with_toxicity(df: DataFrame, model: Toxicity, name: str = "toxicity", text: str = "text") -> DataFrame:
    """Add ``name``, the chance that the whole text is toxic; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts_as_bytes(column)], pa.float64())

    return df.withColumn(name, score(F.col(text)))
