"""Text quality from a convolutional network over bytes."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.llm.batches import texts_as_bytes
from lanstat.llm.samples import labelled

WIDTH = 6  # bytes that a filter sees
HALF = 128  # chunks are two halves long and start at each half
BLOCK = 512 * HALF  # bytes whose answers are held at once
LONGEST = 1 << 18  # bytes of the longest text to learn from; every text is scored whole


@dataclass
class Quality:
    """One layer of filters, as a table of what each byte adds at each place, and the weights of their pooled answers."""

    filters: np.ndarray  # place in the filter, byte, filter
    head: np.ndarray  # weights of the greatest, least and mean answer over the chunks, then the bias

    def answers(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The whole text's bytes, each half chunk's greatest answer by filter, and where it occurs."""
        codes = np.frombuffer(text.ljust(WIDTH, b"\0"), dtype=np.uint8)
        n = len(codes) - WIDTH + 1
        total = self.filters[0].take(codes[:n], axis=0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(codes[k : n + k], axis=0)
        if n % HALF:
            total = np.concatenate([total, np.full((HALF - n % HALF, total.shape[1]), -np.inf, dtype=np.float32)])
        total = total.reshape(-1, HALF, total.shape[1])
        return codes, total, total.max(axis=1)

    def greatest(self, text: bytes) -> np.ndarray:
        """Each half chunk's greatest answer by filter, for the whole text, block by block."""
        text = text.ljust(WIDTH, b"\0")
        starts = range(0, len(text) - WIDTH + 1, BLOCK)
        return np.concatenate([self.answers(text[at : at + BLOCK + WIDTH - 1])[2] for at in starts])

    @staticmethod
    def chunks(halves: np.ndarray) -> np.ndarray:
        return np.tanh(np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves)

    def score(self, text: bytes) -> float:
        pooled = self.chunks(self.greatest(text))
        seen = np.concatenate([pooled.max(axis=0), pooled.min(axis=0), pooled.mean(axis=0), [1.0]])
        return float(1 / (1 + math.exp(-max(-50.0, min(50.0, float(seen @ self.head))))))


def fit_texts(texts: list[bytes], labels: list[int], filters: int = 16, epochs: int = 6, rate: float = 0.01, seed: int = 7) -> Quality:
    """Learn filters and weights by stochastic gradient descent over whole texts.

    Without texts, every text scores one half.
    """
    rng = np.random.default_rng(seed)
    model = Quality(rng.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32), np.zeros(3 * filters + 1))
    weights = [model.filters, model.head]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    places, each = np.arange(WIDTH)[:, None, None], np.arange(filters)
    step, batch = 0, 16
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            slopes = [np.zeros_like(w) for w in weights]
            for k in order[at : at + batch]:
                codes, total, halves = model.answers(texts[k])
                pooled = model.chunks(halves)
                high, low = pooled.argmax(axis=0), pooled.argmin(axis=0)
                seen = np.concatenate([pooled[high, each], pooled[low, each], pooled.mean(axis=0), [1.0]])
                miss = 1 / (1 + math.exp(-max(-50.0, min(50.0, float(seen @ model.head))))) - labels[k]
                slopes[1] += miss * seen
                back = np.tile(miss * model.head[2 * filters : 3 * filters] / len(pooled), (len(pooled), 1))
                back[high, each] += miss * model.head[:filters]
                back[low, each] += miss * model.head[filters : 2 * filters]
                back *= 1 - pooled**2
                half = np.arange(len(pooled))[:, None] + ((halves[1:] > halves[:-1]) if len(halves) > 1 else 0)
                where = half * HALF + total.argmax(axis=1)[half, each]
                np.add.at(slopes[0], (places, codes[where + places], each), back)
            step += 1
            for w, slope, a, b in zip(weights, slopes, first, second, strict=True):
                a += 0.1 * (slope / batch - a)
                b += 0.001 * ((slope / batch) ** 2 - b)
                w -= (rate * (1 - epoch / epochs) * a / (1 - 0.9**step) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)).astype(w.dtype)
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 1500, key: str = "doc_id", text: str = "text") -> Quality:
    """Fit on at most ``most`` labelled documents of each class, which :func:`labelled` chooses, those over LONGEST left out."""
    rows = labelled(docs.where(F.coalesce(F.octet_length(text), F.lit(0)) <= LONGEST), labels, label, most, key, text).orderBy(F.xxhash64(text), label).collect()
    return fit_texts([(r[text] or "").encode() for r in rows], [int(r[label]) for r in rows])


def with_quality(df: DataFrame, model: Quality, name: str = "quality", text: str = "text") -> DataFrame:
    """Add ``name``, the chance that the whole text is of good quality; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts_as_bytes(column)], pa.float64())

    return df.withColumn(name, score(F.col(text)))
