"""Quality rules for whole texts: plain counts, and the distance from what texts of a language usually hold.

A language's reference is the average share of each class of characters and of
each common word over all its documents.  A text whose own shares diverge from
it by more than chance allows (Jensen-Shannon) is not prose of that language:
lists, shouting, symbols, words strung together.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.llm.batches import texts_as_bytes

COMMON = 0.5  # a common word occurs in this share of a language's documents
TRACKED = 0.02  # a batch reports words from this share on, so a word's count falls short by this share at most
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b" \t\v\f\r", b".,;:!?'\"()-", bytes(range(0xC2, 0xF5))]


def _class_table() -> np.ndarray:
    """Which class each byte counts for: those above, then the rest; bytes within a character count for none."""
    table = np.zeros((256, len(_CLASSES) + 1))
    table[:128, -1] = 1
    for k, members in enumerate(_CLASSES):
        table[list(members)] = np.eye(len(_CLASSES) + 1)[k]
    return table


CLASSES = _class_table()


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    code = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    pairs = np.unique(code[:-1] * len(seen) + code[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(seen) + code[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon divergence of two distributions in bits, 0 to 1."""
    middle = (p + q) / 2
    parts = [np.sum(d[d > 0] * np.log2(d[d > 0] / middle[d > 0])) for d in (p, q)]
    return max(0.0, float(sum(parts)) / 2)


@dataclass
class Reference:
    """A language's average shares: of the classes of characters, and of its common words, all others last."""

    classes: np.ndarray
    words: list[bytes]
    shares: np.ndarray

    def distances(self, classes: np.ndarray, found: Counter, n_words: int) -> tuple[float, float]:
        """The text's distance from both references; for words, what chance adds to so few of them is taken off."""
        common = np.array([found[w] for w in self.words], dtype=float)
        own = np.append(common, n_words - common.sum()) / n_words
        chance = len(self.words) / (8 * math.log(2) * n_words)
        return math.sqrt(divergence(classes / classes.sum(), self.classes)), math.sqrt(max(0.0, divergence(own, self.shares) - chance))


def _frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, word, documents): in how many documents of a batch a word occurs, where that is no small share."""
    for batch in batches:
        docs: Counter = Counter()
        words: dict = defaultdict(Counter)
        for language, text in zip(batch.column(0).to_pylist(), texts_as_bytes(batch.column(1)), strict=True):
            docs[language] += 1
            words[language].update(set(text.split()))
        rows = [(language, w, n) for language, found in words.items() for w, n in found.items() if n >= TRACKED * docs[language]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.binary(), pa.int64()), strict=True)], ["language", "word", "docs"])


def _sums(candidates: dict[str, list[bytes]], least: int):
    """(language, sums) of a batch: documents, shares of each class, then documents and shares of each candidate word."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = {language: np.zeros(1 + CLASSES.shape[1] + 2 * len(words)) for language, words in candidates.items()}
            for language, text in zip(batch.column(0).to_pylist(), texts_as_bytes(batch.column(1)), strict=True):
                words = text.split()
                if language in total and len(words) >= least:
                    classes, found = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ CLASSES, Counter(words)
                    counts = np.array([found[w] for w in candidates[language]], dtype=float)
                    total[language] += np.concatenate([[1.0], classes / classes.sum(), counts > 0, counts / len(words)])
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.string()), pa.array([t.tolist() for t in total.values()], pa.list_(pa.float64()))], ["language", "sums"])

    return task


def references(df: DataFrame, language: str = "lang", text: str = "text", least: int = 50, enough: int = 30) -> dict[str, Reference]:
    """The reference of each language with ``enough`` documents or more of ``least`` words or more.

    All documents count, each as much as any other.  One pass finds the words
    that may be common, a second one takes their exact shares.  What reaches
    the driver grows with the number of languages only.
    """
    texts = df.select(F.col(language).alias("language"), F.col(text).alias("text")).where(F.col("language").isNotNull())
    docs = {r["language"]: r["count"] for r in texts.groupBy("language").count().where(F.col("count") >= enough).collect()}
    if not docs:
        return {}
    sizes = F.create_map(*(F.lit(x) for pair in docs.items() for x in pair))
    words = texts.mapInArrow(_frequent, "language string, word binary, docs long").groupBy("language", "word").agg(F.sum("docs").alias("docs"))
    candidates: dict[str, list[bytes]] = {name: [] for name in docs}
    for r in words.where(F.col("docs") >= (COMMON - TRACKED) * sizes[F.col("language")]).orderBy("language", "word").collect():
        candidates[r["language"]].append(bytes(r["word"]))
    sums = texts.mapInArrow(_sums(candidates, least), "language string, sums array<double>").select("language", F.posexplode("sums").alias("place", "value"))
    totals = {name: np.zeros(1 + CLASSES.shape[1] + 2 * len(words)) for name, words in candidates.items()}
    for r in sums.groupBy("language", "place").agg(F.sum("value").alias("value")).collect():
        totals[r["language"]][r["place"]] = r["value"]
    known = {}
    for name, total in totals.items():
        if total[0] >= enough:
            classes, found, shares = np.split(total[1:] / total[0], [CLASSES.shape[1], CLASSES.shape[1] + len(candidates[name])])
            common = found >= COMMON
            known[name] = Reference(classes, [w for w, c in zip(candidates[name], common, strict=True) if c], np.append(shares[common], 1 - shares[common].sum()))
    return known


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, class_distance double, word_distance double"


def measures(text: bytes, near: list[Reference], least: int) -> tuple:
    """The measures of a text in the order of MEASURES; no distances for fewer than ``least`` words or without a reference."""
    words, times = text.split(), np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    classes = times @ CLASSES
    lines = [line for line in text.split(b"\n") if line.strip()]
    apart = (None, None)
    if near and len(words) >= least:
        found = Counter(words)
        apart = min((r.distances(classes, found, len(words)) for r in near), key=sum)
    symbols, blanks = (int(times[list(chars)].sum()) for chars in (SYMBOLS, BLANKS))
    return len(words), int(classes.sum()) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(words), *apart


def with_rules(
    df: DataFrame, known: dict[str, Reference], language: str = "lang", text: str = "text", least: int = 50, repeated: int = 50, classes_apart: float = 0.28, words_apart: float = 0.22
) -> DataFrame:
    """Add the columns of MEASURES, ``base_failed`` and ``kept``, replacing columns of these names.

    Words are what blanks, tabs and line ends leave.  ``word_chars`` counts the
    characters in them, ``n_dup_lines`` the lines equal to an earlier one, those
    without a word left out.  ``base_failed`` tells texts of fewer than ``least``
    words, or with more than ``repeated`` % of them in repeated windows.  Of the
    others, ``kept`` are those within both distances of their language's
    reference; where the language is null or has no reference, the nearest one
    counts, and without any reference all are kept.  A null text counts as empty.
    """

    @F.arrow_udf(MEASURES)
    def measure(languages: pa.Array, texts: pa.Array) -> pa.Array:
        every = list(known.values())
        rows = [measures(t, [known[n]] if n in known else every, least) for n, t in zip(languages.to_pylist(), texts_as_bytes(texts), strict=True)]
        names = [field.split()[0] for field in MEASURES.split(", ")]
        kinds = [pa.float64() if name.endswith("distance") else pa.int64() for name in names]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    found = measure(F.col(language), F.col(text))
    named = df.withColumns({field.split()[0]: found[field.split()[0]] for field in MEASURES.split(", ")})
    failed = (F.col("n_words") < least) | (100 * F.col("n_repeat_words") > repeated * F.col("n_words"))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= classes_apart) & (F.coalesce("word_distance", F.lit(0.0)) <= words_apart)
    return named.withColumns({"base_failed": failed, "kept": ~failed & near})
