"""Exact token counts of whole texts and of their prefixes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanstat.llm.bpe import encoder, word_counts, words

COUNTED = "n_tokens int, fitting_chars int"


_SLACK = 100  # tokens over the limit from which no longer prefix fits again


def fitting_prefix(text: str, limit: int, path: str) -> int:
    """Characters of the longest prefix of ``text`` that has at most ``limit`` tokens."""
    counts, used, at = word_counts(path), 0, 0
    for word in words(text):
        start = text.index(word, at)
        if used + counts[word] > limit:
            size, within = 4 * limit, encoder(path).prefix_counts(word[: 4 * limit])
            while size < len(word) and used + within[-1] <= limit + _SLACK:
                size *= 2
                within = encoder(path).prefix_counts(word[:size])
            fitting = [k for k, n in enumerate(within, 1) if used + n <= limit]
            return start + (fitting[-1] if fitting else 0)
        used, at = used + counts[word], start + len(word)
    return len(text)


def prefix_table(text: str, path: str) -> list[int]:
    """Token counts of ``text[:0]``, ``text[:1]`` ... ``text[:len(text)]``."""
    table, done = [0], 0
    for word in words(text):
        start = text.index(word, len(table) - 1)
        table += [done] * (start + 1 - len(table))
        counts = encoder(path).prefix_counts(word)
        table += [done + n for n in counts]
        done += counts[-1]
    return table + [done] * (len(text) + 1 - len(table))


def with_token_counts(df: DataFrame, tokenizer: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars``, replacing columns of these names.

    ``n_tokens`` counts the whole text; ``fitting_chars`` is where to cut the
    text to keep ``limit`` tokens at most (its full length if it fits).  A null
    text counts as empty: 0 and 0.  ``tokenizer`` is the vocabulary file's path
    on every machine.
    """

    @F.arrow_udf(COUNTED)
    def count(column: pa.Array) -> pa.Array:
        of = word_counts(tokenizer).__getitem__
        totals, fits = [], []
        for value in column:
            value = value.as_py() or ""
            totals.append(sum(map(of, words(value))))
            fits.append(len(value) if totals[-1] <= limit else fitting_prefix(value, limit, tokenizer))
        return pa.StructArray.from_arrays([pa.array(totals, pa.int32()), pa.array(fits, pa.int32())], ["n_tokens", "fitting_chars"])

    found = count(F.col(text))
    return df.withColumns({"n_tokens": found["n_tokens"].cast("long"), "fitting_chars": found["fitting_chars"].cast("long")})


def with_prefix_tables(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``prefix_tokens``: element k (from 0) is the exact token count of the text's first k characters.

    Stored once, it answers every later question about budgets and cuts
    without encoding again.  A null text has the table of an empty one, [0].
    """

    @F.arrow_udf("array<int>")
    def tables(column: pa.Array) -> pa.Array:
        return pa.array([prefix_table(value.as_py() or "", tokenizer) for value in column], pa.list_(pa.int32()))

    return df.withColumn("prefix_tokens", tables(F.col(text)))
