"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """Every third document by its key's checksum, kept away from fitting."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``label``, ``text``) of at most ``most`` documents of each class, chosen by a hash of the key.

    Held-out rows and rows without a key or a label of 0 or 1 are left out.
    The chosen keys, ``2 * most`` at most, are small enough to broadcast.
    """
    usable = labels.select(key, label).where(F.col(key).isNotNull() & ~held_out(F.col(key)))
    chosen = [usable.where(F.col(label) == c).orderBy(F.xxhash64(key), key).limit(most) for c in (0, 1)]
    return docs.select(key, text).join(F.broadcast(chosen[0].unionByName(chosen[1])), key).select(label, text)
