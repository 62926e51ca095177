"""Matching two lists of names that spell the same things slightly differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanstat.functions.text import comparable_name
from lanstat.session import ensure_checkpoint_dir


def plain_name(name: Column | str) -> Column:
    """A name for comparing: Unicode NFC, lower case, trimmed, single blanks within."""
    return F.lower(F.trim(F.regexp_replace(comparable_name(name), r"(?U)\s+", " ")))


def _pieces(name: Column) -> Column:
    """A name cut into a third as many pieces as it has characters, and one more: (length, piece, start, text)."""
    n = F.length(name)
    count = F.floor(n / 3).cast("int") + 1
    start = lambda i: F.floor(i * n / count).cast("int")
    piece = lambda i: F.struct(n.alias("length"), i.alias("piece"), F.substring(name, start(i) + 1, start(i + 1) - start(i)).alias("text"))
    return F.transform(F.sequence(F.lit(0), count - 1), piece)


def _stretches(name: Column) -> Column:
    """What the pieces of any name that may match ``name`` can look like in it, in the form of ``_pieces``."""
    m = F.length(name)

    def of_length(n: Column) -> Column:
        edits, count = F.floor(F.greatest(m, n) / 4).cast("int"), F.floor(n / 3).cast("int") + 1
        start = lambda i: F.floor(i * n / count).cast("int")

        def of_piece(i: Column) -> Column:
            size = start(i + 1) - start(i)
            places = F.filter(F.sequence(start(i) - edits, start(i) + edits), lambda at: (at >= 0) & (at + size <= m))
            return F.transform(places, lambda at: F.struct(n.alias("length"), i.alias("piece"), F.substring(name, at + 1, size).alias("text")))

        return F.flatten(F.transform(F.sequence(F.lit(0), count - 1), of_piece))

    lengths = F.sequence(m - F.floor(m / 4).cast("int"), m + F.floor(m / 3).cast("int"))
    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def similar_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """(``name``, ``other``, ``distance``) for all pairs at an edit distance of at most a quarter of the longer name.

    ``names`` has a column ``name`` and ``others`` a column ``other``, each
    without repeats.  A name is cut into more pieces than a match allows
    edits, so one piece stays whole, near its place: an equality join on
    pieces finds every pair, and only those pairs are measured.
    """
    cut = others.select("other", F.inline(_pieces(F.col("other"))))
    seen = names.select("name", F.inline(_stretches(F.col("name"))))
    pairs = seen.join(cut, ["length", "piece", "text"]).select("name", "other").distinct()
    measured = pairs.withColumn("distance", F.levenshtein("name", "other"))
    return measured.where(F.col("distance") * 4 <= F.greatest(F.length("name"), F.length("other")))


def match_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """(``name``, ``other``, ``distance``) with at most one partner for each name of either list.

    The closest pair is matched first, then the closest of what is left, and
    so on; ties go by ``name``, then ``other``.  A pair that is the first
    choice of both its names can be matched at once, whatever happens
    elsewhere, so each step settles all such pairs together.  Names without a
    partner are left out.  Null names match nothing; repeats count once.
    """
    ensure_checkpoint_dir(names.sparkSession)
    left = similar_names(names.where("name is not null").distinct(), others.where("other is not null").distinct()).checkpoint()
    matched = left.limit(0)
    while not left.isEmpty():
        order = F.struct("distance", "name", "other")
        first = left.groupBy("name").agg(F.min(order).alias("best")).select("best.*")
        wanted = left.groupBy("other").agg(F.min(order).alias("best")).select("best.*")
        settled = first.join(wanted, ["name", "other", "distance"]).checkpoint()
        matched = matched.unionByName(settled)
        left = left.join(settled, "name", "left_anti").join(settled, "other", "left_anti").checkpoint()
    return matched


def municipalities_by_name(listed: DataFrame, municipalities: DataFrame) -> DataFrame:
    """The municipality meant by each name of a list without codes.

    ``listed`` has a column ``name``, ``municipalities`` the columns
    municipality_code and municipality_name.  Returns one row per name, in the
    form of ``plain_name``: misspelled_name, municipality_name and distance
    (NULL without a match) and ``municipalities``, the number of codes that
    bear the matched name (0 without one).
    """
    names = listed.select(plain_name("name").alias("name")).where("name is not null").distinct()
    known = (
        municipalities.groupBy("municipality_name").agg(F.collect_set("municipality_code").alias("codes"))
        .select(plain_name("municipality_name").alias("other"), F.explode("codes").alias("code"))
        .where("other is not null").groupBy("other").agg(F.count_distinct("code").alias("municipalities"))
    )
    matched = match_names(names, known.select("other")).join(known, "other")
    return names.join(matched, "name", "left").select(
        F.col("name").alias("misspelled_name"), F.col("other").alias("municipality_name"), "distance", F.coalesce("municipalities", F.lit(0)).cast("bigint").alias("municipalities")
    )
