"""A Merkle manifest of a table: one digest for all of it, and for each row the proof that it belongs.

A level of a tree is one string of hexadecimal digests, cut into aligned
blocks that single rows of a DataFrame hold.  Substrings of fixed width give a
node's children and, on both sides of it, its siblings.  The roots of the
blocks are the leaves of the next, much smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanstat.operators.joins import broadcast_if_small
from lanstat.operators.ranking import with_position
from lanstat.session import ensure_checkpoint_dir

FAN = 2  # children of a node
HEIGHT = 8  # levels that a block holds above its lowest one
WIDTH = FAN**HEIGHT  # nodes of a block's lowest level
_HEX = 64  # characters of a digest


def digest(text: Column) -> Column:
    """SHA-256 in lowercase hexadecimal."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: ``-`` for a null, else the value's length in bytes, a colon and the value, one after another."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings (``left`` and ``right`` of it, level by level)."""
    return F.aggregate(siblings, leaf, lambda node, s: digest(F.concat(s["left"], node, s["right"])))


def _parents(level: Column) -> Column:
    starts = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (_HEX * FAN)).cast("int"))
    return F.array_join(F.transform(starts, lambda k: digest(F.substring(level, k * (_HEX * FAN) + 1, F.lit(_HEX * FAN)))), "")


def _siblings(levels: Column, place: Column) -> Column:
    """The digests beside a node of the lowest level and beside each of its ancestors, the top left out."""

    def beside(level: Column, up: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(FAN), up)).cast("int")
        own = node % FAN
        left = F.substring(level, (node - own) * _HEX + 1, own * _HEX)
        right = F.substring(level, (node + 1) * _HEX + 1, (FAN - 1 - own) * _HEX)
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _blocks(nodes: DataFrame) -> DataFrame:
    """(``tree``, ``place``, ``total``, ``rows``, ``levels``) for each WIDTH successive nodes of a tree.

    ``nodes`` holds ``tree``, ``place`` in it from 0, the tree's ``total``
    nodes, ``digest`` and ``row``.  A tree that fits into one block ends at its
    root; the blocks of a larger one all reach the same height.
    """
    held = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("block")).agg(F.first("total").alias("total"), held.alias("held"))
    steps = F.filter(F.array(*(F.lit(FAN**k) for k in range(HEIGHT))), lambda n: n < F.col("total"))
    lowest = F.array(F.array_join(F.transform("held", lambda h: h["digest"]), "")).cast("array<string>")
    levels = F.aggregate(steps, lowest, lambda done, _: F.array_append(done, _parents(F.element_at(done, -1))))
    built = blocks.withColumns({"levels": levels, "rows": F.transform("held", lambda h: h["row"])})
    return built.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / WIDTH).alias("total"), "rows", "levels").checkpoint()


def _tops(blocks: DataFrame) -> DataFrame:
    return blocks.select("tree", "place", "total", F.element_at("levels", -1).alias("digest"))


def _above(nodes: DataFrame) -> DataFrame:
    """(``tree``, ``place``, ``above``, ``top``): each node's siblings up to its tree's root, and that root."""
    if (nodes.agg(F.max("total")).first()[0] or 1) == 1:
        return nodes.select("tree", "place", F.lit(None).cast("array<struct<left:string,right:string>>").alias("above"), F.col("digest").alias("top"))
    blocks = _blocks(nodes.withColumn("row", F.col("place")))
    return blocks.drop("total").join(_above(_tops(blocks)), ["tree", "place"]).select("tree", F.inline(_rows("place", "above", "top")))


def _rows(name: str, siblings: str, *others: str) -> Column:
    """The rows of a block, each with all its siblings and the named columns of the block."""

    def one(row: Column, place: Column) -> Column:
        path = F.concat(_siblings(F.col("levels"), place), F.coalesce(F.col(siblings), F.array()))
        return F.struct(row.alias(name), path.alias(siblings), *others)

    return F.transform("rows", one)


def with_proofs(df: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``siblings``, replacing columns of these names.

    Each group's leaves (digests in column ``leaf``), by ascending ``key``, form
    a tree: as long as several nodes remain, every FAN successive ones become
    their digest, the last run with those that are left.  A lone leaf is its own
    root.  The groups' roots, by ascending ``group`` with null first, form the
    tree above.  ``siblings`` lists what stands beside the row's leaf and its
    ancestors, as :func:`folded` takes it.  Rows that repeat a key stand by leaf;
    null keys come first.

    Rows are numbered by a distributed sort, so no group has to fit into a task.
    The columns of ``df`` are written in between and must be sortable: pass
    just those to keep.  An empty table has no rows and no root.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(group).alias("group"), F.col(leaf).alias("digest"), F.col(key).alias("key"), F.struct(*df.columns).alias("row"))
    placed = with_position(rows, [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), "digest"], "place", "long")
    sizes = placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("total"))
    trees = broadcast_if_small(with_position(sizes, [F.col("first")], "tree", "long").withColumnRenamed("group", "name"))
    nodes = placed.join(trees, F.col("group").eqNullSafe(F.col("name"))).select("tree", (F.col("place") - F.col("first")).alias("place"), "total", "digest", "row")
    blocks = _blocks(nodes)
    inner = _above(_tops(blocks)).withColumnsRenamed({"top": "subroot"}).checkpoint()
    roots = inner.where("place = 0").select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees.count()).alias("total"), F.col("subroot").alias("digest"))
    outer = _above(roots).select((F.col("place") + 1).alias("tree"), F.col("above").alias("over"), F.col("top").alias("root"))
    found = (
        blocks.drop("total").join(inner, ["tree", "place"]).join(broadcast_if_small(outer), "tree")
        .withColumn("siblings", F.concat(F.coalesce("above", F.array()), F.coalesce("over", F.array())))
        .select(F.inline(_rows("row", "siblings", "subroot", "root")))
    )
    kept = [F.col("row")[c].alias(c) for c in df.columns if c.lower() not in ("subroot", "root", "siblings")]
    return found.select(*kept, "subroot", "root", "siblings")
