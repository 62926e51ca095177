"""Slicing a long-format cube and collapsing repeated cells.

A cube holds one row per cell, keyed by its member codes; rows that agree
on the key are copies of one cell.  Reports therefore never sum raw rows:
they either drop copies first (``distinct_cells``) or aggregate with
``spread_cells``, which reads each cell through ``max`` so copies count
once without a separate de-duplication shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "*"
TASK_ROWS = 500_000  # rows that one task collapses or sorts at once
NULL_FLAG = "__null"
CODE = "__code"


def member_predicate(column: str, members) -> Column | None:
    """Predicate for one dimension: ``*``/None selects all, a string one member, an iterable a list."""
    if members is None or (isinstance(members, str) and members == ALL):
        return None
    if isinstance(members, str):
        return F.col(column) == F.lit(members)
    members = list(members)
    if len(members) == 1:
        return F.col(column) == F.lit(members[0])
    return F.col(column).isin(members)


def select_cells(cube: DataFrame, **selection) -> DataFrame:
    """Keep the cells matching every dimension's member list (dimensions are ANDed).

    Codes match as exact text, so ``1`` is not ``01`` and total members are
    selected only when listed.  Equality and ``isin`` predicates reach the
    Parquet scan as pushed filters.
    """
    preds = [p for d, m in selection.items() if (p := member_predicate(d, m)) is not None]
    if not preds:
        return cube
    return cube.where(reduce(lambda a, b: a & b, preds))


def distinct_cells(cube: DataFrame) -> DataFrame:
    """Each cell once.  Copies agree on every column, so whole rows are compared, which needs no sort."""
    return cube.distinct()


def together(rows: DataFrame, key: Sequence[str], number: int) -> DataFrame:
    """Bring rows that agree on ``key`` to one task, before they are collapsed.

    ``number`` is about how many rows there are.  The tasks grow in number with
    it, not in size.  Where few rows repeat, collapsing them before they move
    would fill each reading task's memory and save next to nothing.
    """
    return rows.repartition(max(1, -(-number // TASK_ROWS)), *key)


def sql_text(value: str) -> str:
    """A string literal for Spark SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


CLASS_INDEX = "__class"


def class_index(dimensions: Sequence[tuple[str, Sequence[str]]]) -> str:
    """SQL computing a row's cell class as one integer from its member codes.

    ``dimensions`` lists (column, members); the index is 0 for the first
    member of every dimension and counts up like digits.  Rows whose
    member is not listed get a negative index.
    """
    parts, scale = [], 1
    for column, members in reversed(list(dimensions)):
        arr = "array(" + ", ".join(sql_text(m) for m in members) + ")"
        parts.append(f"(array_position({arr}, {sql_name(column)}) - 1) * {scale}")
        scale *= len(members)
    bad = " OR ".join(
        f"array_position(array({', '.join(sql_text(m) for m in members)}), {sql_name(column)}) = 0"
        for column, members in dimensions
    )
    return f"CASE WHEN {bad} THEN -1 ELSE {' + '.join(parts)} END"


def class_number(dimensions: Sequence[tuple[str, Sequence[str]]], members: Sequence[str]) -> int:
    """The index ``class_index`` gives to a row with the given member of each dimension."""
    n = 0
    for (_, listed), m in zip(dimensions, members):
        n = n * len(listed) + list(listed).index(m)
    return n


def spread_cells(
    cells: DataFrame,
    keys: Sequence[str],
    measure: str,
    classes: Sequence[tuple[str, str]] = (),
    extra: Sequence[str] = (),
    index: str | None = None,
) -> DataFrame:
    """Aggregate cells per group into one column per cell class.

    ``classes`` are (name, SQL predicate) pairs whose predicate, together
    with the group keys and the caller's fixed selection, picks out at most
    one cell key.  Read a class with ``cell_value(name)`` (the cell's
    measure, NULL when absent or NULL), ``has_null(name)`` and
    ``is_present(name)``.

    Copies of a cell are identical, so ``max`` reads a cell once however
    often it repeats: no separate de-duplication shuffle is needed, and
    partial aggregation collapses copies map-side.  Each class costs one
    aggregate, which keeps ``2 * value + 1`` for a count and 0 for a NULL,
    so value and NULL-ness travel together.  With ``index`` (SQL, see
    ``class_index``) each row's class is computed once and predicates
    compare ``__class`` with an integer.
    """
    if index is not None:
        cells = cells.withColumn(CLASS_INDEX, F.expr(index))
    m = sql_name(measure)
    code = f"CASE WHEN {m} IS NULL THEN 0 ELSE {m} * 2 + 1 END"
    aggs = [f"max(CASE WHEN {pred} THEN {code} END) AS {sql_name(name + CODE)}" for name, pred in classes]
    return cells.groupBy(*keys).agg(*[F.expr(a) for a in [*aggs, *extra]])


def _code(name: str) -> str:
    return sql_name(name + CODE)


def cell_value(name: str) -> str:
    """SQL: the class's cell value, NULL when the cell is absent or NULL (see ``spread_cells``)."""
    return f"(CASE WHEN {_code(name)} = 0 THEN NULL ELSE ({_code(name)} - 1) DIV 2 END)"


def has_null(name: str) -> str:
    """SQL: the class's cell exists and is NULL."""
    return f"coalesce({_code(name)} = 0, false)"


def is_present(name: str) -> str:
    """SQL: the class has a cell (NULL or not)."""
    return f"({_code(name)} IS NOT NULL)"


def total(names: Sequence[str]) -> str:
    """SQL: sum of the classes' cell values, absent and NULL cells counted as 0."""
    return "(" + " + ".join(f"coalesce({cell_value(n)}, 0)" for n in names) + ")"


def any_of(conditions: Sequence[str]) -> str:
    """SQL: OR of conditions."""
    return "(" + " OR ".join(conditions) + ")"
