"""Reshaping: splitting a measure, pivots both ways, densifying, totals.

Pivots are written as conditional aggregates over an explicit list of
values: one shuffle, no extra pass to discover the values, and the output
schema does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_measure(df: DataFrame, category: str, measure: str, columns: Mapping[str, str]) -> DataFrame:
    """One column per category value: the measure where the row has it, 0 elsewhere.

    ``columns`` maps a new column name to a category value.  A NULL measure
    stays NULL in its own category's column.
    """
    return df.withColumns({
        name: F.when(F.col(category) == F.lit(value), F.col(measure)).otherwise(F.lit(0).cast("bigint"))
        for name, value in columns.items()
    })


def pivot_wider(
    df: DataFrame,
    ids: Sequence[str],
    names_from: str,
    values_from: str,
    values: Sequence[str],
    name_of: Callable[[str], str] = str,
) -> DataFrame:
    """Long to wide: one row per ``ids``, one column per listed value of ``names_from``.

    The input must have at most one row per (ids, value); a missing
    combination is NULL.  ``ids`` identify the row explicitly, so rows never
    merge on coincidentally equal measures.
    """
    return df.groupBy(*ids).agg(*[
        F.max(F.when(F.col(names_from) == F.lit(v), F.col(values_from))).alias(name_of(v)) for v in values
    ])


def pivot_longer(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    names_to: str,
    values_to: str,
    name_of: Callable[[str], str] | None = None,
) -> DataFrame:
    """Wide to long: one row per input row and listed column, NULL values kept."""
    out = df.unpivot(list(ids), list(columns), names_to, values_to)
    if name_of is not None:
        mapping = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(name_of(c)))])
        out = out.withColumn(names_to, mapping[F.col(names_to)])
    return out


def densify(
    df: DataFrame,
    ids: Sequence[str],
    along: str,
    measure: str,
    values: Sequence[str],
    fill: int = 0,
) -> DataFrame:
    """Give every observed ``ids`` a row for each listed value of ``along``, ``fill`` where absent.

    Spread to one column per value, fill, then back to long: one aggregate,
    no cross join with the value list.
    """
    tmp = [f"__v{i}" for i in range(len(values))]
    wide = pivot_wider(df, ids, along, measure, values, dict(zip(values, tmp)).__getitem__)
    wide = wide.select(*ids, *[F.coalesce(F.col(t), F.lit(fill)).alias(t) for t in tmp])
    return pivot_longer(wide, ids, tmp, along, measure, dict(zip(tmp, values)).__getitem__)


def sum_across(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum every listed column per key, each keeping its name; NULL when any of a group's values is."""
    return df.groupBy(*key).agg(*[sum_all_or_null(c).alias(c) for c in columns])


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly one row: the sum of each column, 0 on empty input."""
    return df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def sum_all_or_null(measure: Column | str) -> Column:
    """Sum of a group that is NULL when any input is NULL (the dashboard's rule)."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return F.when(F.count(m) == F.count(F.lit(1)), F.sum(m))


def select_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Keep the columns whose name ends with ``suffix``, ignoring case, in their order."""
    s = suffix.lower()
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower().endswith(s)])


def rename_by_pattern(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Rewrite every column name, replacing the first match of a regex (Python ``re``)."""
    import re

    return df.toDF(*[re.sub(pattern, replacement, c, count=1) for c in df.columns])
