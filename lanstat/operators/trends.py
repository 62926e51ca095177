"""Straight-line trends fitted per group with SQL regression aggregates.

``regr_slope`` / ``regr_intercept`` / ``regr_count`` are ordinary
least-squares aggregates with partial aggregation, so a group's points are
never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_trend(df: DataFrame, key: str, x: str, y: str, origin: float) -> DataFrame:
    """Per ``key``: points, slope, and the fitted value at ``x = origin``.

    Points with a NULL ``y`` are skipped.  Only groups with at least two
    points whose ``x`` values are not all equal get a row.
    """
    xs = F.col(x).cast("double") - F.lit(float(origin))
    ys = F.col(y).cast("double")
    pts = df.where(F.col(y).isNotNull()).select(key, xs.alias("__x"), ys.alias("__y"))
    fit = pts.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.regr_slope("__y", "__x").alias("slope"),
        F.regr_intercept("__y", "__x").alias("fitted"),
        F.min("__x").alias("__x0"),
        F.max("__x").alias("__x1"),
    )
    return fit.where((F.col("points") >= 2) & (F.col("__x0") < F.col("__x1"))).drop("__x0", "__x1")
