"""Approximate aggregates: distinct counts and quantiles with a stated error.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): with
``lg_k=14`` its relative standard error is about 0.8%, a group's sketch is
at most 16 KB, and below a few thousand values it keeps exact coupons, so
small counts come out exact.  ``percentile_approx``
returns an input value whose rank is within ``n / accuracy`` of the
requested rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct values (bigint)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_quantiles(c: Column | str, qs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles (input values) for probabilities ``qs``."""
    return F.percentile_approx(c, list(qs), accuracy)
