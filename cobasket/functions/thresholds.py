"""Exact integer thresholds.

SON mines each chunk of baskets at a lowered threshold.  Every policy here
keeps SON lossless: a set that misses every chunk's threshold has a total
support below the sum of the unrounded chunk thresholds, which is ``s``.
All arithmetic is integer, so no value is lost to floating-point rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def ceil_div(a, b) -> Column:
    """ceil(a / b) for non-negative integers a and positive b."""
    b = _col(b).cast("long")
    return F.call_function("div", _col(a).cast("long") + b - 1, b)


def equal_threshold(s, n) -> Column:
    """Chunk threshold ceil(s / n): each of n chunks gets an equal share."""
    return ceil_div(s, n)


def proportional_threshold(s, n_c, n_total) -> Column:
    """Chunk threshold ceil(s * N_c / N): a share in proportion to the chunk's baskets."""
    return ceil_div(_col(s).cast("long") * _col(n_c).cast("long"), n_total)


def floor_threshold(s, n) -> Column:
    """Chunk threshold max(1, floor(s / n))."""
    return F.greatest(F.lit(1).cast("long"),
                      F.call_function("div", _col(s).cast("long"), _col(n).cast("long")))


def relative_support(n_baskets, divisor: int, minimum: int) -> Column:
    """max(minimum, ceil(N / divisor)), the threshold used by the review jobs."""
    return F.greatest(F.lit(minimum).cast("long"), ceil_div(n_baskets, divisor))


def relative_support_value(n_baskets: int, divisor: int, minimum: int) -> int:
    """The same threshold computed on the driver from a known basket count."""
    return max(minimum, -(-int(n_baskets) // divisor))
