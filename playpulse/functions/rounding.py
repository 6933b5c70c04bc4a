"""Rounding and safe ratios.

``R_d(x)`` scales by ``10^d``, rounds half to even on the scaled double, and scales back.
Spark's ``round``/``bround`` round the decimal representation instead, which differs on
values such as 1.015; ``rint`` on the scaled double is the definition we publish.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(x: Column, digits: int) -> Column:
    scale = float(10**digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column, digits: int | None = None) -> Column:
    """``numerator / denominator``, 0 when the denominator is 0 or NULL, optionally rounded."""
    ratio = F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
    return rnd(ratio, digits) if digits is not None else ratio
