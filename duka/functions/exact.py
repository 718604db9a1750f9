"""Exact decimal means and shares, rounded half away from zero.

Spark's avg() rounds its intermediate result, and a Python float literal turns decimal
arithmetic into double.  These helpers keep the computation in DECIMAL until the final
rounding to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, precision: int = 16) -> Column:
    """sum / count rounded to cents; NULL when count is 0 or total is NULL."""
    # A wider total would leave the quotient few decimals, and rounding those again errs.
    q = F.try_divide(total.cast("decimal(24,2)"), count.cast("decimal(20,0)"))
    return F.round(q, 2).cast(f"decimal({precision},2)")


def exact_share(part: Column, whole: Column, precision: int = 22) -> Column:
    """100 * part / whole rounded to two places; NULL when whole is NULL or 0."""
    hundred = F.lit(100).cast("decimal(3,0)")
    # try_divide gives NULL for a zero divisor, so ``whole`` (often a scalar subquery)
    # is referenced once and evaluated once.
    return F.round(F.try_divide(hundred * part, whole), 2).cast(f"decimal({precision},2)")
