"""Ratios, shares and rounding used by every KPI.

All rounding is half away from zero on the decimal value, which is what
Spark's ``round`` does for doubles.  Divisions never raise: a zero or
NULL denominator gives NULL in both ANSI and legacy mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either side is NULL or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(c: Column, places: int) -> Column:
    return F.round(c, places)


def pct_points(r: Column, places: int = 4) -> Column:
    """A KPI ratio as a percentage: round(r, places) x 100, then rounded
    again to places - 2 decimals so the scaling leaves no binary noise."""
    return F.round(F.round(r, places) * F.lit(100), places - 2)


def share_pct(hits: Column, total: Column, places: int = 2) -> Column:
    """round(hits / total x 100, places); NULL when total is 0 or NULL."""
    return F.round(ratio(hits, total) * F.lit(100), places)


def mean_of(total: Column, n: Column, places: int = 2) -> Column:
    """round(total / n, places); NULL when n is 0."""
    return F.round(ratio(total, n), places)
