"""Exact decimal arithmetic on integer hundredths.

Minutes and percentages are carried as integer hundredths so that sums are exact and
every reported figure is rounded once, half away from zero, independent of floating
point.  ``ratio_hundredths(num, den)`` returns round(num / den) for integers, with
ties going away from zero, and NULL when ``den`` is 0 or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def idiv(a: Column, b: Column) -> Column:
    """Integral division of two non-negative long columns."""
    return F.call_function("div", a, b)


def ratio_hundredths(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, as a long; NULL when den is 0 or NULL."""
    num = num.cast("long")
    den = den.cast("long")
    q = idiv(F.abs(num) * 2 + den, den * 2)
    return F.when(den != 0, F.when(num < 0, -q).otherwise(q))


def seconds_to_hundredths(seconds: Column) -> Column:
    """Whole seconds -> minutes in hundredths (5 * s / 3, never a tie)."""
    return F.rint(seconds.cast("long") * 5 / 3).cast("long")


def mean_hundredths(total: Column, count: Column) -> Column:
    """Mean of values already in hundredths."""
    return ratio_hundredths(total, count)


def pct_hundredths(part: Column, whole: Column) -> Column:
    """100 * part / whole, in hundredths of a percent."""
    return ratio_hundredths(part.cast("long") * 10000, whole)


def as_value(hundredths: Column) -> Column:
    """Hundredths -> the reported double."""
    return hundredths.cast("double") / F.lit(100.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` for TIMESTAMP_NTZ columns.

    Subtracting gives a day-time interval, whose cast to long is its seconds; this
    never consults the session time zone.
    """
    return (later - earlier).cast("long")
