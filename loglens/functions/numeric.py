"""Exact percentages and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_half_up(part: Column | str, total: Column | str) -> Column:
    """``part * 100 / total`` rounded to two places, halves away from zero.

    Computed in exact integer arithmetic on non-negative counts, as
    ``(20000 * part + total) div (2 * total)`` hundredths, so no binary
    rounding can move a tie.  NULL when total is 0 or NULL.
    """
    p = _col(part).cast("long")
    t = _col(total).cast("long")
    hundredths = F.call_function("div", p * F.lit(20000) + t, t * F.lit(2))
    return F.when(t > 0, hundredths.cast("double") / F.lit(100.0))


def percent_half_even(part: Column | str, total: Column | str) -> Column:
    """``part * 100 / total`` in double precision, rounded to two places,
    halves to even; NULL when total is 0."""
    p = _col(part).cast("double")
    t = _col(total).cast("double")
    return F.bround(F.try_divide(p * F.lit(100.0), t), 2)
