"""Exact percentages and their display form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_up(n: Column, total: Column) -> Column:
    """``100 * n / total`` rounded half-up to two decimals in integer arithmetic.

    Floating point would round 3.125 either way depending on its binary
    form; ``(20000 n + total) div (2 total)`` hundredths is exact.
    """
    n = n.cast("long")
    total = total.cast("long")
    hundredths = F.call_function("div", n * 20000 + total, total * 2)
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("double")


def pct_text(pct: Column) -> Column:
    """A two-decimal percentage with at most one trailing zero dropped: 40.0, 12.5, 3.13."""
    fixed = F.format_string("%.2f", pct)
    return F.regexp_replace(fixed, r"(\.\d)0$", "$1")
