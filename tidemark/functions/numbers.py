"""Numeric helpers: half-to-even rounding, safe ratios and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled binary value (as NumPy does)."""
    scale = float(10 ** digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that aggregates skip it like a missing value."""
    return F.when(~F.isnan(c), c)
