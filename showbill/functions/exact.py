"""Exact integer arithmetic for boundary cases where floating-point error would change the result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the ceiling of dividend / divisor, or null if the divisor is not positive."""
    positive_divisor = F.when(F.lit(divisor) > 0, divisor)
    return int_div(dividend + F.pmod(-dividend, positive_divisor), positive_divisor)


def wide_product(value: Column, factor: int) -> Column:
    """Multiply as decimals so that the product stays exact beyond 64 bits."""
    return value.cast("decimal(18,0)") * F.lit(factor).cast("decimal(19,0)")


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return an exact bigint sort key for numerator / denominator, or 0 if the denominator is 0.

    Requires 0 <= numerator <= denominator < 2**31. Distinct ratios then differ by more than 2**-62, so 62
    fractional bits distinguish them. The bits are computed by long division, 31 at a time.
    """
    divisor = F.greatest(denominator, F.lit(1)).cast("long")
    shifted = F.shiftleft(numerator.cast("long"), 31)
    return F.shiftleft(int_div(shifted, divisor), 31) + int_div(
        F.shiftleft(shifted % divisor, 31), divisor
    )


def or_zero(value: Column | str) -> Column:
    """Replace null with 0. A column passed by name keeps its name."""
    filled = F.coalesce(value, F.lit(0))
    return filled.alias(value) if isinstance(value, str) else filled


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
