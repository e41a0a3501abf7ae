"""Exact rounding helpers.

Rates and averages are rounded half away from zero, as a reporting tool does on exact
numbers. Floating-point division followed by round() can land on the wrong side of an
exact half, so every helper works on integer counts and sums with integer division,
which stays exact at any table size (sums far below 2**53).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _idiv(num: Column, den: Column) -> Column:
    """floor(num / den) for num >= 0 and den > 0, exact on longs."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def rate(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 decimals; 0 when whole is 0 or null."""
    part = part.cast("long")
    whole = whole.cast("long")
    hundredths = _idiv(part * 20000 + whole, whole * 2)
    return F.when(F.coalesce(whole, F.lit(0)) == 0, F.lit(0.0)).otherwise(hundredths / F.lit(100.0))


def rounded_mean(total: Column, n: Column, decimals: int) -> Column:
    """total / n rounded half away from zero to `decimals` places (0..2); 0 when n is 0."""
    scale = 10**decimals
    total = total.cast("long")
    n = n.cast("long")
    mag = _idiv(F.abs(total) * (2 * scale) + n, n * 2)
    value = F.signum(total) * mag
    out = value / F.lit(float(scale)) if decimals else value.cast("long")
    zero = F.lit(0.0) if decimals else F.lit(0).cast("long")
    return F.when(F.coalesce(n, F.lit(0)) == 0, zero).otherwise(out)


def avg1(total: Column, n: Column) -> Column:
    """Mean rounded half away from zero to one decimal; 0 when there are no rows."""
    return rounded_mean(total, n, 1)


def avg0(total: Column, n: Column) -> Column:
    """Mean rounded half away from zero to an integer; null when there are no rows."""
    return F.when(n.cast("long") > 0, rounded_mean(total, n, 0).cast("int"))


def round2(x: Column) -> Column:
    """Round a double to 2 decimals through a decimal, half away from zero."""
    return F.round(x.cast("decimal(38,10)"), 2).cast("double")
