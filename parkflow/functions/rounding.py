"""Rounding rules as column expressions.

Three rules are in use and must not be mixed up:

* ``round_binary_half_even``: rounds the exact binary value of a double,
  ties to even (how a Python float is rounded for display and for the
  occupancy rate of a snapshot).
* ``mean_half_up`` / ``mean_tenths_half_up``: exact means of integers or of
  one-decimal values, ties away from zero (the hourly rollup).
* ``mean_half_even`` / ``mean_tenths_half_even``: exact means, ties to even
  (the dashboard trends and heatmap).

Means are computed from an integer sum and a count, so the result does not
depend on floating-point summation order or on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_binary_half_even(x: Column, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals, ties to even on its exact binary value."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", x.cast("double"), F.lit(pattern)).cast("double")


def tenths(x: Column) -> Column:
    """A one-decimal value as a whole number of tenths."""
    return F.round(x.cast("decimal(20,1)") * 10, 0).cast("long")


def _div_half_up(num: Column, den: Column) -> Column:
    # integer num / positive den, ties away from zero
    q = F.floor((F.abs(num) * 2 + den) / (den * 2)).cast("long")
    return F.when(num < 0, -q).otherwise(q)


def _div_half_even(num: Column, den: Column) -> Column:
    # integer num / positive den, ties to even
    q = F.floor(num / den).cast("long")
    rem = num - q * den
    twice = rem * 2
    return (
        F.when(twice > den, q + 1)
        .when((twice == den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )


def mean_half_up(total: Column, count: Column) -> Column:
    """Exact mean of integers rounded half-up to an integer; NULL for no values."""
    return F.when(count > 0, _div_half_up(total, count))


def mean_half_even(total: Column, count: Column) -> Column:
    """Exact mean of integers rounded half-even to an integer; NULL for no values."""
    return F.when(count > 0, _div_half_even(total, count))


def mean_tenths_half_up(total_tenths: Column, count: Column) -> Column:
    """Exact mean of one-decimal values (given as a sum of tenths), half-up to one decimal."""
    return F.when(count > 0, _div_half_up(total_tenths, count) / F.lit(10.0))


def mean_tenths_half_even(total_tenths: Column, count: Column) -> Column:
    """Exact mean of one-decimal values (given as a sum of tenths), half-even to one decimal."""
    return F.when(count > 0, _div_half_even(total_tenths, count) / F.lit(10.0))
