"""Percent change calculations.

Prices have four decimal places, so changes are computed on integer ten-thousandths (*ticks*). Equal ratios then
give bit-identical results, which ranks and ties depend on, and rounding is exact without slow decimal division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, rint, try_divide, when

TICKS_PER_UNIT = 10_000


def to_ticks(price: Column) -> Column:
    """Convert a price to an integer number of ticks (ten-thousandths)."""
    return rint(price.cast("double") * TICKS_PER_UNIT).cast("bigint")


def price_change_pct(price: Column, base: Column) -> Column:
    """Return the unrounded percent change between two prices; null if the base is zero."""
    return try_divide((to_ticks(price) - to_ticks(base)) * 100, to_ticks(base))


def rounded_tick_change_pct(price: Column, base: Column) -> Column:
    """Return the exact percent change between two prices in ticks, rounded half away from zero to four decimals."""
    # Integer division truncates towards zero, so first offset the numerator away from zero by half the divisor.
    numerator = (price - base) * 2_000_000 + when(price < base, -F.abs(base)).otherwise(
        F.abs(base)
    )
    return when(base != 0, call_function("div", numerator, base * 2) / 10_000)


def level_change_pct(level: Column, base: Column) -> Column:
    """Return the unrounded percent change between two index levels; null if the base is zero."""
    return (try_divide(level, base) - 1) * 100


def clip(value: Column, lower: float | Column, upper: float | Column) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
