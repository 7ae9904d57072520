"""Numeric helpers: exact decimal rounding and elapsed hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def round_half_up(col: Column, places: int, to_type: str) -> Column:
    """Round a decimal half away from zero and pin the result type."""
    return F.round(col, places).cast(to_type)


def rounded_ratio(numerator: Column, denominator: Column, places: int, to_type: str) -> Column:
    """``numerator / denominator`` rounded once, half away from zero; NULL for a zero divisor.

    Both are decimals of at most two places. The division works on whole
    numbers, so no intermediate quotient is cut before it is rounded.
    """
    top, bottom = ((F.abs(c) * 100).cast("decimal(30,0)") for c in (numerator, denominator))
    units = F.expr(f"cast({10 ** places} as decimal(5,0))") * top * 2 + bottom
    whole = F.floor((units - units % (bottom * 2)) / (bottom * 2))
    sign = F.signum(numerator.cast("double")) * F.signum(denominator.cast("double"))
    value = F.when(sign < 0, -whole).otherwise(whole).cast("decimal(30,0)")
    return F.when(denominator != 0, (value / F.lit(10 ** places)).cast(to_type))


def hours_between(start: Column, end: Column, places: int = 1,
                  to_type: str = "decimal(12,1)") -> Column:
    """Exact elapsed hours from ``start`` to ``end``, rounded; may be negative.

    Works on microsecond integers so no floating point enters the result.
    """
    micros = (F.unix_micros(end) - F.unix_micros(start)).cast("decimal(20,0)")
    hours = micros / F.lit(MICROS_PER_HOUR).cast("decimal(20,0)")
    return round_half_up(hours, places, to_type)
