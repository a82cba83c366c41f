"""Exact money arithmetic.

Money is ``decimal(10,2)`` in silver. Reports round sums, means, medians and
ratios half away from zero, once, from the exact value. Spark's decimal division
keeps a bounded scale, and a quotient already rounded to that scale can round
the wrong way a second time, so these helpers work on integer cents and round a
single integer quotient.

Even shares ``price / n`` are summed in two steps: first the cents of all rows
with the same ``n``, then one division for each ``n``. Whole sets of shares thus
cancel exactly whatever the length of the list. The quotients are integers in units
of ``1 / SHARE_UNITS`` cent; ``SHARE_UNITS`` is the least common multiple of 1..32,
which most lengths divide. For the others (such as 37) a quotient that isn't whole is
rounded to the nearest unit, once for each ``n``, which is less than 10^-14 cent.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SHARE_UNITS = math.lcm(*range(1, 33))

WHOLE = DecimalType(38, 0)


def cents(amount: Column) -> Column:
    """A 2-place decimal amount as whole cents (bigint)."""
    return (amount * F.lit(100)).cast("bigint")


def int_div(a: Column, b: Column) -> Column:
    """SQL integral division (``div``), truncating toward zero; exact on whole decimals."""
    return F.call_function("div", a, b)


def round_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number (bigint).

    Both sides must be integral. NULL when either is NULL or the denominator is 0.
    """
    num = numerator.cast(WHOLE)
    den = denominator.cast(WHOLE)
    magnitude = int_div(F.abs(num) * F.lit(2) + F.abs(den), F.abs(den) * F.lit(2))
    sign = (F.signum(num) * F.signum(den)).cast("bigint")
    return F.when(den != 0, magnitude * sign)


def from_cents(cents_col: Column, precision: int = 18, scale: int = 2) -> Column:
    """Whole cents back to a ``decimal(precision, 2)`` amount, exactly."""
    return scaled(cents_col, 2, precision, scale)


def scaled(units: Column, places: int, precision: int, scale: int) -> Column:
    """An integer count of ``10^-places`` units as ``decimal(precision, scale)``."""
    factor = F.lit(Decimal(1).scaleb(-places))
    return (units.cast(WHOLE) * factor).cast(DecimalType(precision, scale))


def round_mean(total_cents: Column, count: Column, places: int = 2, precision: int = 18) -> Column:
    """Mean of amounts given as summed cents and a count, rounded half away from zero.

    ``places`` is the number of decimal places kept (2 for cents, 6 for the
    price-band means); the result is ``decimal(precision, places)``.
    """
    boost = F.lit(10 ** (places - 2)).cast(WHOLE)
    units = round_div(total_cents.cast(WHOLE) * boost, count)
    return scaled(units, places, precision, places)


def share_units(total_cents: Column, parts: Column) -> Column:
    """One of ``parts`` even shares of summed prices, in units of ``1 / SHARE_UNITS`` cent (``decimal(38,0)``).

    Whole cents are split off first, so only the remainder, less than ``parts``, is ever rounded.
    """
    units = F.lit(SHARE_UNITS).cast(WHOLE)
    whole = int_div(total_cents, parts)
    rest = (total_cents - whole * parts).cast(WHOLE)
    return (whole.cast(WHOLE) * units + F.round(rest * units / parts.cast(WHOLE), 0)).cast(WHOLE)


def units_to_cents(units: Column) -> Column:
    """Summed share units rounded half away from zero to whole cents."""
    return round_div(units, F.lit(SHARE_UNITS))
