"""Money columns.

Stored money is ``decimal(15,2)``.  A double price is turned into cents by
rounding half up (away from zero) from its shortest decimal text, so 10.125
gives 10.13 and 1.005 gives 1.01 even though 1.005 is stored as
1.00499999...  Spark's double-to-decimal cast goes through exactly that
text, so the conversion stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
WIDE = "decimal(38,0)"


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return (x.isNotNull() & ~F.isnan(x)
            & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))


def to_cents(x: Column) -> Column:
    """Round a double half up to cents as ``decimal(15,2)``.

    Null when the input is null, NaN, infinite or rounds to an absolute
    value of 1e13 or more: the cast overflows ``decimal(15,2)`` exactly
    there and ``try_cast`` turns the overflow into null.
    """
    return F.when(is_finite(x), x.try_cast(MONEY))


def round_ratio_half_up(numerator: Column, denominator: Column) -> Column:
    """Round the exact rational ``numerator / denominator`` half up.

    Both inputs are integral and the denominator is positive.  The quotient
    is formed from an exact multiple (``a - a mod b``), so no intermediate
    decimal rounding can move the result across a half.
    """
    twice = (F.abs(numerator) * 2 + denominator).cast(WIDE)
    div = (denominator * 2).cast(WIDE)
    magnitude = ((twice - F.pmod(twice, div)) / div).cast(WIDE)
    return F.when(numerator < 0, -magnitude).otherwise(magnitude)


def cents_of(money: Column) -> Column:
    """Integral number of cents of a ``decimal(*,2)`` value."""
    return (money * 100).cast(WIDE)


def from_cents(cents: Column) -> Column:
    """``decimal(15,2)`` from an integral number of cents."""
    return (cents.cast(WIDE) / 100).cast(MONEY)
