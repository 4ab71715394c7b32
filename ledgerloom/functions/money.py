"""Money, quantity and percentage expressions.

Amounts are exact decimals rounded half away from zero, so sums do not depend
on how the rows are partitioned. A zero amount usually means "not supplied"
and is recomputed; :func:`pick` expresses that rule.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
QTY = DecimalType(18, 4)
PCT = DecimalType(7, 4)
RATE = DecimalType(22, 8)
RATIO = DecimalType(20, 1)



def dec(value: str | int | Decimal) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def zero() -> Column:
    return F.lit(Decimal("0"))


def supplied(c: Column) -> Column:
    """True when a number was supplied: not NULL and not zero."""
    return c.isNotNull() & (c != 0)


def pick(c: Column, fallback: Column) -> Column:
    """``c`` when supplied (non-NULL, non-zero), else ``fallback``."""
    return F.when(supplied(c), c).otherwise(fallback)


def nz(c: Column) -> Column:
    """NULL counts as zero."""
    return F.coalesce(c, zero())


def round2(c: Column) -> Column:
    """Round half away from zero to 2 places and keep the money type."""
    return F.round(c, 2).cast(MONEY)



def money_from_double(c: Column) -> Column:
    """A double from a JSON feed as money, rounded half up to 2 places."""
    return F.round(c, 2).cast(MONEY)


def cents_of_double(c: Column) -> Column:
    """A computed double in cents: multiplied by 100 as a double, then rounded half away from zero.

    Spark's round() on a double rounds its shortest printed form instead.
    """
    cents = F.floor(F.abs(c) * 100 + 0.5).cast("decimal(20,0)")
    return (F.signum(c).cast("decimal(1,0)") * cents / 100).cast(MONEY)


def pct_of(part: Column, base: Column) -> Column:
    """``part / base x 100`` rounded half up to 1 place; 0 unless base > 0."""
    tenths = rounded_ratio(cents(part) * 1000, cents(base))
    return F.when(base > 0, tenths / 10).otherwise(zero()).cast(RATIO)


def cents(c: Column) -> Column:
    """A money amount as a whole number of cents."""
    return (c.cast(MONEY) * 100).cast(DecimalType(18, 0))


def rounded_ratio(part: Column, base: Column) -> Column:
    """``part / base`` of whole numbers, rounded once, half away from zero; NULL unless base > 0."""
    up = F.call_function("div", F.abs(part) * 2 + base, F.when(base > 0, base * 2))
    return F.when(part < 0, -up).otherwise(up).cast(DecimalType(20, 0))
