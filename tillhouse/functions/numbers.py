"""Numeric parsing of dirty text and exact monetary arithmetic."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_PRICE_TYPE = "decimal(18,4)"
MONEY_TYPE = "decimal(38,4)"

# Tick size: the smallest price increment.
_TICK = Decimal("0.0001")
_TICKS_PER_UNIT = 10_000

# Spark's cast also accepts "NaN", "0x1p3" and "2f", so reject characters that cannot occur in a decimal number.
_NON_DECIMAL_CHAR_PATTERN = "[^ 0-9eE.+-]"


def parse_double(text: Column) -> Column:
    """Parse decimal text as a finite double, returning null if it is invalid.

    A sign, decimal point, exponent and surrounding spaces are all optional.
    """
    text = text.cast("string")
    number = F.when(~text.rlike(_NON_DECIMAL_CHAR_PATTERN), text.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_int(text: Column) -> Column:
    """Parse decimal text as an int, truncating toward zero (``3.7`` becomes 3).

    Returns null for invalid text or on 32-bit overflow.
    """
    return parse_double(text).try_cast("int")


def to_unit_price(price: Column) -> Column:
    """Cast a price to a decimal, rounding half up to four places. Returns null on overflow (1e14 or more)."""
    return price.try_cast(UNIT_PRICE_TYPE)


def line_amount(quantity: Column, price: Column) -> Column:
    """Compute quantity times unit price as a decimal, so that totals and ties never depend on row order.

    Spark casts a double to a decimal via a string. Nearly every price is a whole number of ticks, and
    multiplying those as integers gives the same amount in half the time.
    """
    ticks = F.rint(price * _TICKS_PER_UNIT)
    exact_ticks = F.when(ticks / _TICKS_PER_UNIT == price, ticks.try_cast("int"))
    return F.coalesce(
        F.try_multiply(quantity.cast("bigint"), exact_ticks) * _TICK,
        quantity * to_unit_price(price),
    )


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two bounds, or null if either is null."""
    return (low + high) / 2


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_or_zero(value: Column, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative numbers using exact integer arithmetic, rounding down."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative number using exact integer arithmetic, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)
