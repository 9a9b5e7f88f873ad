"""Exact monetary arithmetic, safe division and rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, try_divide, when

MIB = 1_048_576


def line_amount(
    quantity: Column | str = "quantity", price: Column | str = "price"
) -> Column:
    """Multiply quantity by catalogue price exactly, excluding tax, discounts and refunds."""
    return _to_column(quantity) * _to_column(price)


def sum_or_zero(value: Column | str) -> Column:
    return or_zero(F.sum(value))


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero or null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), _to_column(value))


def bytes_to_mib(size: Column | str) -> Column:
    return _to_column(size).cast("double") / MIB


def widen_to_decimal(value: Column | str) -> Column:
    """Cast a 64-bit integer to decimal to avoid overflow in sums and products."""
    return _to_column(value).cast("decimal(19,0)")


def divide_half_even(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide a decimal by a positive integer, rounding half to even at ``scale`` decimal places.

    Decimal division has limited scale, which can turn a near tie into an exact tie. The last digit is
    therefore derived from the exact remainder after rounding down to an even digit.
    """
    step = Decimal(1).scaleb(-scale)
    divisor = widen_to_decimal(divisor)
    remainder = pmod(dividend, divisor * lit(2 * step))
    num_steps = (
        when(remainder <= divisor * lit(step / 2), 0)
        .when(remainder < divisor * lit(3 * step / 2), 1)
        .otherwise(2)
    )
    return ((dividend - remainder) / divisor + num_steps * lit(step)).cast("double")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
