"""Arbitrary-precision numbers as *decimal text*: no exponent or redundant zeros, e.g. ``-0.5`` or ``70``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    replace,
    rtrim,
    struct,
    substring_index,
    when,
)

# Cap the exponent so that a few bytes of input cannot expand into a huge string.
MAX_EXPONENT = 9999


def to_decimal_text(literal: Column) -> Column:
    """Convert a JSON number such as ``-1.50e3`` to decimal text, or null if its exponent is beyond ``MAX_EXPONENT``."""
    mantissa = regexp_extract(literal, r"[\d.]+", 0)
    exponent = coalesce(regexp_substr(literal, lit(r"(?<=[eE]).+")), lit("0")).try_cast(
        "int"
    )
    digits = replace(mantissa, lit("."))
    point_pos = length(substring_index(mantissa, ".", 1)) + exponent
    padded = concat(
        repeat(lit("0"), 1 - point_pos),
        digits,
        repeat(lit("0"), point_pos - length(digits)),
    )
    unsigned = tidy(overlay(padded, lit("."), greatest(point_pos, lit(1)) + 1, lit(0)))
    sign = when(literal.startswith("-") & digits.rlike("[1-9]"), "-").otherwise("")
    return when(exponent.between(-MAX_EXPONENT, MAX_EXPONENT), concat(sign, unsigned))


def tidy(digits: Column) -> Column:
    """Strip redundant zeros and any trailing decimal point. The input must have a point with a digit before it."""
    return regexp_replace(rtrim(rtrim(digits, lit("0")), lit(".")), r"^0+(?=\d)", "")


def decimal_text_desc(number: Column) -> list[Column]:
    """Return sort keys that order decimal text by descending numeric value, nulls last."""
    unsigned = ltrim(number, lit("-"))
    magnitude = struct(length(substring_index(unsigned, ".", 1)), unsigned)
    is_negative = number.startswith("-")
    return [
        when(~is_negative, magnitude).desc_nulls_last(),
        when(is_negative, magnitude).asc_nulls_last(),
    ]
