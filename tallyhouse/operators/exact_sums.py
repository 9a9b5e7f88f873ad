"""Arbitrary-precision sums of products.

Spark decimals are fixed-point and limited to 38 digits. Decimal strings are instead split into *terms*: small
integer coefficients, each multiplied by a power of ten. Terms are multiplied out and summed by exponent in a regular
aggregation, and carries are propagated once per group.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    floor,
    get,
    greatest,
    inline,
    instr,
    least,
    length,
    lit,
    lpad,
    ltrim,
    pmod,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from tallyhouse.functions.decimal_text import decimal_text_desc, tidy
from tallyhouse.operators.frames import bind_once, summarise

_DIGITS_PER_TERM = 8
_BASE = 10**_DIGITS_PER_TERM
_INTEGER_TYPE = "decimal(38,0)"


def sum_exactly(
    df: DataFrame,
    by: Sequence[str],
    products: Mapping[str, Sequence[str]],
    **aggregates: Column
) -> DataFrame:
    """Aggregate like ``summarise``, adding a column with the exact sum of each product of columns.

    Factors must be either all decimal strings, in which case the sums are too, or all numeric. Products with a null
    factor are ignored, and an empty sum is null.
    """
    if not any(
        is_string_column(df, factor)
        for factors in products.values()
        for factor in factors
    ):
        sums = {
            name: F.sum(reduce(operator.mul, map(col, factors)))
            for name, factors in products.items()
        }
        return summarise(df, by, **sums, **aggregates)

    def expand_product(name: str) -> Column:
        terms = reduce(_multiply_terms, map(_split_into_terms, products[name]))
        return transform(
            terms, lambda x: struct(lit(name).alias("_sum"), x["power"], x["factor"])
        )

    # Append one null term per row. The null group then contains each row exactly once, as the other aggregates require.
    term_arrays = array_compact(array(*map(expand_product, products)))
    exploded = df.select(
        "*",
        inline(array_append(flatten(term_arrays), None)).alias(
            "_sum", "_power", "_factor"
        ),
    )
    by_power = summarise(
        exploded,
        [*by, "_sum", "_power"],
        _factor=F.sum(col("_factor").cast(_INTEGER_TYPE)),
        **aggregates
    )
    scale = get(
        lit([10**digits for digits in range(_DIGITS_PER_TERM)]),
        pmod("_power", lit(_DIGITS_PER_TERM)),
    )
    position = floor(col("_power") / _DIGITS_PER_TERM)
    term = struct(position.alias("place"), (col("_factor") * scale).alias("value"))
    # A group has at most one term for each digit of its longest product.
    sums = {
        name: _sum_terms(collect_list(when(col("_sum") == name, term)))
        for name in products
    }
    other_aggregates = {
        name: F.max(when(col("_sum").isNull(), col(name))) for name in aggregates
    }
    return summarise(by_power, by, **sums, **other_aggregates)


def descending(df: DataFrame, sum_col: str) -> list[Column]:
    """Return sort expressions that order a ``sum_exactly`` column by descending numeric value."""
    return (
        decimal_text_desc(col(sum_col))
        if is_string_column(df, sum_col)
        else [desc(sum_col)]
    )


def is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def _make_term(power: Column, factor: Column) -> Column:
    return struct(power.alias("power"), factor.alias("factor"))


def _split_into_terms(column: str) -> Column:
    number = col(column)
    point_pos = instr(number, ".")
    scale = when(point_pos > 0, length(number) - point_pos).otherwise(0)
    sign = when(number.startswith("-"), -1).otherwise(1)

    def split_digits(digits: Column) -> Column:
        def extract_term(start: Column) -> Column:
            trailing_digits = greatest(
                length(digits) - start - _DIGITS_PER_TERM + 1, lit(0)
            )
            return _make_term(
                trailing_digits - scale,
                sign * digits.substr(start, lit(_DIGITS_PER_TERM)).cast("bigint"),
            )

        return transform(
            sequence(lit(1), length(digits), lit(_DIGITS_PER_TERM)), extract_term
        )

    return bind_once(replace(ltrim(number, lit("-")), lit(".")), split_digits)


def _multiply_terms(left: Column, right: Column) -> Column:
    def multiply_by_right(term: Column) -> Column:
        return transform(
            right,
            lambda x: _make_term(
                term["power"] + x["power"], term["factor"] * x["factor"]
            ),
        )

    return flatten(transform(left, multiply_by_right))


def _sum_terms(terms: Column) -> Column:
    """Sum terms into a decimal string, propagating carries from the least significant position.

    A negative final carry means the sum is negative, so its magnitude is computed from the negated terms.
    """
    min_position = least(array_min(terms["place"]), lit(0))
    max_position = greatest(array_max(terms["place"]), lit(0))

    def format_sum(sign: int) -> Column:
        def prepend_digits(acc: Column, position: Column) -> Column:
            def split_carry(value: Column) -> Column:
                remainder = pmod(value, lit(_BASE))
                text = concat(
                    lpad(remainder.cast("string"), _DIGITS_PER_TERM, "0"),
                    when(position == 0, ".").otherwise(""),
                )
                carry = ((value - remainder) / _BASE).cast(_INTEGER_TYPE)
                return struct(
                    carry.alias("carry"), concat(text, acc["text"]).alias("text")
                )

            addends = F.filter(terms, lambda term: term["place"] == position)
            return bind_once(
                aggregate(
                    addends,
                    acc["carry"],
                    lambda total, term: total + term["value"] * sign,
                ),
                split_carry,
            )

        def finish(acc: Column) -> Column:
            return when(
                acc["carry"] >= 0,
                tidy(concat(acc["carry"].cast("string"), acc["text"])),
            )

        initial = struct(
            lit(0).cast(_INTEGER_TYPE).alias("carry"), lit("").alias("text")
        )
        return aggregate(
            sequence(min_position, max_position), initial, prepend_digits, finish
        )

    return when(
        size(terms) > 0, coalesce(format_sum(1), concat(lit("-"), format_sum(-1)))
    )
