"""Strict JSON parsing and typed access to the parsed values.

Values stay ``VARIANT`` until they are used, because the feeds are schemaless and ``7`` must differ from ``"7"``.
Apply ``preserve_number_precision`` before parsing any JSON whose numbers will be matched or summed.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    length,
    lit,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    str_to_map,
    substring_index,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallyhouse.functions.decimal_text import to_decimal_text
from tallyhouse.operators.frames import bind_once

# A variant stores a number with fewer characters than this as a decimal, unless it has an exponent.
_LONG_NUMBER_LENGTH = 38
_PRECISION_LOSS_PATTERN = (
    rf"[:,\[]\s*+-?(?:[\d.]{{{_LONG_NUMBER_LENGTH - 1}}}|[\d.]++[eE])"
)
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[\d.eE+-]++|[^"\d.eE+-]++|.++'
_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*+)(\.\d++)?([eE][+-]?\d++)?\z"
_LONG_NUMBER_PREFIX = '["\\u0000number","'
_WRAPPED_NUMBER_PATTERN = rf'{re.escape(_LONG_NUMBER_PREFIX)}(-?\d+(?:\.\d+)?)",0]'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark treats such objects as malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def preserve_number_precision(text: Column) -> Column:
    """Rewrite a JSON object or array so its numbers parse without precision loss. Malformed input stays malformed.

    Spark parses long numbers and numbers with an exponent as doubles, so these are expanded to decimal text. Long
    results are wrapped in a tagged array, along with a zero that is an integer only if the original was. The
    accessors below unwrap it. A number whose exponent is too large to expand is wrapped without the tag, so it is
    treated as non-numeric.
    """

    def rewrite_token(token: Column) -> Column:
        type_marker = when(token.rlike("[.eE]"), "0.0").otherwise("0")

        def encode_number(expanded: Column) -> Column:
            return (
                when(expanded.isNull(), concat(lit('["'), token, lit('"]')))
                .when(
                    length(expanded) >= _LONG_NUMBER_LENGTH,
                    concat(
                        lit(_LONG_NUMBER_PREFIX),
                        expanded,
                        lit('",'),
                        type_marker,
                        lit("]"),
                    ),
                )
                .otherwise(
                    concat(expanded, when(expanded.contains("."), "").otherwise(".0"))
                )
            )

        may_lose_precision = token.rlike(_NUMBER_PATTERN) & (
            (length(token) >= _LONG_NUMBER_LENGTH) | token.rlike("[eE]")
        )
        return when(
            may_lose_precision, bind_once(to_decimal_text(token), encode_number)
        ).otherwise(token)

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return when(
        text.rlike(_PRECISION_LOSS_PATTERN),
        array_join(transform(tokens, rewrite_token), ""),
    ).otherwise(text)


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse the given fields into a struct. Return null unless the text is exactly one JSON object."""
    return _parse_strict(text, _build_record_schema(fields))


def parse_records(text: Column, fields: Iterable[str] | None = None) -> Column:
    """Parse an array of records. Return null unless the text is exactly one JSON array of objects.

    Each record is a struct of the given ``fields``, or a map of all its fields if ``fields`` is omitted.
    """
    if fields is None:
        records = _parse_strict(text, ArrayType(VariantType())).try_cast(
            "array<map<string,variant>>"
        )
    else:
        records = _parse_strict(text, ArrayType(_build_record_schema(fields)))
    return _null_unless(
        records, lambda elements: forall(elements, lambda element: element.isNotNull())
    )


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; SQL null for a missing field."""
    sql_to_json_type = {
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    sql_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return str_to_map(
        lit(",".join(f"{key}:{name}" for key, name in sql_to_json_type.items()))
    )[sql_type]


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast a variant to a string, integer or other numeric type, returning null if its JSON type does not match.

    Numbers are never rounded to fit a decimal type.
    """
    if isinstance(data_type, StringType):
        is_compatible = schema_of_variant(value) == "STRING"
    elif isinstance(data_type, IntegralType):
        is_compatible = schema_of_variant(value) == "BIGINT"
    elif isinstance(data_type, DecimalType):
        is_compatible = to_json(
            value.try_cast(data_type).cast("variant")
        ) == as_decimal_text(value)
    elif isinstance(data_type, NumericType):
        is_compatible = json_type(value) == "number"
    else:
        raise TypeError(
            f"feed fields are strings or numbers, not {data_type.simpleString()}"
        )
    return when(is_compatible, value.try_cast(data_type))


def as_text(value: Column) -> Column:
    """Return decoded text for a string, null for JSON null, and JSON text for any other value."""
    return value.try_cast("string")


def canonical_json(value: Column) -> Column:
    """Serialize a variant or map of variants to canonical JSON, so equal values produce identical text."""
    return bind_once(
        to_json(value),
        lambda text: when(
            text.contains(_LONG_NUMBER_PREFIX), _unwrap_numbers(text)
        ).otherwise(text),
    )


def match_key(value: Column) -> Column:
    """Build a JSON join key that matches on type and value (``7`` = ``7.0`` = ``7e0``), or null for JSON null."""
    return _null_unless(canonical_json(value), lambda text: text != "null")


def decode_match_key(key: Column) -> Column:
    """Decode a ``match_key`` that holds a JSON string, leaving other keys unchanged."""
    return when(key.startswith('"'), as_text(parse_json(key))).otherwise(key)


def as_decimal_text(value: Column) -> Column:
    """Return a number as decimal text, or null for non-numeric values."""
    return _null_unless(match_key(value), _is_number)


def is_integer_literal(value: Column) -> Column:
    """Check whether a number was written without a decimal point or exponent.

    Variants drop the decimal point from whole numbers of 19 to 37 digits, so those always count as integers.
    """
    sql_type = schema_of_variant(
        coalesce(try_variant_get(value, "$[2]", "variant"), value)
    )
    digits = as_decimal_text(value)
    return digits.isNotNull() & (
        (sql_type == "BIGINT")
        | (sql_type.rlike(r"\(\d\d,0\)") & digits.try_cast("bigint").isNull())
    )


def _unwrap_numbers(text: Column) -> Column:
    return regexp_replace(text, _WRAPPED_NUMBER_PATTERN, "$1")


def _is_number(json: Column) -> Column:
    """Check whether JSON text is a number. Only numbers start with a character in the range ``-`` to ``9``."""
    return (json >= "-") & (json < ":")


def _build_record_schema(fields: Iterable[str]) -> StructType:
    return StructType([StructField(name, VariantType()) for name in fields])


def _parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse a single JSON value, rejecting any trailing content other than whitespace.

    Spark stops reading after the first value, so the input is wrapped in an envelope whose trailing ``seal`` field is
    only reached if all of it parses. That field holds a hash of the input, so the input cannot forge it.
    """
    schema = (
        StructType()
        .add("values", ArrayType(data_type))
        .add("seal", "long")
        .add("corrupt", "string")
    )

    def parse(raw_json: Column) -> Column:
        checksum = xxhash64(raw_json)
        envelope = concat(
            lit('{"values":['),
            raw_json,
            lit('],"seal":'),
            checksum.cast("string"),
            lit("}"),
        )
        parsed = _null_unless(
            from_json(envelope, schema, _STRICT_JSON_OPTIONS),
            lambda record: record["corrupt"].isNull()
            & (record["seal"] == checksum)
            & (size(record["values"]) == 1),
        )
        return get(parsed["values"], 0)

    return bind_once(text, parse)


def _null_unless(value: Column, predicate) -> Column:
    """Return the value if it satisfies the predicate, else null. Unlike ``when``, this evaluates it only once."""
    return get(F.filter(array(value), predicate), 0)
