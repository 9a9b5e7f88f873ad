"""Table-driven tests for column expressions. The malformed JSON inputs are synthetic."""

import datetime
import json
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_size, parse_json, struct, variant_get
from pyspark.sql.types import DoubleType, LongType, StringType

from tallyhouse.functions.dates import (
    HOUR,
    strict_date,
    parse_utc_timestamp,
    utc_date,
    utc_floor,
    format_utc_timestamp,
)
from tallyhouse.functions.json_values import (
    allow_duplicate_keys,
    preserve_number_precision,
    json_type,
    match_key,
    parse_records,
    as_type,
)
from tallyhouse.functions.numbers import divide_half_even, line_amount
from tallyhouse.functions.sampling import (
    SamplingPolicy,
    relative_memory_change,
    sampling_interval,
)
from tallyhouse.functions.shipping import late_flag, shipment_class
from tallyhouse.functions.text import (
    email_key,
    folded,
    message_pattern,
    phone_key,
    region_code,
)


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against ``{input: expected}`` cases. Inputs are scalars or tuples."""

    def assert_cases(build_expr, cases, *dtypes):
        schema = ", ".join(
            f"c{i} {dtype}" for i, dtype in enumerate(dtypes or ["string"])
        )
        input_df = spark.createDataFrame(
            [case if isinstance(case, tuple) else (case,) for case in cases], schema
        )
        results = input_df.select(
            build_expr(*[input_df[name] for name in input_df.columns])
        ).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    allow_duplicate_keys(spark)
    return assert_cases


def test_late_flag_is_false_only_for_null_or_falsy_json(check):
    not_late = [
        None,
        "null",
        "false",
        "0",
        "0.00",
        "-0.0",
        "0e0",
        "-0E+5",
        '""',
        "[]",
        "[ \n]",
        "{}",
        " false\t",
    ]
    late = [
        "true",
        "2",
        "-1",
        "0.01",
        '"false"',
        '"0"',
        '" "',
        "[0]",
        "[[]]",
        '{"a":0}',
        "",
        "False",
        "00",
        "0 0",
    ]
    check(late_flag, dict.fromkeys(not_late, False) | dict.fromkeys(late, True))


def test_delivered_shipment_is_on_time_despite_late_flag(check):
    cases = {
        ("delivered", True): "on_time",
        ("Delivered", True): "delayed",
        ("delivered ", False): "undelivered",
        (None, True): "delayed",
        (None, False): "undelivered",
    }
    check(shipment_class, cases, "string", "boolean")


def test_line_amounts_are_exact_at_any_magnitude(check):
    cases = {
        (9, Decimal("506.16")): Decimal("4555.44"),
        (2**63 - 1, Decimal("1000000000000000.00")): Decimal((2**63 - 1) * 10**15),
        (None, Decimal(1)): None,
    }
    check(line_amount, cases, "bigint", "decimal(18,2)")


def test_division_rounds_half_to_even(check):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randrange(-9999, 9999)) / 1000, rng.choice([1, 2, 3, 8]))
        for _ in range(300)
    ]
    pairs += [
        (Decimal("0.125"), 1),
        (Decimal("2.675"), 1),
        (Decimal(125 * 10**11 + 1), 10**14),
    ]
    cases = {
        (dividend, divisor): float(round(Fraction(dividend) / divisor, 2))
        for dividend, divisor in pairs
    }
    check(
        lambda dividend, divisor: divide_half_even(dividend, divisor, 2),
        cases,
        "decimal(38,16)",
        "bigint",
    )


def test_strict_date_rejects_invalid_dates_and_formats(check):
    invalid = [
        "2025-02-29",
        "2025-6-3",
        " 2025-06-03",
        "2025-06-03\n",
        "2025-06-03T00",
        "٢٠٢٥-06-03",
        "",
        None,
    ]
    check(
        strict_date,
        {"2024-02-29": datetime.date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_timestamps_are_utc_regardless_of_session_timezone(check):
    cases = {
        "2025-03-09T02:30:00": "2025-03-09T02:30:00.000000",
        "2025-11-02T04:00:00.000007": "2025-11-02T04:00:00.000007",
        **dict.fromkeys(
            [
                "2025-03-09T24:00:00",
                "2025-03-09T02:30:60",
                "2025-03-09T02:30:00.5",
                "2025-03-09 02:30:00",
            ]
        ),
    }
    check(lambda text: format_utc_timestamp(parse_utc_timestamp(text)), cases)
    pre_epoch_cases = {"1969-12-31T23:59:59": "1969-12-31T23:00:00.000000"}
    check(
        lambda text: format_utc_timestamp(utc_floor(parse_utc_timestamp(text), HOUR)),
        pre_epoch_cases,
    )
    check(
        lambda text: utc_date(parse_utc_timestamp(text)),
        {"2025-03-09T00:00:00": datetime.date(2025, 3, 9)},
    )


def test_parse_records_requires_single_array_of_objects(check):
    valid = {
        "[]": 0,
        ' [{"a": 1}, {}]\n': 2,
        '[{"a": {"b": 1, "b": 2}}]': 1,
        '[{"x": "],[{"}]': 1,
    }
    invalid = [None, "", "{}", "[{}", "[{}]]", "[{}][]", "[{}],[]"]
    invalid += ["[1]", "[{}, null]", "[{},]", "[{'a': 1}]", '[{"a": NaN}]']
    check(
        lambda text: array_size(parse_records(text, ["a"])),
        valid | dict.fromkeys([*invalid, '[]],"seal":0}']),
    )
    check(lambda text: array_size(parse_records(text)), valid | dict.fromkeys(invalid))


def test_typed_access_does_not_coerce(check):
    def extract_typed_values(text):
        value = parse_json(text)
        return struct(
            json_type(value),
            *[
                as_type(value, dtype)
                for dtype in (StringType(), LongType(), DoubleType())
            ],
        )

    cases = {
        "7": ("number", None, 7, 7.0),
        "7.0": ("number", None, None, 7.0),
        "7e0": ("number", None, None, 7.0),
        str(2**63): ("number", None, None, 2.0**63),
        '"7"': ("string", "7", None, None),
        "true": ("boolean", None, None, None),
        "null": ("null", None, None, None),
        "[7]": ("array", None, None, None),
        '{"(": 7}': ("object", None, None, None),
    }
    check(extract_typed_values, cases)


def test_join_keys_match_by_type_and_value(check):
    cases = {"70": "70", "70.0": "70", "7e1": "70", '"70"': '"70"'}
    cases |= {json.dumps("é"): '"é"', "true": "true", "null": None}
    array_cases = {f"[{value}]": key for value, key in cases.items()}
    check(
        lambda text: match_key(
            variant_get(parse_json(preserve_number_precision(text)), "$[0]", "variant")
        ),
        array_cases,
    )


def test_text_normalization(check):
    check(
        folded,
        {"  CAFÉ   Supplies ": "café supplies", "a\t b\t": "a\t b\t", None: None},
    )
    check(
        region_code,
        {
            "1 Way, XB 01234": "XB",
            "1 Way, XB 01234\n": None,
            "1 Way, xb 01234": None,
            "XB 01234": None,
        },
    )
    check(email_key, {" A@B.test ": "a@b.test", "n/a": None})
    check(phone_key, {"+1 (23) 45-67": "1234567", "123-456": None, "١٢٣٤٥٦٧": None})
    check(message_pattern, {"line 12, column 3\nmore 4": "line #, column #", "": ""})


def test_sampling_interval_boundary_values(check):
    cases = {
        (9_999_999, 200, 100): 100_000,
        (10_000_000, 110, 100): 1_000_000,
        (10_000_000, 111, 100): 500_000,
        (59_999_999, 89, 100): 500_000,
        (60_000_000, 90, 100): 10_000_000,
        (60_000_000, 0, 0): 5_000_000,
    }
    check(
        lambda age, current, previous: sampling_interval(
            age, relative_memory_change(current, previous)
        ),
        cases,
        *["bigint"] * 3,
    )


@pytest.mark.parametrize(
    "settings", [{"intervals": (1,)}, {"age_limits": (9, 3)}, {"min_interval": 0}]
)
def test_rejects_invalid_sampling_policy(settings):
    with pytest.raises(ValueError):
        SamplingPolicy(**settings)
