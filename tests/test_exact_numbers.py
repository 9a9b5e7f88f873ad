"""Check arbitrary-precision JSON numbers against exact Python arithmetic. Input files are synthetic."""

import io
import json
import random
from collections import defaultdict
from decimal import Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, count, inline

from tallyhouse.functions.json_values import (
    preserve_number_precision,
    is_integer_literal,
    as_decimal_text,
    parse_object,
)
from tallyhouse.operators.exact_sums import descending, sum_exactly
from tallyhouse.plans.drops.reports import drop_reports
from tallyhouse.sources.json_splitting import split_array
from tallyhouse.sources.tables import FEED_TABLES
from tests.support import at, create_dataframe, collect_sorted_rows, write_tables

HIGH_PRECISION_CONTEXT = Context(prec=5000)


def plain(number):
    return f"{HIGH_PRECISION_CONTEXT.normalize(HIGH_PRECISION_CONTEXT.add(Decimal(number), 0)):f}"


def generate_numeric_literal(rng):
    def random_digits():
        return str(rng.randrange(10 ** rng.choice([1, 2, 8, 9, 17, 36, 45])))

    fraction = rng.choice(["", f".{random_digits()}", ".000"])
    exponent = rng.choice(["", "", "e-7", "E+40"])
    return rng.choice(["", "-"]) + random_digits() + fraction + exponent


def test_parses_numbers_without_precision_loss(spark):
    rng = random.Random(0)
    literals = {
        "0",
        "-0.0",
        "0e5",
        "2e23",
        "1e400",
        "1e-400",
        "100",
        *(generate_numeric_literal(rng) for _ in range(400)),
    }
    invalid_numbers = {'"1e5"', "null", "true", "[1e99]", "1e999999999", "01e2", "1.e2"}
    rows = [
        (literal, f'{{"s": ": 1e5\\"", "n": {literal}}}')
        for literal in literals | invalid_numbers
    ]
    json_df = create_dataframe(spark, "value string, text string", rows)
    record = parse_object(preserve_number_precision(col("text")), ["n", "s"])
    parsed_df = json_df.select("value", inline(array(record)))
    expected = {literal: plain(literal) for literal in literals} | dict.fromkeys(
        invalid_numbers
    )
    assert (
        dict(collect_sorted_rows(parsed_df, "value", as_decimal_text(col("n"))))
        == expected
    )
    assert set(collect_sorted_rows(parsed_df, col("s").cast("string"))) == {
        (': 1e5"',),
        (None,),
    }
    integers = {
        literal
        for (literal,) in collect_sorted_rows(
            parsed_df.filter(is_integer_literal(col("n"))), "value"
        )
    }
    assert all(
        (literal in integers) == literal.lstrip("-").isdigit()
        for literal in literals
        if not 19 <= len(plain(literal)) <= 37
    )


def test_sums_of_products_are_exact_and_sort_numerically(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.randrange(150),
            plain(generate_numeric_literal(rng)),
            plain(generate_numeric_literal(rng)),
        )
        for _ in range(400)
    ]
    rows += [
        (-1, "0.5", "2"),
        (-1, "-1", "1"),
        (-2, "-100000000", "1"),
        (-3, "-0.5", "1"),
        (-3, "7", None),
    ]
    expected = defaultdict(Decimal)
    counts = defaultdict(int)
    for key, a, b in rows:
        expected[key] = HIGH_PRECISION_CONTEXT.fma(
            Decimal(a), Decimal(b or 0), expected[key]
        )
        counts[key] += 1
    input_df = create_dataframe(
        spark, "key bigint, a string, b string", [*rows, (None, None, "1")]
    ).repartition(3)
    totals_df = sum_exactly(input_df, ["key"], {"total": ["a", "b"]}, rows=count("*"))
    sorted_keys = sorted(
        expected, key=lambda key: (HIGH_PRECISION_CONTEXT.minus(expected[key]), key)
    )
    assert list(
        map(tuple, totals_df.orderBy(*descending(totals_df, "total"), "key").collect())
    ) == [
        *[(key, plain(expected[key]), counts[key]) for key in sorted_keys],
        (None, None, 1),
    ]


def test_tie_at_eighth_decimal_is_broken_by_earliest_order(spark, tmp_path):
    bodies = {
        "customers": '[{"id": "a"}, {"id": "b"}]',
        "products": '[{"id": 1, "price": 0.00000003}, {"id": 2, "price": 1e-8}]',
        "orders": '[{"customer_id": "a", "product_id": 1, "quantity": 1},'
        ' {"customer_id": "b", "product_id": 2, "quantity": 3}]',
    }
    files = [
        (file_id, 1, kind, at(0), bodies.get(kind, "[]"))
        for file_id, kind in enumerate(FEED_TABLES)
    ]
    customer_ranking_df = drop_reports(
        spark, write_tables(tmp_path, feed_files=files)
    ).filter("section = 'customers'")
    assert collect_sorted_rows(customer_ranking_df, "pos", "item", "amount") == [
        (1, "a", 3e-8),
        (2, "b", 3e-8),
    ]


JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.integers() | st.text('\\"[]{},é \n'),
    lambda children: st.lists(children) | st.dictionaries(st.text('\\",]'), children),
    max_leaves=8,
)


@given(st.lists(JSON_VALUE_STRATEGY), st.sampled_from([None, 1]), st.integers(1, 40))
@settings(deadline=None)
def test_split_array_preserves_elements_across_chunk_boundaries(
    values, indent, chunk_bytes
):
    stream = io.BytesIO(
        f"\n {json.dumps(values, indent=indent, ensure_ascii=False)} ".encode()
    )
    assert [
        json.loads(text)
        for batch in split_array(stream, "f", chunk_bytes)
        for text in batch.to_pylist()
    ] == values


def test_split_array_bounds_batch_size_and_rejects_truncated_input():
    stream = io.BytesIO(json.dumps([{"id": i} for i in range(100_000)]).encode())
    assert max(batch.nbytes for batch in split_array(stream, "f", 1000)) < 2000
    with pytest.raises(ValueError, match="malformed JSON in f"):
        list(split_array(io.BytesIO(stream.getvalue()[:-1]), "f", 1000))
