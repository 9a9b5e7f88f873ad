"""Check consolidation and the change log against Python reference implementations. Files written here are synthetic."""

import datetime
import json
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.plans.drops.changes import (
    LOG,
    feed_change_log,
    log_changes,
    open_change_log,
    replay,
)
from tallyhouse.plans.drops.consolidation import drop_consolidation
from tallyhouse.sources.tables import FEED_FILES, read_table
from tallyhouse.storage.versions import read_published
from tests.support import at, in_order, collect_sorted_rows, run_sql, write_tables
from tests.test_exact_numbers import HIGH_PRECISION_CONTEXT, plain

LONG_INTEGER_LITERAL = "1" * 45
INPUT_FILES = [
    (
        "products",
        f'[{{"id": 7, "price": 1}}, {{"id": {LONG_INTEGER_LITERAL}, "price": 1e2}}, {{"id": "x", "a": null}}, {{"id": "gone"}}]',
    ),
    ("products", '[{"id": 7, "price": 1}'),
    (
        "products",
        f'[{{"id": 7, "price": 5}}, {{"price": 100.0, "id": {LONG_INTEGER_LITERAL}}}, {{"id": "\\u0078"}}, {{"id": 8.0}},'
        ' {"id": "7", "price": 0.1, "category": 3}, {"id": true, "price": -1}, {"id": [7], "price": 1},'
        ' {"id": 7, "price": 60000, "category": "Tea"}]',
    ),
    (
        "orders",
        '[{"product_id": 7.0, "quantity": 1.2345, "date": "2025-02-28"},'
        f' {{"product_id": {LONG_INTEGER_LITERAL}.0, "quantity": 1e-50}},'
        ' {"product_id": "7", "quantity": 3, "date": "2025-02-30"}, {"product_id": true, "quantity": 2},'
        f' {{"product_id": [7], "quantity": 0.{LONG_INTEGER_LITERAL}}}, {{"product_id": 7, "quantity": "1"}},'
        ' {"product_id": 1, "quantity": 1}, {"product_id": "x", "quantity": 1}]',
    ),
    ("notes", '[{"id": 1}]'),
    ("notes", "[]"),
]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir, tmp_path_factory):
    files = [
        (file_id, 1, kind, at(0), body)
        for file_id, (kind, body) in enumerate(INPUT_FILES)
    ]
    example_dir = write_tables(tmp_path_factory.mktemp("drops"), feed_files=files)
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
        "worked": example_dir,
    }


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)


def parse_input_files(data_dir):
    """Yield (file_id, drop_id, kind, records) in file order. Records is None unless the body is an array of objects."""
    for *metadata, body in run_sql(
        data_dir, "SELECT file_id, drop_id, kind, body FROM feed_files ORDER BY 1"
    ):
        try:
            records = parse_strict_json(body or "")
        except ValueError:
            records = None
        yield *metadata, (
            records
            if isinstance(records, list)
            and all(isinstance(record, dict) for record in records)
            else None
        )


def is_number(value):
    return type(value) in (int, Decimal)


def comparable(value):
    """Return a hashable comparison key for a JSON value. Unlike Python equality, it distinguishes true from 1."""
    if isinstance(value, dict):
        return frozenset((name, comparable(member)) for name, member in value.items())
    return (
        ("array", *map(comparable, value))
        if isinstance(value, list)
        else (is_number(value), value)
    )


def month(text):
    try:
        return str(
            datetime.date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", text)[0])
        )[:7]
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty", "worked"])
def test_consolidation_matches_python_reference(spark, folders, tables):
    latest_records = {
        (drop_id, kind): records
        for _, drop_id, kind, records in parse_input_files(folders[tables])
    }
    groups = defaultdict(list)
    for drop_id in {drop_id for drop_id, _ in latest_records}:
        product_records = latest_records.get((drop_id, "products")) or []
        products_by_id = {
            comparable(record["id"]): record
            for record in product_records
            if isinstance(record.get("id"), (str, int, Decimal))
        }
        for order in latest_records.get((drop_id, "orders")) or []:
            product = products_by_id.get(comparable(order.get("product_id")), {})
            if is_number(order.get("quantity")) and is_number(product.get("price")):
                category = (
                    product.get("category")
                    if isinstance(product.get("category"), str)
                    else None
                )
                groups[category, month(order.get("date"))].append(
                    (drop_id, order["quantity"], product["price"])
                )

    def aggregate_orders(orders):
        units = revenue = 0
        for _, quantity, price in orders:
            units = HIGH_PRECISION_CONTEXT.add(units, quantity)
            revenue = HIGH_PRECISION_CONTEXT.fma(quantity, price, revenue)
        return (
            len(orders),
            len({drop_id for drop_id, *_ in orders}),
            plain(units),
            plain(revenue),
        )

    expected = in_order(
        (*key, *aggregate_orders(orders)) for key, orders in groups.items()
    )
    assert collect_sorted_rows(drop_consolidation(spark, folders[tables])) == expected


def test_consolidation_preserves_precision_and_quarantines_invalid_orders_unchanged(
    spark, folders, out
):
    for dataset in ("awkward", "worked"):
        drop_consolidation(spark, folders[dataset], out)
    orders_df, quarantine_df = (
        read_published(spark, f"{out}/consolidated", name)
        for name in ("orders", "quarantine")
    )
    stored = collect_sorted_rows(orders_df, "pos", "product_id", "quantity", "price")
    assert stored[::2] == [(1, "7", "1.2345", "60000"), (3, '"7"', "3", "0.1")]
    causes = [
        "order_without_product",
        "order_without_quantity",
        "unknown_product",
        "unpriced_product",
    ]
    rejected = [
        (cause, parse_strict_json(record))
        for _, cause, record in collect_sorted_rows(
            quarantine_df, "pos", "cause", "record"
        )
    ]
    assert rejected == list(zip(causes, parse_strict_json(INPUT_FILES[3][1])[4:]))


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty", "worked"])
def test_change_log_matches_python_reference_with_late_arriving_files(
    spark, folders, out, tables
):
    latest_snapshots = defaultdict(lambda: (None, {}))
    expected = []
    for file_id, drop_id, kind, records in parse_input_files(folders[tables]):
        if records is not None:
            key_types = {str: "string", int: "number"}
            keyed_records = [
                record for record in records if type(record.get("id")) in key_types
            ]
            current = {
                (key_types[type(record["id"])], str(record["id"])): comparable(record)
                for record in keyed_records
            }
            previous_file_id, previous = latest_snapshots[drop_id, kind]
            for key in previous.keys() | current.keys():
                if previous.get(key) != current.get(key):
                    change_type = (
                        "added"
                        if key not in previous
                        else "changed" if key in current else "removed"
                    )
                    expected.append(
                        (file_id, *key, drop_id, kind, previous_file_id, change_type)
                    )
            latest_snapshots[drop_id, kind] = file_id, current
    on_time_files_df = read_table(spark, folders[tables], FEED_FILES).filter(
        col("file_id") % 3 != 0
    )
    log_changes(open_change_log(spark, out), on_time_files_df)
    for _ in range(2):
        change_log_df = feed_change_log(spark, folders[tables], out)
    assert collect_sorted_rows(change_log_df) == in_order(expected)
    replayed = {
        row[:4]: comparable(parse_strict_json(row[4]))
        for row in collect_sorted_rows(replay(open_change_log(spark, out).read(LOG)))
    }
    assert replayed == {
        (*feed_key, *key): record
        for feed_key, (_, snapshot) in latest_snapshots.items()
        for key, record in snapshot.items()
    }
