"""Test helpers for building input tables and comparing results."""

import datetime
import json
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.registry import load_equivalent_sql
from tallyhouse.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp": pa.timestamp("us", "UTC"),
}

BASE_TIMESTAMP = datetime.datetime(2025, 6, 20, 12, tzinfo=datetime.UTC)


def at(seconds):
    return BASE_TIMESTAMP + datetime.timedelta(seconds=seconds)


def create_arrow_table(schema_ddl, rows):
    """Build an Arrow table from tuples in column order, or dicts that may omit columns.

    ``seq`` defaults to the 1-based row number.
    """
    schema = pa.schema(
        {
            name: ARROW_TYPES[dtype]
            for name, dtype in (column.split() for column in schema_ddl.split(", "))
        }
    )
    records = [
        {
            "seq": row_number,
            **(
                row
                if isinstance(row, dict)
                else dict(zip(schema.names, row, strict=True))
            ),
        }
        for row_number, row in enumerate(rows, 1)
    ]
    for record in records:
        for field in schema:
            if pa.types.is_decimal(field.type) and record.get(field.name) is not None:
                record[field.name] = Decimal(str(record[field.name]))
    return pa.Table.from_pylist(records, schema)


def create_dataframe(spark, table_or_schema, rows):
    return spark.createDataFrame(
        create_arrow_table(SCHEMAS.get(table_or_schema, table_or_schema), rows)
    )


def write_tables(folder, **rows):
    """Write all nine tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table, schema_ddl in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema_ddl, rows.pop(table, [])),
            table_path(folder, table),
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        return conn.execute(sql).fetchall()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC datetimes."""

    def normalize_timestamp(value):
        is_timestamp = isinstance(value, datetime.datetime)
        return (
            value.astimezone(datetime.UTC).replace(tzinfo=None)
            if is_timestamp
            else value
        )

    rows = (df.select(*columns) if columns else df).collect()
    return in_order(tuple(normalize_timestamp(value) for value in row) for row in rows)


def in_order(rows):
    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            (not_null, type(value).__name__, value) for not_null, value in non_floats
        ], repr(row)

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, job, data_dir):
    assert_same_rows(
        collect_sorted_rows(result_df), run_sql(data_dir, load_equivalent_sql(job))
    )


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in sorted(Path(folder).glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def read_visible_files(folder):
    """Return the contents of each file under ``folder`` by relative path, skipping names starting with . or _."""
    files = [
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    ]
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}
