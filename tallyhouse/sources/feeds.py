"""Readers for the five retail feeds, from Parquet tables, JSON array files or JSON Lines.

JSON has no column types. Without an explicit schema, keys are encoded as ``match_key`` strings, so ``7`` matches
``7.0`` but not ``"7"``, and numbers as decimal strings to avoid rounding. The report accepts either representation.
"""

import posixpath
from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    to_json,
)
from pyspark.sql.types import StringType, StructField

from tallyhouse.functions.json_values import (
    allow_duplicate_keys,
    as_text,
    preserve_number_precision,
    decode_match_key,
    match_key,
    as_decimal_text,
    parse_object,
    as_type,
)
from tallyhouse.operators.frames import parse_columns
from tallyhouse.session import concurrently
from tallyhouse.sources.json_files import read_array_elements, read_nonblank_lines
from tallyhouse.sources.tables import FEED_TABLES, SCHEMAS, read_tables
from tallyhouse.storage.files import list_input_files
from tallyhouse.storage.scratch import materialize_table

# Join or grouping keys, and the numeric columns to sum, for each kind of feed.
KEY_COLUMNS = {
    "customers": ("id",),
    "products": ("id",),
    "orders": ("customer_id", "product_id"),
    "shipments": ("carrier",),
    "returns": ("reason",),
}
NUMERIC_COLUMNS = {"products": "price", "orders": "quantity", "returns": "refund"}

# Orders and returns read from JSON keep their raw text in this column, for the quarantine.
RAW_JSON_COLUMN = "original"

# Maps column names to JSON field names where they differ.
_JSON_NAMES = {"order_date": "date"}
_MATCH_KEY_METADATA = {"match_key": True}


class Feeds(NamedTuple):
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    shipments: DataFrame
    returns: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(*read_tables(spark, data_dir, *FEED_TABLES.values()))

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        paths: Mapping[str, str],
        schemas: Mapping[str, str] | None = None,
    ) -> Self:
        """Read each kind of feed from its own path, in its own format and optionally with its own schema."""

        def read(kind: str) -> DataFrame:
            return read_feed(spark, kind, paths[kind], (schemas or {}).get(kind))

        feeds = dict(zip(cls._fields, concurrently(spark, read, cls._fields)))
        typed_kinds = [
            kind
            for kind, feed in feeds.items()
            if not is_match_key_column(feed, KEY_COLUMNS[kind][0])
        ]
        for dimension, join_key in zip(
            ("customers", "products"), KEY_COLUMNS["orders"]
        ):
            key_types = {
                feeds["orders"].schema[join_key].dataType,
                feeds[dimension].schema["id"].dataType,
            }
            if {"orders", dimension} <= set(typed_kinds) and len(key_types) > 1:
                raise TypeError(
                    f"{join_key} has different types in the orders and the {dimension}"
                )
        if len(typed_kinds) < len(feeds):
            for kind in typed_kinds:
                variants = {
                    name: col(name).cast("variant") for name in feeds[kind].columns
                }
                feeds[kind] = _normalise_keys_and_numbers(feeds[kind], kind, variants)
        return cls(**feeds)


class RecordLayout:
    """Maps a feed's JSON fields to the columns of its table."""

    def __init__(self, kind: str, schema: str | None = None):
        columns = parse_columns(schema or SCHEMAS[FEED_TABLES[kind]])
        self.fields = {
            _JSON_NAMES.get(field.name, field.name): field
            for field in columns
            if field.name != "seq"
        }

    def columns(self, record: Column, any_as_text: bool = False) -> list[Column]:
        """Return the typed columns of a parsed record. Missing fields and type mismatches become null.

        With ``any_as_text``, string columns accept values of any type, such as a numeric customer id.
        """

        def convert(value: Column, field: StructField) -> Column:
            if field.name == "late":
                return to_json(value)
            if any_as_text and isinstance(field.dataType, StringType):
                return as_text(value)
            return as_type(value, field.dataType)

        return [
            convert(record[json_name], field).alias(field.name)
            for json_name, field in self.fields.items()
        ]


def is_match_key_column(feed: DataFrame, column_name: str) -> bool:
    return feed.schema[column_name].metadata == _MATCH_KEY_METADATA


def format_key(key: Column, feed: DataFrame, column_name: str) -> Column:
    """Format a value from one of a feed's key columns for display in a report."""
    return (
        decode_match_key(key)
        if is_match_key_column(feed, column_name)
        else key.cast("string")
    )


def read_feed(
    spark: SparkSession, kind: str, path: str, schema: str | None = None
) -> DataFrame:
    """Read a feed from a file, folder or glob: ``.json`` arrays, ``.jsonl`` or ``.ndjson`` lines, otherwise Parquet.

    JSON is parsed eagerly and only once, so a malformed file fails this call.
    """
    basenames = map(
        posixpath.basename,
        [
            path.rstrip("/"),
            *list_input_files(spark.read.format("binaryFile").load(path)),
        ],
    )
    suffixes = {suffix for name in basenames for suffix in name.lower().split(".")[1:]}
    is_json_lines = bool(suffixes & {"jsonl", "ndjson"})
    if is_json_lines or "json" in suffixes:
        return materialize_table(
            scan_json(spark, kind, path, schema, multiline=not is_json_lines),
            compression="zstd",
        )
    return spark.read.schema(schema or SCHEMAS[FEED_TABLES[kind]]).parquet(path)


def scan_json(
    spark: SparkSession,
    kind: str,
    path: str,
    schema: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read JSON files of any size into a feed, assigning ``seq`` by file name, then by position in the file.

    Each file must contain exactly one array of objects or, without ``multiline``, one object per line. Otherwise the
    query fails with the file name. With a ``schema``, numbers their type cannot represent exactly become null.
    """
    allow_duplicate_keys(spark)
    layout = RecordLayout(kind, schema)
    text, record = col("text"), col("record")
    parse_error = raise_error(concat(lit("malformed JSON in "), "file"))
    parsed = coalesce(
        parse_object(preserve_number_precision(text), layout.fields), parse_error
    )
    raw_records = (
        read_array_elements(spark, path)
        if multiline
        else read_nonblank_lines(spark, path)
    )
    records = raw_records.withColumn("record", explode(array(parsed)))
    raw_json_columns = (
        [btrim(text, lit(" \t\r\n")).alias(RAW_JSON_COLUMN)]
        if kind in ("orders", "returns")
        else []
    )
    feed = records.select(
        "seq", *layout.columns(record, any_as_text=True), *raw_json_columns, record
    )
    return (feed if schema else _normalise_keys_and_numbers(feed, kind, record)).drop(
        "record"
    )


def _normalise_keys_and_numbers(
    feed: DataFrame, kind: str, variants: Column | Mapping[str, Column]
) -> DataFrame:
    """Convert the feed's key columns to ``match_key`` strings and its numeric column to a decimal string."""
    columns = {
        name: match_key(variants[name]).alias(name, metadata=_MATCH_KEY_METADATA)
        for name in KEY_COLUMNS[kind]
    }
    if numeric_column := NUMERIC_COLUMNS.get(kind):
        columns[numeric_column] = as_decimal_text(variants[numeric_column]).alias(
            numeric_column
        )
    return feed.select(*[columns.get(name, name) for name in feed.columns])
