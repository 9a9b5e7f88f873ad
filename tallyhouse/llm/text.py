"""Column expressions for text processing and document keys."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document even when ids are null or reused. Rows with the same key are duplicates.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Both join keys are cast to this exact type. An implicit cast in the join would shuffle the text a second time.
_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(or_empty(text))


def words(text: Column | str) -> Column:
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_hash() -> Column:
    return xxhash64(or_empty("text")).alias("text_hash")


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select only the ``DOCUMENT_KEY`` columns and the sanitized ``text``."""
    return docs_df.select(
        col("doc_id").cast("bigint"), text_hash(), sanitize_text("text").alias("text")
    )


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` as a ``key`` struct and nest all input columns in ``row`` to avoid name collisions."""
    return docs_df.select(
        struct("doc_id", text_hash()).cast(_KEY_TYPE).alias("key"),
        struct("*").alias("row"),
    )


def select_document_keys(df: DataFrame) -> DataFrame:
    """Select the existing ``DOCUMENT_KEY`` columns as a ``key`` struct, for joining with ``select_keyed_rows``."""
    return df.select(struct(*DOCUMENT_KEY).cast(_KEY_TYPE).alias("key"))
