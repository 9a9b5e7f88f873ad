"""Corpus table schemas and reader. All columns are nullable, and rows and ids may be duplicated."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<table>.parquet`` and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table)), SCHEMAS[table]
    )
