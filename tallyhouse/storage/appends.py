"""Append-only logs and tables, stored in plain folders that other tools can read directly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.storage.files import HadoopFiles


def append_json_lines(df: DataFrame, folder: str) -> None:
    """Append rows to a folder as new JSON Lines files, leaving existing files unchanged."""
    df.write.mode("append").option("ignoreNullFields", "false").json(folder)


def append_missing(
    df: DataFrame,
    path: str,
    key_columns: Sequence[str],
    partition_columns: Sequence[str] = (),
) -> None:
    """Append only rows whose key is not already in the table, so a retry completes an interrupted append."""
    spark = df.sparkSession
    if HadoopFiles(spark).exists(path):
        df = df.join(
            spark.read.schema(df.schema).parquet(path), list(key_columns), "left_anti"
        ).select(*df.columns)
    df.hint("rebalance", *partition_columns).write.partitionBy(*partition_columns).mode(
        "append"
    ).parquet(path)
