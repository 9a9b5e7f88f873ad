"""Versioned outputs that a rerun replaces in full or by partition.

Each run writes a new numbered directory and publishes it with a single rename once it is complete::

    <output>/v000001/
    <output>/v000002/    <- current

Readers never see partial output, an interrupted rerun leaves the previous version current, and nothing is deleted.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import empty_frame, union_all
from tallyhouse.session import concurrently
from tallyhouse.storage.files import HadoopFiles


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write a directory to, and publish it as the current version if the block succeeds."""
    files = HadoopFiles(spark)
    with files.staging(path) as staging_dir:
        yield f"{staging_dir}/content"
        files.publish_folder(
            f"{staging_dir}/content",
            _version_path(path, max(_list_version_numbers(files, path), default=0) + 1),
        )


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of an output's latest version."""
    if not (versions := _list_version_numbers(HadoopFiles(spark), path)):
        raise FileNotFoundError(f"nothing has been published in {path}")
    return _version_path(path, max(versions))


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish a DataFrame as the current version of a Parquet table, and read it back."""
    spark = df.sparkSession
    with new_version(spark, path) as version_dir:
        df.write.parquet(version_dir)
    return spark.read.schema(df.schema).parquet(current_version_path(spark, path))


def publish_tables(path: str, **tables: DataFrame) -> None:
    """Atomically publish several Parquet tables as subdirectories of one version."""
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, path) as version_dir:
        concurrently(
            spark,
            lambda name: tables[name].write.parquet(f"{version_dir}/{name}"),
            tables,
        )


def read_published(spark: SparkSession, path: str, table_name: str = "") -> DataFrame:
    """Read the current version of a Parquet table. ``table_name`` selects one table from a multi-table output."""
    return spark.read.parquet(f"{current_version_path(spark, path)}/{table_name}")


def publish_partitions(
    df: DataFrame, path: str, partition_column: str, covered: Iterable[str] = ()
) -> None:
    """Publish a version partitioned by ``partition_column``, replacing only the partitions that it contains.

    A ``covered`` value with no rows gets an empty partition, which supersedes any earlier data for that value.
    """
    files = HadoopFiles(df.sparkSession)
    with new_version(df.sparkSession, path) as version_dir:
        df.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(version_dir)
        for value in covered:
            files.make_folder(f"{version_dir}/{partition_column}={value}")


def list_published_partitions(spark: SparkSession, path: str) -> set[str]:
    """Return the partition values present in any version of a partitioned table."""
    files = HadoopFiles(spark)
    return {
        name.partition("=")[2]
        for version in _list_version_numbers(files, path)
        for name in files.names(_version_path(path, version))
    }


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned table, taking each partition from the latest version that contains it."""
    files = HadoopFiles(spark)
    seen_partitions = set()
    dfs = [empty_frame(spark, schema)]
    for version in sorted(_list_version_numbers(files, path), reverse=True):
        version_dir = _version_path(path, version)
        if partitions := set(files.names(version_dir)) - seen_partitions:
            reader = spark.read.schema(schema).option("basePath", version_dir)
            dfs.append(
                reader.parquet(
                    *[f"{version_dir}/{name}" for name in sorted(partitions)]
                )
            )
            seen_partitions |= partitions
    return union_all(*dfs)


def _list_version_numbers(files: HadoopFiles, path: str) -> list[int]:
    return [
        int(name[1:]) for name in files.names(path) if re.fullmatch(r"v\d{6,}", name)
    ]


def _version_path(path: str, version: int) -> str:
    return f"{path}/v{version:06d}"
