"""Streaming binary file I/O inside Spark tasks, for formats that Spark has no writer for.

A task writes to a hidden temporary file and renames it on completion. File names and contents are determined by the
task's sorted input, so task retries are idempotent. The *manifest* is a Parquet table that lists the files and is
committed last: an output directory without one is incomplete.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tallyhouse.storage.files import HadoopFiles

MANIFEST_SCHEMA = "name string, bytes bigint, items bigint"


def resolve_new_output_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an output directory, which must not exist yet."""
    files = HadoopFiles(spark)
    if files.exists(path):
        raise FileExistsError(path)
    return files.uri(path)


def write_files(
    folder: str,
    suffix: str,
    chunks: Iterable[tuple[bytes, int]],
    file_bytes: int,
    header: bytes = b"",
) -> Iterator[pa.RecordBatch]:
    """Write (data, item count) chunks to files of about ``file_bytes`` and yield a manifest row per file.

    Must run inside a Spark task. File names sort by partition, then by chunk order within the partition.
    """
    chunks = iter(chunks)
    for file_index, first_chunk in enumerate(chunks):
        name = f"part-{TaskContext.get().partitionId():07d}-{file_index:06d}{suffix}"
        item_count = 0
        with _open_atomic_output(f"{folder}/files/{name}") as stream:
            bytes_written = stream.write(header)
            for data, count in chain([first_chunk], chunks):
                bytes_written += stream.write(data)
                item_count += count
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch(
            {"name": [name], "bytes": [bytes_written], "items": [item_count]}
        )


def commit_manifest(written: DataFrame, path: str) -> None:
    written.write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's manifest and add each file's ``uri``."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return manifest_df.withColumn(
        "uri", concat(lit(f"{HadoopFiles(spark).uri(path)}/files/"), "name")
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a stream to a hidden temporary file that is renamed to ``uri`` on success and deleted on failure."""
    filesystem, path = _locate(uri)
    parent, name = posixpath.split(path)
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
