"""Read raw records from JSON array and JSON Lines files, numbered by file name and position in the file."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    shiftleft,
    trim,
)

from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources import json_splitting
from tallyhouse.storage.files import list_input_files
from tallyhouse.storage.scratch import materialize_table

# Pickle the task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(json_splitting)

# Spark loads files up to this size fully into memory. Larger files are streamed by the task itself.
WHOLE_FILE_BYTES = 32 << 20

_RAW_TEXT_COLUMNS = "file string, place bigint, text binary"

# The low bits of ``monotonically_increasing_id``, which hold the row number within a partition.
_ROW_BITS = 33


def read_array_elements(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``seq``, ``file`` and ``text`` of each array element. An empty or non-array file fails the query.

    Files need not fit in memory. Each large file is split by a single task, and its elements are then repartitioned.
    """
    files = spark.read.format("binaryFile").load(path)
    names = list_input_files(files)
    small_files = files.filter(col("length") <= WHOLE_FILE_BYTES).selectExpr(
        "_metadata.file_path AS file", "content"
    )
    elements = small_files.mapInArrow(json_splitting.split_files, _RAW_TEXT_COLUMNS)
    # Spark lists empty files but never scans them, so the anti join returns them along with the large files.
    remaining_files = _build_file_index(spark, names).join(
        small_files.select("file"), "file", "left_anti"
    )
    if num_remaining := remaining_files.count():
        files_to_stream = remaining_files.select(
            "file", lit(None).cast("binary").alias("content")
        ).repartition(num_remaining)
        streamed_elements = files_to_stream.mapInArrow(
            json_splitting.split_files, _RAW_TEXT_COLUMNS
        )
        elements = elements.union(
            streamed_elements.repartition(
                get_shuffle_partitions(spark), "file", floor(col("place") / 1024)
            )
        )
    return _assign_seq(elements.withColumn("text", col("text").cast("string")), names)


def read_nonblank_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``seq``, ``file`` and ``text`` of each non-blank line. Spark splits large files."""
    split_key = ["file", "start"]
    lines = spark.read.text(path).filter(trim("value") != "")
    lines = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*split_key, "text")
    lines = materialize_table(
        lines.withColumn("place", monotonically_increasing_id() % (1 << _ROW_BITS))
    )
    splits = materialize_table(
        with_row_number(lines.select(*split_key).distinct(), split_key)
    )
    seq = shiftleft(col("pos") - 1, _ROW_BITS) + col("place") + 1
    return join_dimension(lines, splits, split_key, "left").select(
        seq.alias("seq"), "file", "text"
    )


def _build_file_index(spark: SparkSession, names: list[str]) -> DataFrame:
    columns = {
        "file": pa.array(sorted(names), pa.string()),
        "number": pa.array(range(len(names)), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _assign_seq(elements: DataFrame, names: list[str]) -> DataFrame:
    seq = shiftleft("number", 62 - len(names).bit_length()) + col("place") + 1
    # The file index is already in memory. Without the broadcast hint, a large index would shuffle every element.
    file_index = broadcast(_build_file_index(elements.sparkSession, names))
    return join_dimension(elements, file_index, "file", "left").select(
        seq.alias("seq"), "file", "text"
    )
