"""Write JSON documents whose arrays are populated from DataFrames."""

import json
import posixpath
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, inline, lit, struct, to_json, when

from tallyhouse.operators.frames import union_all
from tallyhouse.storage.files import HadoopFiles

type Document = Mapping[str, "Document | DataFrame"]


def to_json_with_nulls(record: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"})


def write_document(spark: SparkSession, document: Document, path: str) -> None:
    """Write a nested document to a single JSON file, replacing any existing file only after the write completes.

    A DataFrame with a 1-based ``pos`` column becomes an array of objects ordered by it. A DataFrame without
    ``pos`` must have exactly one row and becomes an object. Lines are rendered and sorted on the executors,
    and the part files are streamed into the output, so no array is ever held in memory.
    """
    fragments = list(enumerate(_iter_fragments(document, "", 0)))
    literal_lines = [
        struct(
            lit(index).alias("place"),
            lit(0).cast("long").alias("pos"),
            lit("  " * depth + fragment),
        )
        for index, (fragment, depth) in fragments
        if isinstance(fragment, str)
    ]
    lines = union_all(
        spark.range(1, numPartitions=1)
        .select(inline(array(*literal_lines)))
        .toDF("place", "pos", "line"),
        *[
            _render_entry_lines(fragment, index, depth)
            for index, (fragment, depth) in fragments
            if isinstance(fragment, DataFrame)
        ],
    )
    files = HadoopFiles(spark)
    with files.staging(posixpath.dirname(path) or ".") as staging_dir:
        lines.orderBy("place", "pos").select("line").write.text(
            f"{staging_dir}/parts", compression="none"
        )
        part_files = sorted(
            files.names(f"{staging_dir}/parts"),
            key=lambda name: int(name.split("-")[1]),
        )
        files.concatenate(
            [f"{staging_dir}/parts/{name}" for name in part_files],
            f"{staging_dir}/whole",
        )
        files.publish_file(f"{staging_dir}/whole", path)


def _iter_fragments(
    value: Document | DataFrame, prefix: str, depth: int, suffix: str = ""
) -> Iterator[tuple]:
    """Yield ``(fragment, depth)`` pairs in document order. A fragment is a literal line or a DataFrame."""
    if isinstance(value, DataFrame):
        opening, closing = "[]" if "pos" in value.columns else ("", "")
        yield (prefix + opening).rstrip(), depth
        yield value, depth + 1
        if closing + suffix:
            yield closing + suffix, depth
        return
    yield prefix + "{", depth
    for position, (name, member) in enumerate(value.items(), 1):
        yield from _iter_fragments(
            member,
            f"{json.dumps(name)}: ",
            depth + 1,
            "," if position < len(value) else "",
        )
    yield "}" + suffix, depth


def _render_entry_lines(
    entries: DataFrame, fragment_index: int, depth: int
) -> DataFrame:
    pos = col("pos") if "pos" in entries.columns else lit(1)
    indent = when(pos > 1, "  " * (depth - 1) + ", ").otherwise("  " * depth)
    line = concat(
        indent,
        to_json_with_nulls(
            struct(*[name for name in entries.columns if name != "pos"])
        ),
    )
    return entries.select(
        lit(fragment_index).alias("place"),
        pos.cast("long").alias("pos"),
        line.alias("line"),
    )
