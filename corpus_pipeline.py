"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the
last return rows of ``docs`` unchanged, including any extra columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.mixing import cycling_weights, mix_sources
from tallyhouse.llm.quality_rules import filter_by_rules
from tallyhouse.llm.queries import MIX_MAX_COPIES, MIX_SHARE, MIX_WEIGHTS, export_tokens
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import read_corpus
from tallyhouse.session import build_session
from tallyhouse.storage.scratch import resolve_output_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the prose quality rules.

    Null and empty texts fail as too short, long texts are not truncated, and thresholds are inclusive. Duplicate rows
    are kept or dropped together. Other columns' names and nulls have no effect. Empty input returns no rows.
    """
    return filter_by_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null ids sort last, and a row hash breaks ties. Null and empty texts form one group, and long texts are not
    truncated. Other columns' names and nulls have no effect. Empty input returns no rows.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, and long texts are searched in full. Duplicate rows are kept or dropped together.
    Other columns' names and nulls have no effect. Empty input returns no rows.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document zero to two times with its original id.

    Null is treated as its own source. Null and empty texts count as zero words, and long texts are not truncated.
    Duplicate rows are separate documents. Other columns' names and nulls have no effect. Empty input returns no rows.
    """
    return mix_sources(docs, cycling_weights(MIX_WEIGHTS), MIX_SHARE, MIX_MAX_COPIES)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards and return each row's location, length and checksum.

    A null or empty text encodes to the end token alone, and long texts are not truncated. Null ids sort first, and a
    text hash breaks ties. Other columns are ignored. Empty input writes no shards.
    """
    return export_tokens(docs, shard_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is checkpointed as Parquet to ``<output_dir>/<stage>`` and read back, so losing an executor recomputes
    at most part of one stage. A stage's scratch tables are cleaned up after the write. Shards are written to
    ``<output_dir>/shards``.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is write_tokens:
            stage = partial(stage, shard_dir=f"{output_root}/shards")
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_root}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="new folder for each stage's result and the shards"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args()
    result_df = run(build_session(args.master), args.data_dir, args.output_dir)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
