"""Schema drift detection based on the fields and types observed in feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    map_entries,
    struct,
    transform,
)

from tallyhouse.functions.json_values import (
    allow_duplicate_keys,
    json_type,
    parse_records,
)
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.registry import job
from tallyhouse.sources.tables import FEED_FILES, read_table
from tallyhouse.storage.scratch import materialize


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Compute the frequency and first-seen file of each top-level field and JSON type, per file kind."""
    allow_duplicate_keys(files.sparkSession)
    records = files.select(
        "kind", "file_id", explode(parse_records(col("body"))).alias("record")
    )
    fields = transform(
        map_entries("record"),
        lambda entry: struct(
            entry["key"].alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    # Append a null sentinel field to each record to get total record counts in the same pass.
    field_occurrences = records.select(
        "kind", "file_id", inline(concat(fields, array(lit(None))))
    )
    group_cols = ["kind", "field_name", "json_type"]
    field_stats = materialize(
        summarise(
            field_occurrences,
            group_cols,
            records=count("*"),
            files=count_distinct("file_id"),
            first_file_id=F.min("file_id"),
        )
    )
    is_sentinel = col("field_name").isNull()
    totals = field_stats.filter(is_sentinel).select(
        "kind", col("records").alias("all_records")
    )
    return join_dimension(field_stats.filter(~is_sentinel), totals, "kind").withColumn(
        "record_share", ratio("records", "all_records")
    )


@job(
    "kind string, field_name string, json_type string, records bigint, files bigint, first_file_id bigint, "
    "record_share double"
)
def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type seen in well-formed feed files, with the file where it first appeared.

    Superseded files are included. ``record_share`` is the fraction of a kind's records that have the field with that
    type, so a low value indicates that a supplier has changed its format.
    """
    return profile_json_fields(read_table(spark, data_dir, FEED_FILES))
