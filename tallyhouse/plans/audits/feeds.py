"""Duplicate records, spelling variants and column profiles of the five feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tallyhouse.functions.numbers import or_zero, sum_or_zero
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.functions.text import folded
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import previous_row, scan
from tallyhouse.registry import job
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.tables import FEED_TABLES
from tallyhouse.storage.scratch import materialize


def count_duplicates_and_revisions(feeds: Feeds) -> DataFrame:
    """Count the records in each feed that duplicate or revise the previous record with the same id."""
    records = union_all(
        *[
            _hash_records(feed).withColumn("table_name", lit(name))
            for name, feed in _feeds_with_table_names(feeds)
        ]
    )
    key_cols = ["id", "table_name"]
    with_previous = scan(
        records.filter(col("id").isNotNull()),
        key_cols,
        ["seq"],
        previous=previous_row("high", "low"),
    )
    is_duplicate = col("previous") == struct("high", "low")
    counts_by_id = summarise(
        with_previous,
        key_cols,
        records=count("*"),
        resends=count_if(is_duplicate),
        revisions=count_if(~is_duplicate),
    )
    null_id_counts = [
        summarise(
            feed.filter(col("id").isNull()),
            [],
            table_name=lit(name),
            null_ids=count("*"),
        )
        for name, feed in _feeds_with_table_names(feeds)
    ]
    return summarise(
        union_all(counts_by_id, *null_id_counts),
        ["table_name"],
        records=sum_or_zero("records") + F.sum("null_ids"),
        null_ids=F.sum("null_ids"),
        distinct_ids=count("id"),
        resends=sum_or_zero("resends"),
        revisions=sum_or_zero("revisions"),
        most_records=or_zero(F.max("records")),
    )


def find_label_variants(feeds: Feeds) -> DataFrame:
    """Find labels that differ only in case or whitespace, and pair each with its most frequent spelling."""

    def unpivot_labels(feed: DataFrame, *fields: str) -> DataFrame:
        return feed.unpivot("seq", list(fields), "field_name", "spelling").filter(
            col("spelling").isNotNull()
        )

    labels = union_all(
        unpivot_labels(feeds.shipments, "carrier", "status"),
        unpivot_labels(feeds.returns, "reason"),
        unpivot_labels(feeds.products, "category"),
    )
    spellings = summarise(
        labels, ["field_name", "spelling"], records=count("*"), first_seq=F.min("seq")
    )
    spellings = materialize(spellings.withColumn("folded", folded("spelling")))
    label_keys = ["field_name", "folded"]
    most_frequent = min_by("spelling", struct(-col("records"), "first_seq"))
    label_stats = summarise(
        spellings, label_keys, spellings=count("*"), usual_spelling=most_frequent
    )
    return join_dimension(
        spellings, label_stats.filter(col("spellings") > 1), label_keys
    )


def profile_columns(feed: DataFrame) -> DataFrame:
    """Compute null count, max string length and approximate distinct count per column (except ``seq``) in one pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("records"),
            count_if(col(name).isNull()).alias("null_count"),
            (F.max(length(name)) if dtype == "string" else lit(None).cast("int")).alias(
                "longest"
            ),
            hll_sketch_estimate(distinct_sketch(col(name))).alias("distinct_values"),
        )
        for name, dtype in feed.drop("seq").dtypes
    ]
    return feed.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _feeds_with_table_names(feeds: Feeds) -> list[tuple[str, DataFrame]]:
    return [(FEED_TABLES[kind], feed) for kind, feed in feeds._asdict().items()]


def _hash_records(feed: DataFrame) -> DataFrame:
    """Replace each record's payload with a 128-bit hash to avoid shuffling wide rows."""
    payload_cols = [col(name) for name in feed.drop("seq", "id").columns]
    hash_inputs = [*[column.isNull() for column in payload_cols], *payload_cols]
    hash_cols = [
        xxhash64(lit(name), *hash_inputs).alias(name) for name in ("high", "low")
    ]
    return feed.select("seq", col("id").cast("string"), *hash_cols)


@job(
    "table_name string, records bigint, null_ids bigint, distinct_ids bigint, resends bigint, revisions bigint, "
    "most_records bigint"
)
def repeated_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's duplicate and revised records, which the report either deduplicates or double-counts.

    Every record falls into exactly one category: null id, first record of its id, duplicate (resend) of the previous
    record, or revision. ``most_records`` is the maximum number of records for a single id.
    """
    return count_duplicates_and_revisions(Feeds.from_folder(spark, data_dir))


@job(
    "field_name string, spelling string, folded string, records bigint, usual_spelling string"
)
def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a carrier, status, reason or category that the report would group separately.

    Variants share the same ``folded`` value, normalised to lower case and single spaces. Each is listed with its
    record count and the most frequent variant, ``usual_spelling``, as the suggested correction.
    """
    return find_label_variants(Feeds.from_folder(spark, data_dir))


@job(
    "table_name string, column_name string, records bigint, null_count bigint, longest bigint, distinct_values bigint"
)
def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the five feeds for review before a report run.

    Only ``distinct_values`` is approximate. ``longest`` is the max length in characters, or null for non-string columns.
    """
    feeds = _feeds_with_table_names(Feeds.from_folder(spark, data_dir))
    return union_all(
        *[
            profile_columns(feed).withColumn("table_name", lit(name))
            for name, feed in feeds
        ]
    )
