"""Strict reports for all drops in a single batch, using each drop's latest file of each kind.

The files are schemaless, so keys match only if both JSON type and value match, and numbers have arbitrary precision.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType

from tallyhouse.functions.decimal_text import decimal_text_desc
from tallyhouse.functions.json_values import (
    allow_duplicate_keys,
    as_text,
    preserve_number_precision,
    decode_match_key,
    match_key,
    as_decimal_text,
    parse_records,
    as_type,
)
from tallyhouse.functions.shipping import (
    DELAYED,
    ON_TIME,
    UNDELIVERED,
    late_flag,
    shipment_class,
)
from tallyhouse.operators.exact_sums import sum_exactly
from tallyhouse.operators.frames import (
    first_matching_label,
    alias_columns,
    summarise,
    union_all,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import keep_last_by_key
from tallyhouse.plans.report.fulfilment import count_class
from tallyhouse.plans.report.layout import ENTRY_COLUMNS, SECTIONS
from tallyhouse.plans.report.sales import TOP_K
from tallyhouse.registry import job
from tallyhouse.session import concurrently
from tallyhouse.sources.feeds import KEY_COLUMNS, NUMERIC_COLUMNS
from tallyhouse.sources.tables import FEED_FILES, FEED_TABLES, read_table
from tallyhouse.storage.scratch import (
    materialize,
    materialize_table,
    resolve_output_folder,
)
from tallyhouse.storage.versions import new_version

# The join or grouping key for each file kind.
_KEY_FIELDS = {kind: keys[0] for kind, keys in KEY_COLUMNS.items()}
_FIELDS = sorted(
    {
        *_KEY_FIELDS.values(),
        *NUMERIC_COLUMNS.values(),
        "product_id",
        "name",
        "status",
        "late",
    }
)


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file per drop and kind. Superseded files, usually few, are found without reading ``body``."""
    group_keys = ["drop_id", "kind"]
    metadata = files.select("file_id", *group_keys)
    latest_ids = summarise(metadata, group_keys, newest=F.max("file_id"))
    superseded = (
        join_dimension(metadata, latest_ids, group_keys)
        .filter(col("file_id") < col("newest"))
        .select("file_id")
    )
    latest_files = files.join(materialize_table(superseded), "file_id", "left_anti")
    # Parsing costs far more than a shuffle, so repartition if there are too few partitions to use every core.
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        latest_files.repartition(cores, "file_id")
        if metadata.rdd.getNumPartitions() < cores
        else latest_files
    )


def parse_drop_records(files: DataFrame) -> DataFrame:
    """Parse each drop's latest files into a common schema, materialized so that parsing runs only once.

    A file that is empty, not ``well_formed`` or of an unknown kind produces a single row with a null ``place``.
    """
    allow_duplicate_keys(files.sparkSession)
    body_to_parse = when(_is_kind(*FEED_TABLES), col("body")).otherwise("[]")
    latest_files = get_latest_files(files).withColumn("body", body_to_parse)
    records = (
        latest_files.withColumn(
            "records", parse_records(preserve_number_precision(col("body")), _FIELDS)
        )
        .withColumn("well_formed", col("records").isNotNull())
        .select(
            "drop_id",
            "kind",
            "well_formed",
            posexplode_outer("records").alias("place", "record"),
        )
        .withColumns(
            {
                "key": _field_by_kind(_KEY_FIELDS),
                "number": _field_by_kind(NUMERIC_COLUMNS),
            }
        )
    )
    record = col("record")
    columns = {
        "key": match_key(col("key")),
        "product_key": when(_is_kind("orders"), match_key(record["product_id"])),
        "name": as_text(record["name"]),
        "number": as_decimal_text(col("number")),
        "shipment_class": shipment_class(
            as_type(record["status"], StringType()), late_flag(to_json(record["late"]))
        ),
    }
    return materialize_table(
        records.select(
            "drop_id", "kind", "well_formed", "place", *alias_columns(columns)
        )
    )


def validate_drops(records: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Return each drop's ``verdict`` (its first failed check, or ``success``) and its ``records`` count."""
    is_record = col("place").isNotNull()
    is_number_null = col("number").isNull()
    file_checks = summarise(
        records,
        ["drop_id"],
        files=count_if(_is_kind(*FEED_TABLES) & (~is_record | (col("place") == 0))),
        well_formed=bool_and("well_formed"),
        records=count("place"),
        missing_id=bool_or(
            _is_kind("customers", "products") & is_record & col("key").isNull()
        ),
        bad_refund=bool_or(_is_kind("returns") & is_record & is_number_null),
    )
    order_checks = summarise(
        enriched_orders,
        ["drop_id"],
        unknown_key=bool_or(col("customer").isNull() | col("product").isNull()),
        bad_order=bool_or(is_number_null | col("product.number").isNull()),
    )
    has_all_files = col("files") == len(FEED_TABLES)
    error_conditions = {
        "missing_file": ~has_all_files,
        "malformed_file": ~col("well_formed"),
        "missing_id": col("missing_id"),
        "unknown_key": col("unknown_key"),
        "bad_number": col("bad_refund") | col("bad_order"),
    }
    return file_checks.join(order_checks, "drop_id", "left").select(
        "drop_id",
        first_matching_label(error_conditions, "success").alias("verdict"),
        when(has_all_files & col("well_formed"), col("records")).alias("records"),
    )


def build_drop_entries(records: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Build the four sections' entries for every drop, regardless of verdict. Totals are summed and ranked exactly."""
    sales_structs = array(
        struct(
            lit("customers").alias("section"), "key", col("customer.name").alias("name")
        ),
        struct(
            lit("products").alias("section"),
            col("product_key").alias("key"),
            col("product.name").alias("name"),
        ),
    )
    section = (
        when(_is_kind("shipments"), "carriers").otherwise("reasons").alias("section")
    )
    fulfilment = records.filter(
        _is_kind("shipments", "returns") & col("place").isNotNull()
    )
    line_items = union_all(
        enriched_orders.select(
            "drop_id",
            "place",
            "number",
            col("product.number").alias("factor"),
            inline(sales_structs),
        ),
        fulfilment.select(
            "drop_id",
            "place",
            "number",
            lit("1").alias("factor"),
            section,
            "key",
            "shipment_class",
        ),
    )

    is_ranking = col("section").isin("customers", "products")
    is_carrier = col("section") == "carriers"
    totals = sum_exactly(
        line_items,
        ["drop_id", "section", "key", "name"],
        {"amount": ["number", "factor"]},
        first_place=F.min("place"),
        total=when(~is_ranking, count("*")),
        **{
            name: when(is_carrier, count_class(name))
            for name in (ON_TIME, DELAYED, UNDELIVERED)
        },
    )
    # Each window partition is bounded by the record count of one file, which already fits in a single input value.
    section_window = Window.partitionBy("drop_id", "section").orderBy(
        *decimal_text_desc(when(is_ranking, col("amount"))), "first_place"
    )
    ranked = totals.withColumn("pos", row_number().over(section_window)).filter(
        ~is_ranking | (col("pos") <= TOP_K)
    )
    output_columns = {
        "item": decode_match_key(col("key")),
        "amount": col("amount").cast("double"),
    }
    return ranked.withColumns(output_columns).drop("key", "first_place")


def publish_drop_reports(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each successful drop's report as one JSON line under ``reports`` and return the report entries."""
    records = parse_drop_records(files)
    enriched_orders = materialize_table(enrich_orders(records))
    valid_drops = (
        validate_drops(records, enriched_orders)
        .filter(col("verdict") == "success")
        .select("drop_id")
    )
    valid_drops, entries = concurrently(
        files.sparkSession,
        materialize,
        [valid_drops, build_drop_entries(records, enriched_orders)],
    )

    def collect_section(name: str) -> Column:
        indexed_record = struct("pos", struct(*SECTIONS[name].record()).alias("record"))
        return sort_array(collect_list(when(col("section") == name, indexed_record)))[
            "record"
        ]

    section_columns = {
        section.title: collect_section(name) for name, section in SECTIONS.items()
    }
    reports = summarise(
        valid_drops.join(entries, "drop_id", "left"), ["drop_id"], **section_columns
    )
    with new_version(files.sparkSession, f"{output_dir}/reports") as folder:
        reports.write.option("ignoreNullFields", "false").json(folder)
    return entries.join(valid_drops, "drop_id", "left_semi")


def enrich_orders(records: DataFrame) -> DataFrame:
    """Left join orders to their latest ``customer`` and ``product`` records, each null if unmatched."""

    def build_dimension(kind: str, join_key: str, struct_name: str) -> DataFrame:
        latest = keep_last_by_key(
            records.filter(_is_kind(kind)), ["drop_id", "key"], "place"
        )
        return latest.select(
            "drop_id",
            col("key").alias(join_key),
            struct("name", "number").alias(struct_name),
        )

    orders = records.filter(_is_kind("orders") & col("place").isNotNull())
    orders = join_dimension(
        orders,
        build_dimension("customers", "key", "customer"),
        ["drop_id", "key"],
        "left",
    )
    return join_dimension(
        orders,
        build_dimension("products", "product_key", "product"),
        ["drop_id", "product_key"],
        "left",
    )


def _is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def _field_by_kind(fields: dict[str, str]) -> Column:
    return coalesce(
        *[when(_is_kind(kind), col("record")[field]) for kind, field in fields.items()]
    )


@job("drop_id bigint, verdict string, records bigint")
def drop_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each drop passes strict validation, with the reason if it fails.

    Checks apply in priority order: ``missing_file``, ``malformed_file``, ``missing_id`` (on a customer or
    product), ``unknown_key`` (on an order) and ``bad_number`` (a quantity, refund or required price that is not a
    JSON number). ``records`` is null unless all five files could be parsed.
    """
    records = parse_drop_records(read_table(spark, data_dir, FEED_FILES))
    return validate_drops(records, enrich_orders(records))


@job(f"drop_id bigint, {ENTRY_COLUMNS}")
def drop_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the strict report for every valid drop. A failed drop does not block the others.

    Each shop's report is one JSON line under ``reports``. Returns the entries in the same format as the business
    report, with the sections ``customers``, ``products``, ``carriers`` and ``reasons``.
    """
    folder = resolve_output_folder(spark, output_dir, "drop-reports")
    return publish_drop_reports(read_table(spark, data_dir, FEED_FILES), folder)
