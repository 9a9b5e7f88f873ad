"""Product catalogue upserts, with a change log of each record's outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tallyhouse.operators.frames import first_matching_label, union_all
from tallyhouse.operators.ordered import RangeSlices, previous_row
from tallyhouse.operators.ranking import get_latest_records
from tallyhouse.registry import job
from tallyhouse.sources.batches import DEFAULT_BATCHES, LOADED_RECORDS, load_batches
from tallyhouse.sources.tables import PRODUCTS, SCHEMAS, read_table
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.store import Changes, Store, Table

CATALOG = Table("catalog", SCHEMAS[PRODUCTS], key=("id",))
CHANGE_LOG = Table(
    "change_log",
    "seq bigint, id bigint, outcome string, old_price decimal(18,2), new_price decimal(18,2)",
)
TABLES = (CATALOG, CHANGE_LOG, LOADED_RECORDS)

_CONTENT_COLUMNS = ("name", "category", "price", "stock")


def upsert_products(store: Store, records: DataFrame) -> Changes:
    """Upsert the next batch in ``seq`` order, comparing each record with the previous record for the same id."""
    has_id = col("id").isNotNull()
    valid_records = records.filter(has_id)
    existing = store.read(CATALOG, valid_records.select("id").distinct())
    with_previous = RangeSlices(valid_records, ["id"], ["seq"]).scan(
        union_all(existing, valid_records.withColumn("is_new", lit(True))),
        previous=previous_row(*_CONTENT_COLUMNS),
    )
    previous = col("previous")
    outcome = first_matching_label(
        {
            "inserted": previous.isNull(),
            "unchanged": previous == struct(*_CONTENT_COLUMNS),
        },
        "updated",
    )
    change_log = union_all(
        with_previous.filter("is_new").withColumns(
            {"outcome": outcome, "old_price": previous["price"]}
        ),
        records.filter(~has_id).withColumn("outcome", lit("rejected")),
    )
    return {
        CATALOG: get_latest_records(records),
        CHANGE_LOG: change_log.withColumnRenamed("price", "new_price"),
    }


@job("seq bigint, id bigint, outcome string, old_price double, new_price double")
def product_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the product feed into the stored catalogue and return the change log.

    Each record is logged with its old and new price as ``inserted``, ``updated`` or ``unchanged`` relative to the
    product's previous record, or as ``rejected`` if it has no id.
    """
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "product-catalog"), TABLES
    )
    load_batches(
        store,
        [read_table(spark, data_dir, PRODUCTS)],
        upsert_products,
        batches,
        in_order=True,
    )
    return store.read(CHANGE_LOG)
