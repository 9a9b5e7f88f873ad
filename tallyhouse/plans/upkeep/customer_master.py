"""The customer master table: one row per customer ID, populated from its latest record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from tallyhouse.operators.frames import summarise
from tallyhouse.registry import job
from tallyhouse.sources.batches import DEFAULT_BATCHES, LOADED_RECORDS, load_batches
from tallyhouse.sources.tables import CUSTOMERS, SCHEMAS, read_table
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.store import Changes, Store, Table

MASTER = Table(
    "customers",
    "id string, name string, email string, address string, phone string, first_seq bigint, last_seq bigint, "
    "records bigint",
    key=("id",),
)
QUARANTINE = Table("quarantine", SCHEMAS[CUSTOMERS])
TABLES = (MASTER, QUARANTINE, LOADED_RECORDS)


def upsert_customers(store: Store, records: DataFrame) -> Changes:
    """Upsert one batch into the master table. Records are compared by ``seq``, so batches may arrive in any order."""
    merge_aggregations = {
        **{
            column: max_by(column, "last_seq")
            for column in ("name", "email", "address", "phone")
        },
        "first_seq": F.min("first_seq"),
        "last_seq": F.max("last_seq"),
        "records": F.sum("records"),
    }
    has_id = col("id").isNotNull()
    updates = records.filter(has_id).withColumns(
        {"first_seq": col("seq"), "last_seq": col("seq"), "records": lit(1)}
    )
    return {
        MASTER: store.merged(
            MASTER,
            summarise(updates, ["id"], **merge_aggregations),
            **merge_aggregations
        ),
        QUARANTINE: records.filter(~has_id),
    }


@job(MASTER.columns)
def customer_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the customer feed into the master table, quarantining records with a null ID.

    All attributes come from the customer's latest record, so a null overwrites the previous value. ``first_seq``,
    ``last_seq`` and ``records`` are aggregated over all records received for the ID.
    """
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "customer-master"), TABLES
    )
    load_batches(
        store, [read_table(spark, data_dir, CUSTOMERS)], upsert_customers, batches
    )
    return store.read(MASTER)
