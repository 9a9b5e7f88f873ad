"""Product price history as a type 2 slowly changing dimension. The catalogue stores only the latest price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import sessionize, previous_row
from tallyhouse.registry import job
from tallyhouse.sources.batches import DEFAULT_BATCHES, LOADED_RECORDS, load_batches
from tallyhouse.sources.tables import PRODUCTS, read_table
from tallyhouse.storage.scratch import resolve_output_folder
from tallyhouse.storage.store import Changes, Store, Table

HISTORY = Table(
    "price_history",
    "product_id bigint, period_no bigint, price decimal(18,2), from_seq bigint, to_seq bigint, records bigint",
    key=("product_id", "period_no"),
)


def extend_history(store: Store, records: DataFrame) -> Changes:
    """Apply the next batch in ``seq`` order, extending each product's open period or closing it and adding new ones."""
    incoming = records.filter(col("id").isNotNull()).select(
        col("id").alias("product_id"),
        "price",
        col("seq").alias("from_seq"),
        lit(1).alias("records"),
    )
    open_periods = store.read(HISTORY, incoming.select("product_id").distinct()).filter(
        col("to_seq").isNull()
    )
    sessionized = sessionize(
        union_all(open_periods.select(*incoming.columns), incoming),
        ["product_id"],
        ["from_seq"],
        previous_row("price"),
        continues=lambda previous: previous == struct("price"),
    )
    period_ends = sessionized.filter(col("begins") & (col("stretch") > 1)).select(
        "product_id",
        (col("stretch") - 1).alias("stretch"),
        col("from_seq").alias("to_seq"),
    )
    periods = summarise(
        union_all(sessionized, period_ends),
        ["product_id", "stretch"],
        price=F.max("price"),
        from_seq=F.min("from_seq"),
        to_seq=F.max("to_seq"),
        records=F.sum("records"),
    )
    with_period_no = join_dimension(
        periods, open_periods.select("product_id", "period_no"), "product_id", "left"
    )
    return {
        HISTORY: with_period_no.withColumn(
            "period_no", coalesce("period_no", lit(1)) + col("stretch") - 1
        )
    }


@job(
    "product_id bigint, period_no bigint, price double, from_seq bigint, to_seq bigint, records bigint"
)
def product_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the stored price history from the product feed.

    A period groups a product's consecutive records with the same price, including null. It spans ``from_seq`` up to
    ``to_seq``, which is null for the open period.
    """
    store = Store(
        spark,
        resolve_output_folder(spark, output_dir, "price-history"),
        [HISTORY, LOADED_RECORDS],
    )
    load_batches(
        store,
        [read_table(spark, data_dir, PRODUCTS)],
        extend_history,
        batches,
        in_order=True,
    )
    return store.read(HISTORY)
