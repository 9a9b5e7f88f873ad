"""Top customer and top product rankings, refreshed incrementally as customers, products and orders arrive.

Rankings are computed from stored totals. Each batch applies only its deltas: new orders, earlier purchases by
newly arrived customers, and price adjustments to earlier purchases. Earlier purchases are looked up by
customer and by product, so no batch scans the full order history.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.numbers import line_amount, or_zero, widen_to_decimal
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import get_latest_records, top_k
from tallyhouse.plans.report.layout import SECTIONS
from tallyhouse.plans.report.sales import (
    TOP_K,
    get_top_products,
    catalog,
    ranking_order,
    with_customer_names,
    get_valid_sales,
)
from tallyhouse.registry import job
from tallyhouse.session import concurrently
from tallyhouse.sources.batches import LOADED_RECORDS, load_batches
from tallyhouse.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, read_tables
from tallyhouse.storage.scratch import materialize_table, resolve_output_folder
from tallyhouse.storage.store import Changes, Store, Table

CUSTOMER_NAMES = Table("customers", "seq bigint, id string, name string", key=("id",))
PRODUCT_PRICES = Table(
    "products", "seq bigint, id bigint, name string, price decimal(18,2)", key=("id",)
)
# Quantity and first order seq per customer, product and batch, stored in two sort orders.
_PURCHASE_COLUMNS = (
    "seq bigint, customer_id string, product_id bigint, quantity decimal(29,0)"
)
PURCHASES_BY_CUSTOMER = Table(
    "purchases_by_customer", _PURCHASE_COLUMNS, searched_by="customer_id"
)
PURCHASES_BY_PRODUCT = Table(
    "purchases_by_product", _PURCHASE_COLUMNS, searched_by="product_id"
)
# Total amount and count of priced purchases per customer, including unknown customers.
SPEND = Table(
    "spend",
    "customer_id string, amount decimal(38,2), priced bigint",
    key=("customer_id",),
)
# Units sold to known customers and the seq of the first such purchase, per product, including unknown products.
UNITS = Table(
    "units",
    "product_id bigint, quantity decimal(38,0), seq bigint",
    key=("product_id",),
)
RANKINGS = Table(
    "rankings",
    "batch bigint, section string, pos bigint, item string, name string, amount decimal(38,2)",
)
TABLES = (
    CUSTOMER_NAMES,
    PRODUCT_PRICES,
    PURCHASES_BY_CUSTOMER,
    PURCHASES_BY_PRODUCT,
    SPEND,
    UNITS,
    RANKINGS,
    LOADED_RECORDS,
)


def refresh_rankings(
    store: Store, customers: DataFrame, products: DataFrame, orders: DataFrame
) -> Changes:
    """Merge the next batch of each feed in ``seq`` order and update the cumulative rankings."""
    purchase_key = ["customer_id", "product_id"]
    complete_orders = orders.dropna(subset=[*purchase_key, "quantity"])
    purchases = summarise(
        complete_orders,
        purchase_key,
        seq=F.min("seq"),
        quantity=F.sum(widen_to_decimal("quantity")),
    )
    incoming = {
        CUSTOMER_NAMES: get_latest_records(customers),
        PRODUCT_PRICES: get_latest_records(products),
        PURCHASES_BY_CUSTOMER: purchases,
    }
    customers, products, staged_purchases = concurrently(
        store.spark, lambda table: store.stage(table, incoming[table]), incoming
    )
    # Reading without a key skips deduplication. The joins select the latest record per id anyway.
    names, prices = (
        store.read(replace(table, key=()), with_staged=True)
        for table in (CUSTOMER_NAMES, PRODUCT_PRICES)
    )
    totals = [
        _update_spend(store, get_valid_sales(staged_purchases, prices), products),
        _update_units(store, with_customer_names(staged_purchases, names), customers),
    ]
    spend, units = concurrently(store.spark, materialize_table, totals)

    rankings = {
        "customers": _top_spenders(store, spend, names, prices),
        "products": get_top_products(units, prices),
    }
    entries = [
        SECTIONS[section].entries(ranking).withColumn("section", lit(section))
        for section, ranking in rankings.items()
    ]
    return {
        PURCHASES_BY_PRODUCT: staged_purchases,
        SPEND: spend.filter("changed"),
        UNITS: units.filter("changed"),
        RANKINGS: union_all(*entries).withColumn("batch", lit(len(store.batches) + 1)),
    }


def _update_spend(store: Store, sales: DataFrame, products: DataFrame) -> DataFrame:
    price = col("price")
    old_price = col("old_price")
    old_prices = store.read(PRODUCT_PRICES).select(
        col("id").alias("product_id"), price.alias("old_price")
    )
    price_changes = (
        catalog(products)
        .join(old_prices, "product_id", "left")
        .filter(~price.eqNullSafe(old_price))
    )
    price_changes = materialize_table(price_changes)
    adjustments = join_dimension(
        store.read(PURCHASES_BY_PRODUCT, price_changes.select("product_id")),
        price_changes,
        "product_id",
    ).withColumns(
        {
            "amount": line_amount(price=or_zero(price) - or_zero(old_price)),
            "priced": price.isNotNull().cast("int") - old_price.isNotNull().cast("int"),
        }
    )
    deltas = union_all(sales.withColumn("priced", lit(1)), adjustments)
    return _merge_totals(
        store, SPEND, deltas, amount=F.sum("amount"), priced=F.sum("priced")
    )


def _update_units(
    store: Store, known_customer_purchases: DataFrame, customers: DataFrame
) -> DataFrame:
    new_customers = customers.join(
        store.read(CUSTOMER_NAMES), "id", "left_anti"
    ).select(col("id").alias("customer_id"))
    deltas = union_all(
        known_customer_purchases,
        store.read(PURCHASES_BY_CUSTOMER, materialize_table(new_customers)),
    )
    return _merge_totals(
        store, UNITS, deltas, quantity=F.sum("quantity"), seq=F.min("seq")
    )


def _merge_totals(
    store: Store, table: Table, deltas: DataFrame, **aggregations: Column
) -> DataFrame:
    """Return all of a table's totals with the deltas applied, flagging the affected rows as ``changed``."""
    combined = union_all(store.read(table), deltas.withColumn("is_new", lit(True)))
    return summarise(combined, table.key, **aggregations, changed=count("is_new") > 0)


def _top_spenders(
    store: Store, spend: DataFrame, names: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the top spenders, breaking ties by earliest order. Purchases are looked up only for tied customers."""
    customer_spend = with_customer_names(
        spend.filter(col("priced") > 0), names
    ).withColumnRenamed("amount", "total_spent")
    total = col("total_spent")
    candidates = materialize_table(
        customer_spend.filter(total.isNotNull()).orderBy(total.desc()).limit(TOP_K + 1)
    )
    totals = [row.total_spent for row in candidates.collect()]
    tied_totals = {amount for amount in totals if totals.count(amount) > 1}
    if not tied_totals:
        return top_k(candidates, TOP_K, [total.desc()])
    if len(totals) > TOP_K and min(totals) in tied_totals:
        # The tie crosses the top-k cutoff, so any number of other customers may share that total.
        candidates = materialize_table(customer_spend.filter(total >= min(totals)))
    purchases = store.read(
        PURCHASES_BY_CUSTOMER,
        candidates.filter(total.isin(tied_totals)).select("customer_id"),
        with_staged=True,
    )
    first_orders = summarise(
        get_valid_sales(purchases, prices), ["customer_id"], first_seq=F.min("seq")
    )
    return top_k(
        candidates.join(first_orders, "customer_id", "left"),
        TOP_K,
        ranking_order("total_spent"),
    )


@job(
    "batch bigint, section string, pos bigint, item string, name string, amount double"
)
def incremental_report_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Return a snapshot of the top customers and top products after each batch.

    An order is included once both its customer and its product's price have arrived, and is always valued at
    the latest price. The final snapshot therefore matches the rankings in the business report.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir, "rankings"), TABLES)
    feeds = read_tables(spark, data_dir, CUSTOMERS, PRODUCTS, ORDERS)
    load_batches(store, feeds, refresh_rankings, batches, in_order=True)
    return store.read(RANKINGS)
