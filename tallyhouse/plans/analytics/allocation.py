"""Stock allocation for pending orders. Uses the latest record for each order, product and shipment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, max_by

from tallyhouse.functions.numbers import or_zero, widen_to_decimal
from tallyhouse.operators.frames import conform_to_schema, summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import count_before, scan, sum_before
from tallyhouse.operators.ranking import get_latest_records
from tallyhouse.plans.report.sales import catalog
from tallyhouse.registry import job
from tallyhouse.sources.tables import ORDERS, PRODUCTS, SHIPMENTS, read_tables
from tallyhouse.storage.scratch import materialize_table, resolve_output_folder
from tallyhouse.storage.versions import publish_tables

ALLOCATION_COLUMNS = "order_id string, product_id bigint, quantity bigint, queue_pos bigint, allocated bigint, backordered bigint"


def allocate_stock(
    orders: DataFrame, products: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Allocate stock to each pending order net of cumulative earlier demand, without iterating over the queue."""
    latest_aggs = {name: max_by(name, "seq") for name in ("product_id", "quantity")}
    latest_orders = summarise(
        orders.dropna(subset="id"),
        [col("id").alias("order_id")],
        first_seq=F.min("seq"),
        **latest_aggs,
    )
    shipped_ids = get_latest_records(shipments).select("order_id").distinct()
    pending = latest_orders.filter(col("quantity") > 0).join(
        shipped_ids, "order_id", "left_anti"
    )
    queues = scan(
        materialize_table(
            join_dimension(
                pending, catalog(products).select("product_id", "stock"), "product_id"
            )
        ),
        ["product_id"],
        ["first_seq"],
        orders_ahead=count_before(),
        units_ahead=sum_before(widen_to_decimal("quantity")),
    )
    allocated = least(
        greatest(or_zero("stock") - col("units_ahead"), lit(0)), "quantity"
    )
    allocation_exprs = {
        "queue_pos": col("orders_ahead") + 1,
        "allocated": allocated,
        "backordered": col("quantity") - allocated,
    }
    return conform_to_schema(queues.withColumns(allocation_exprs), ALLOCATION_COLUMNS)


@job(ALLOCATION_COLUMNS)
def stock_allocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate stock to unshipped orders on a FIFO basis, and write the pick list and backorders.

    An order is pending if it has a positive quantity, a known product and no matching shipment. Its first record
    sets its queue position, even if it is later amended. Null or negative stock is treated as zero. Each run
    publishes ``pick_list`` and ``backorders`` together, as a new version of ``allocation``.
    """
    allocation = materialize_table(
        allocate_stock(*read_tables(spark, data_dir, ORDERS, PRODUCTS, SHIPMENTS))
    )
    tables = {
        "pick_list": allocation.filter("allocated > 0"),
        "backorders": allocation.filter("backordered > 0"),
    }
    publish_tables(
        f"{resolve_output_folder(spark, output_dir, 'stock')}/allocation", **tables
    )
    return allocation
