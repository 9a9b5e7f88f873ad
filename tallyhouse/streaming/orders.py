"""Streaming jobs that deduplicate orders and match orders to shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, lit, struct

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import previous_row, scan
from tallyhouse.operators.ranking import keep_first_by_key
from tallyhouse.registry import job
from tallyhouse.sources.tables import ORDERS, SCHEMAS, SHIPMENTS
from tallyhouse.storage.scratch import materialize_table
from tallyhouse.storage.store import Changes, Table, with_deletions
from tallyhouse.streaming.base import StreamJob
from tallyhouse.streaming.memory import with_previous_state


class OrderDedup(StreamJob):
    """Drops consecutive duplicate records per order id, regardless of the time between them.

    Updates are kept, including those that revert to earlier values. Records must arrive in ``seq`` order.
    """

    CLEAN = Table("orders", SCHEMAS[ORDERS])
    CONTENT = ("customer_id", "product_id", "quantity", "order_date")

    inputs = {ORDERS: ("seq", "id", *CONTENT)}
    tables = (CLEAN,)
    in_order = True

    def plan(self, orders: DataFrame) -> DataFrame:
        return with_previous_state(orders, "id", col("seq"), ["seq", *self.CONTENT])

    def changes(self, batch: DataFrame) -> Changes:
        records = self.detached(batch)
        has_id = col("id").isNotNull()
        is_new = ~col("remembered")
        with_previous = scan(
            records.filter(has_id),
            ["id"],
            ["seq", is_new],
            previous=previous_row(*self.CONTENT),
        )
        deduplicated = with_previous.filter(
            is_new & ~col("previous").eqNullSafe(struct(*self.CONTENT))
        )
        return {self.CLEAN: union_all(deduplicated, records.filter(~has_id))}

    def result(self) -> DataFrame:
        return self.store.read(self.CLEAN)


class OrderShipmentMatch(StreamJob):
    """Joins each shipment record to the first record of its order, regardless of which side arrives first."""

    PLACED = Table("orders", "order_id string, order_seq bigint, customer_id string")
    # Buffers unmatched shipments. Each is deleted in the micro-batch in which its order arrives.
    WAITING = Table(
        "waiting",
        "order_id string, shipment_seq bigint, carrier string",
        key=("order_id", "shipment_seq"),
    )
    MATCHES = Table("matches", f"{PLACED.columns}, shipment_seq bigint, carrier string")

    inputs = {
        ORDERS: ("seq", "id", "customer_id"),
        SHIPMENTS: ("seq", "order_id", "carrier"),
    }
    tables = (PLACED, WAITING, MATCHES)
    in_order = True

    def plan(self, orders: DataFrame, shipments: DataFrame) -> DataFrame:
        orders = orders.filter(col("id").isNotNull()).withColumnsRenamed(
            {"seq": "order_seq", "id": "order_id"}
        )
        events = union_all(orders, shipments.withColumnRenamed("seq", "shipment_seq"))
        earliest_first = bitwise_not("order_seq")
        return with_previous_state(
            events,
            "order_id",
            earliest_first,
            ["order_seq", "customer_id"],
            report_unknown=True,
        )

    def changes(self, batch: DataFrame) -> Changes:
        records = self.detached(batch)
        is_from_state = col("remembered")
        has_order = col("order_seq").isNotNull()
        orders = records.filter(has_order).drop("shipment_seq", "carrier")
        first_orders = keep_first_by_key(
            orders, "order_id", [is_from_state.desc(), "order_seq"]
        )
        new_orders = self.store.stage(self.PLACED, first_orders.filter(~is_from_state))
        shipments = records.filter(col("shipment_seq").isNotNull()).select(
            "order_id", "shipment_seq", "carrier"
        )
        resolved_shipments = materialize_table(
            self.store.read(self.WAITING, new_orders.select("order_id"))
        )
        # The state store already reports which ids have no order, which avoids a lookup in the orders table.
        missing_order_ids = records.filter(is_from_state & ~has_order).select(
            "order_id", lit(True).alias("waits")
        )
        pending_shipments = join_dimension(
            shipments, materialize_table(missing_order_ids), "order_id", "left"
        ).filter("waits OR order_id IS NULL")
        known_orders = union_all(new_orders, orders.filter(is_from_state))
        return {
            self.WAITING: with_deletions(pending_shipments, resolved_shipments),
            self.MATCHES: join_dimension(
                union_all(shipments, resolved_shipments), known_orders, "order_id"
            ),
        }

    def result(self) -> DataFrame:
        """Return the current matches along with unmatched shipments and orders."""
        orders, pending_shipments, matches = (
            self.store.read(table) for table in self.tables
        )
        dfs_by_state = {
            "matched": matches,
            "no_order": pending_shipments,
            "unshipped": orders.join(
                matches.select("order_id").distinct(), "order_id", "left_anti"
            ),
        }
        return union_all(
            *[
                df.withColumn("match_state", lit(state))
                for state, df in dfs_by_state.items()
            ]
        )


@job(SCHEMAS[ORDERS])
def stream_order_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order stream.

    The first record per id, updates and records with a null id are emitted unchanged, each exactly once.
    """
    return OrderDedup(spark, output_dir).replay(data_dir)


@job(
    "order_seq bigint, shipment_seq bigint, order_id string, customer_id string, carrier string, match_state string"
)
def stream_order_shipment_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order and shipment streams, including unmatched records from both sides.

    ``match_state`` is ``matched`` or ``no_order`` for a shipment record, and ``unshipped`` for an order with no
    shipment. Unmatched records never expire.
    """
    return OrderShipmentMatch(spark, output_dir).replay(data_dir)
