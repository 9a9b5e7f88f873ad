"""Streaming carrier performance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.ranking import get_latest_records
from tallyhouse.plans.report.fulfilment import CLASS_COUNTS, classify_shipments
from tallyhouse.registry import job
from tallyhouse.sources.tables import SHIPMENTS
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import Changes, Table
from tallyhouse.streaming.base import StreamJob
from tallyhouse.streaming.memory import with_previous_state


class CarrierPerformance(StreamJob):
    """Counts each shipment once using its latest record. An update retracts the record it replaces.

    Records may arrive out of order. Each record with a null id counts as a separate shipment.
    """

    COUNTS = Table(
        "counts",
        "carrier string, total_shipments bigint, on_time_deliveries bigint, delayed_shipments bigint, "
        "undelivered_shipments bigint",
        key=("carrier",),
    )

    inputs = {SHIPMENTS: ("seq", "id", "carrier", "status", "late")}
    tables = (COUNTS,)

    def plan(self, shipments: DataFrame) -> DataFrame:
        state_columns = ["seq", "carrier", "shipment_class"]
        return with_previous_state(
            classify_shipments(shipments).select("id", *state_columns),
            "id",
            col("seq"),
            state_columns,
        )

    def changes(self, batch: DataFrame) -> Changes:
        records = self.detached(batch)
        deltas = union_all(
            union_all(
                get_latest_records(records), records.filter(col("id").isNull())
            ).withColumn("sign", lit(1)),
            records.filter("remembered").withColumn("sign", lit(-1)),
        )
        class_aggs = {
            column: F.sum(
                when(col("shipment_class") == shipment_class, col("sign")).otherwise(0)
            )
            for column, shipment_class in CLASS_COUNTS.items()
        }
        net_deltas = materialize(
            summarise(deltas, ["carrier"], total_shipments=F.sum("sign"), **class_aggs)
        )
        merge_aggs = {
            column: F.sum(column) for column in ("total_shipments", *CLASS_COUNTS)
        }
        return {self.COUNTS: self.store.merged(self.COUNTS, net_deltas, **merge_aggs)}

    def result(self) -> DataFrame:
        return self.store.read(self.COUNTS).filter(col("total_shipments") > 0)


@job(CarrierPerformance.COUNTS.columns)
def stream_carrier_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute running shipment counts per carrier based on each shipment's latest status.

    Unlike the batch report, this job counts a shipment once even if it has multiple records.
    """
    return CarrierPerformance(spark, output_dir).replay(data_dir)
