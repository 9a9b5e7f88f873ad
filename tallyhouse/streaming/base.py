"""Base class for streaming jobs: exactly-once output, checkpoint recovery and replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.frames import select_ddl_columns
from tallyhouse.session import defaults
from tallyhouse.sources.batches import DEFAULT_BATCHES, iter_pending_batches
from tallyhouse.sources.tables import SCHEMAS, read_table, stream_table
from tallyhouse.storage.scratch import materialize_table, resolve_output_folder
from tallyhouse.storage.store import Changes, Store, Table

# Default to the RocksDB state store so state can exceed the heap. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that writes each micro-batch as one commit to a ``Store``.

    On restart, Spark retries the last incomplete micro-batch with the same batch ID. The store tracks
    committed IDs, so no batch is lost or applied twice.
    """

    # The columns read from each input table. The first column defines the arrival order.
    inputs: ClassVar[Mapping[str, Sequence[str]]]
    tables: ClassVar[Sequence[Table]]
    output_mode: ClassVar[str] = "append"
    # Whether the result depends on records arriving in that order.
    in_order: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = resolve_output_folder(spark, output_dir, "stream")
        self.store = Store(spark, self.output_dir, self.tables)

    @classmethod
    def for_folder(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> Self:
        """Create the job, loading any static tables it needs from ``data_dir``."""
        return cls(spark, output_dir)

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation from one stream per input table."""
        (stream,) = streams
        return stream

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Changes:
        """Return the rows to write to each table for one micro-batch of the plan's output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest commit."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on streams from any source. The default ``trigger`` processes available data and stops."""
        projected = [
            stream.select(*columns)
            for stream, columns in zip(streams, self.inputs.values(), strict=True)
        ]
        writer = (
            self.plan(*projected)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
        )
        # State partitions are never coalesced, so in local mode more partitions than cores only adds overhead.
        sc = self.spark.sparkContext
        local_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        with defaults(
            self.spark,
            _STATE_SETTINGS | (local_settings if sc.master.startswith("local") else {}),
        ):
            return writer.start()

    def follow(
        self, data_dir: str, files_per_batch: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query on Parquet files as they land in the input table directories, oldest first."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self.start(
            *[
                stream_table(self.spark, data_dir, table, **options)
                for table in self.inputs
            ],
            **trigger,
        )

    def replay(self, data_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
        """Replay stored tables through the job in arrival order, one batch at a time, and return the result.

        A rerun replays only the records that have not been ingested yet.
        """
        input_tables = [
            Table(table, select_ddl_columns(SCHEMAS[table], columns))
            for table, columns in self.inputs.items()
        ]
        input_store = Store(self.spark, f"{self.output_dir}/inbox", input_tables)
        order_columns = {
            table: col(self.inputs[table.name][0]) for table in input_tables
        }
        source_dfs = [
            read_table(self.spark, data_dir, table.name).withColumn(
                "seq", order_columns[table]
            )
            for table in input_tables
        ]
        ingested_seqs = [
            input_store.read(table).select(order_columns[table].alias("seq"))
            for table in input_tables
        ]
        query = self.start(
            *[input_store.read_stream(table) for table in input_tables],
            processingTime="0 seconds",
        )
        try:
            query.processAllAvailable()
            for batch_name, dfs in iter_pending_batches(
                input_store, source_dfs, ingested_seqs, batches, self.in_order
            ):
                input_store.apply(batch_name, partial(dict, zip(input_tables, dfs)))
                query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def detached(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a stateful micro-batch and rebind it to the job's session, since its own has AQE disabled."""
        return materialize_table(batch_df, self.spark)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store.apply(str(batch_id), lambda: self.changes(batch_df)):
            # Force evaluation of the skipped batch, because Spark's state store only advances when it is computed.
            batch_df.write.format("noop").mode("append").save()
