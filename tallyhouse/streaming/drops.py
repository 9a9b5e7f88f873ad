"""Detect when a drop has received all five of its feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, greatest, size, when

from tallyhouse.operators.frames import matching_labels, summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.registry import job
from tallyhouse.sources.tables import FEED_FILES, FEED_TABLES
from tallyhouse.storage.store import Changes, Table
from tallyhouse.streaming.base import StreamJob


def compute_drop_progress(arrivals: DataFrame) -> DataFrame:
    """Return each drop's missing file kinds, or the time it first became complete. Also supports streaming input."""
    first_arrivals = {
        kind: F.min(when(col("kind") == kind, col("received_at")))
        for kind in sorted(FEED_TABLES)
    }
    missing_kinds = matching_labels(
        {kind: first_arrival.isNull() for kind, first_arrival in first_arrivals.items()}
    )
    return summarise(
        arrivals,
        ["drop_id"],
        files=count("*"),
        first_at=F.min("received_at"),
        missing_kinds=array_join(missing_kinds, ","),
        complete_at=when(size(missing_kinds) == 0, greatest(*first_arrivals.values())),
    )


class DropCompletion(StreamJob):
    """Tracks each drop's progress, and appends a drop to the ``ready`` table in the batch that completes it.

    Progress is a streaming aggregation. The arrivals table is only read by ``result``, never during a micro-batch.
    """

    ARRIVALS = Table("arrivals", "drop_id bigint, kind string, received_at timestamp")
    PROGRESS = Table(
        "progress",
        "drop_id bigint, files bigint, first_at timestamp, missing_kinds string, complete_at timestamp",
        key=("drop_id",),
    )
    READY = Table(
        "ready", "drop_id bigint, complete_at timestamp", searched_by="drop_id"
    )

    inputs = {FEED_FILES: ("file_id", "drop_id", "kind", "received_at")}
    tables = (ARRIVALS, PROGRESS, READY)
    output_mode = "update"

    def plan(self, feed_files: DataFrame) -> DataFrame:
        arrivals = feed_files.filter(col("kind").isin(*FEED_TABLES))
        return union_all(arrivals, compute_drop_progress(arrivals))

    def changes(self, batch_df: DataFrame) -> Changes:
        rows = self.detached(batch_df)
        is_arrival = col("kind").isNotNull()
        completed = rows.filter(col("complete_at").isNotNull())
        newly_ready = completed.join(
            self.store.read(self.READY, completed.select("drop_id")),
            "drop_id",
            "left_anti",
        )
        return {
            self.ARRIVALS: rows.filter(is_arrival),
            self.PROGRESS: rows.filter(~is_arrival),
            self.READY: newly_ready,
        }

    def result(self) -> DataFrame:
        progress = self.store.read(self.PROGRESS)
        arrivals = join_dimension(self.store.read(self.ARRIVALS), progress, "drop_id")
        late_file_count = count_if(col("received_at") > col("complete_at"))
        return summarise(arrivals, progress.columns, files_after=late_file_count)


@job(f"{DropCompletion.PROGRESS.columns}, files_after bigint")
def stream_drop_completion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream feed file arrivals and mark each drop as ready once all five file kinds have arrived.

    ``complete_at`` is the first arrival time of the last missing kind. ``files_after`` counts the files received
    later, which would make a report started at that time stale. File contents are not read.
    """
    return DropCompletion(spark, output_dir).replay(data_dir)
