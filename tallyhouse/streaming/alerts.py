"""Alerts for functions with consecutive failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import max_before, scan
from tallyhouse.operators.ranking import keep_last_by_key, top_k
from tallyhouse.plans.telemetry.monitor import SUCCESS
from tallyhouse.plans.telemetry.run_log import parse_log
from tallyhouse.registry import job
from tallyhouse.sources.tables import LOG_LINES
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import Changes, Table
from tallyhouse.streaming.base import StreamJob


class FailureAlerts(StreamJob):
    """Emits one alert when a function reaches ``streak_length`` consecutive failures. A success resets the streak.

    Malformed and duplicate lines are skipped. Lines must arrive in ``seq`` order.
    """

    # The first ``streak_length`` failures since each function's last success, and the highest seq of those lines.
    STREAKS = Table(
        "streaks",
        "function string, failures array<struct<seq:bigint,status:string>>, last_seq bigint",
        key=("function",),
    )
    ALERTS = Table(
        "alerts",
        "alert_seq bigint, function_name string, first_seq bigint, status string",
    )

    inputs = {LOG_LINES: ("seq", "line")}
    tables = (STREAKS, ALERTS)
    output_mode = "update"
    in_order = True

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, streak_length: int = 3
    ):
        super().__init__(spark, output_dir)
        self._length = streak_length

    def plan(self, lines: DataFrame) -> DataFrame:
        valid_lines = parse_log(lines, ["function", "status"]).filter("valid")
        return summarise(
            valid_lines, ["line_digest", "function", "status"], seq=F.min("seq")
        )

    def changes(self, batch_df: DataFrame) -> Changes:
        lines = self.detached(batch_df)
        stored_streaks = self.store.read(
            self.STREAKS, lines.select("function").distinct()
        )
        # A duplicate of a line from an earlier batch is emitted with the original seq. If that still exceeds
        # ``last_seq``, it is an extra failure in a streak that already reached the threshold, and has no effect.
        joined = join_dimension(
            lines, stored_streaks.drop("failures"), "function", "left"
        )
        new_lines = joined.filter(
            col("last_seq").isNull() | (col("seq") > col("last_seq"))
        )
        streaks = materialize(
            self._streaks(
                materialize(new_lines.select("seq", "function", "status")),
                stored_streaks,
            )
        )
        first_failure = get("failures", 0)
        alert_failure = get("failures", self._length - 1)
        alerts = streaks.filter(col("grew") & alert_failure.isNotNull()).select(
            alert_failure["seq"].alias("alert_seq"),
            col("function").alias("function_name"),
            first_failure["seq"].alias("first_seq"),
            alert_failure["status"].alias("status"),
        )
        return {
            self.STREAKS: keep_last_by_key(streaks, "function", "streak"),
            self.ALERTS: alerts,
        }

    def result(self) -> DataFrame:
        return self.store.read(self.ALERTS)

    def _streaks(self, lines: DataFrame, stored_streaks: DataFrame) -> DataFrame:
        """Return each affected streak's ``failures`` up to the threshold, with ``grew`` set if it retained a new line.

        A streak is identified by the ``seq`` of the preceding success, or null if carried over from earlier batches.
        """
        is_failure = col("status") != SUCCESS
        success_seq = when(~is_failure, col("seq"))
        new_events = scan(lines, ["function"], ["seq"], streak=max_before(success_seq))
        new_events = new_events.withColumns(
            {"streak": greatest("streak", success_seq), "is_new": lit(True)}
        )
        events = union_all(
            stored_streaks.select("function", inline("failures")), new_events
        ).withColumn("failed", is_failure)
        return summarise(
            top_k(events, self._length, ["seq"], ["function", "streak", "failed"]),
            ["function", "streak"],
            failures=sort_array(
                collect_list(when(is_failure, struct("seq", "status")))
            ),
            grew=bool_or("is_new"),
            last_seq=F.max("seq"),
        )


@job(FailureAlerts.ALERTS.columns)
def stream_failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the run log and emit one alert whenever a function reaches three consecutive failures.

    Each alert contains the ``seq`` of the streak's first and third failures, and the status of the third.
    """
    return FailureAlerts(spark, output_dir).replay(data_dir)
