"""Helpers for running jobs on skewed tables and reading task metrics from the Spark event log.

Broadcast joins are disabled and Spark's size thresholds are lowered, so small tables get the same plans as large ones.
"""

import json
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import Window
from pyspark.sql.functions import lag

from tallyhouse.operators import thinning
from tallyhouse.operators.ordered import MIN_SLICE_ROWS
from tallyhouse.registry import all_jobs
from tallyhouse.session import build_session
from tallyhouse.sources.tables import ORDERS, READINGS, SCHEMAS, read_table, table_path

# Each column is set to its most frequent value in about a third of the rows, selected independently per column.
SKEWED_COLUMNS = {
    "shop_customers": ["id", "email"],
    "shop_products": ["id", "category"],
    "shop_orders": ["id", "customer_id", "product_id"],
    "shop_shipments": ["id", "order_id", "tracking"],
    "shop_returns": ["id", "order_id", "product_id"],
    "feed_files": ["drop_id"],
    "job_runs": ["function_name"],
    "run_readings": ["run_id"],
    "run_log_lines": ["line"],
}

SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    "spark.sql.files.openCostInBytes": "16k",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


class JobTrace(NamedTuple):
    """A job's physical ``plans`` and, for each of its ``stages``, the number of shuffle records read per task.

    ``totals`` holds the input record count (``read``) and the shuffle bytes written (``shuffled_bytes``).
    """

    plans: list[str]
    stages: list[list[int]]
    totals: Counter


def plain_window(spark, data_dir):
    """Build a baseline window query with no skew handling."""
    by_customer = Window.partitionBy("customer_id").orderBy("seq")
    return read_table(spark, data_dir, ORDERS).select(lag("quantity").over(by_customer))


def write_skewed_tables(data_dir, folder):
    folder.mkdir()
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view("source")
            query = f"SELECT * REPLACE ({', '.join(map(_skewed_column_sql, SKEWED_COLUMNS[table]))}) FROM source"
            if table == READINGS:
                query += " UNION ALL SELECT one.* FROM (FROM source ORDER BY seq LIMIT 1) one, range(80000)"
            connection.sql(query).write_parquet(
                table_path(folder, table), row_group_size=4096
            )
    return str(folder)


def trace_jobs(names, data_dir, scratch):
    """Run and trace the jobs in a dedicated SparkSession, which must be the only one in the process."""
    skewed_dir = write_skewed_tables(data_dir, Path(scratch, "tables"))
    log_dir = Path(scratch, "events")
    log_dir.mkdir()
    dir_settings = {
        "spark.eventLog.dir": str(log_dir),
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    }
    spark = build_session("local[8]", SETTINGS | dir_settings)
    spark.sparkContext.setLogLevel("OFF")
    thinning.MIN_SLICE_READINGS = MIN_SLICE_ROWS
    jobs = all_jobs() | {"plain_window": plain_window}

    def run_job(name):
        spark.sparkContext.setLocalProperty("job", name)
        jobs[name](spark, skewed_dir).write.format("noop").mode("append").save()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_job, names))
    spark.stop()
    return _read_traces(next(log_dir.glob("local-*")), names)


def _skewed_column_sql(column):
    most_frequent_sql = f"SELECT {column} FROM source GROUP BY 1 ORDER BY count({column}) DESC, 1 LIMIT 1"
    return f"if(md5_number(source::VARCHAR || '{column}') % 3 = 0, ({most_frequent_sql}), {column}) AS {column}"


def _read_traces(log_path, names):
    traces = {name: JobTrace([], [], Counter()) for name in names}
    plans = {}
    shuffle_reads_by_stage = defaultdict(list)
    totals = {}
    with log_path.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"].endswith("SQLExecutionStart"):
                plans[str(event["executionId"])] = event["physicalPlanDescription"]
            elif event["Event"] == "SparkListenerStageSubmitted":
                trace = traces[event["Properties"]["job"]]
                trace.stages.append(
                    shuffle_reads_by_stage[event["Stage Info"]["Stage ID"]]
                )
                totals[event["Stage Info"]["Stage ID"]] = trace.totals
                if plan := plans.pop(
                    event["Properties"].get("spark.sql.execution.id"), None
                ):
                    trace.plans.append(plan)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                shuffle_reads_by_stage[event["Stage ID"]].append(
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
                totals[event["Stage ID"]].update(
                    read=event["Task Metrics"]["Input Metrics"]["Records Read"],
                    shuffled_bytes=event["Task Metrics"]["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ],
                )
    return traces
