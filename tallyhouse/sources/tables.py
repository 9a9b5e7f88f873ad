"""The input tables and their declared schemas.

In the five retail feeds ``seq`` is a record's unique sequence number (higher is later) and ``id`` is its business
key, which repeats when a record is resent or revised. All columns except ``seq`` are nullable.
"""

from pyspark.sql import DataFrame, SparkSession

CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
SHIPMENTS = "shop_shipments"
RETURNS = "shop_returns"
FEED_FILES = "feed_files"
RUNS = "job_runs"
READINGS = "run_readings"
LOG_LINES = "run_log_lines"

SCHEMAS = {
    CUSTOMERS: "seq bigint, id string, name string, email string, address string, phone string",
    PRODUCTS: "seq bigint, id bigint, name string, category string, price decimal(18,2), stock bigint",
    ORDERS: "seq bigint, id string, customer_id string, product_id bigint, quantity bigint, order_date string",
    SHIPMENTS: "seq bigint, id string, order_id string, carrier string, tracking string, status string, late string",
    RETURNS: "seq bigint, id string, order_id string, product_id bigint, reason string, refund decimal(18,2)",
    FEED_FILES: "file_id bigint, drop_id bigint, kind string, received_at timestamp, body string",
    RUNS: "run_id bigint, function_name string, started_at timestamp, ended_at timestamp, error_text string",
    READINGS: "seq bigint, run_id bigint, ts timestamp, cpu_pct double, rss_bytes bigint",
    LOG_LINES: "seq bigint, line string",
}

# The source table for each kind of retail feed.
FEED_TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "shipments": SHIPMENTS,
    "returns": RETURNS,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<table>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, **options
) -> DataFrame:
    """Read the folder ``<data_dir>/<table>.parquet`` as a streaming DataFrame."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**options)
        .parquet(table_path(data_dir, table))
    )
