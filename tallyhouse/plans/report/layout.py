"""Schemas for the report document and the flat rows that represent its entries."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.exact_sums import is_string_column

ENTRY_COLUMNS = (
    "section string, pos bigint, item string, name string, amount double, total bigint, on_time bigint, "
    "delayed bigint, undelivered bigint"
)


class Section(NamedTuple):
    """A report section: its title in the document and a mapping from document fields to entry columns."""

    title: str
    fields: Mapping[str, str]

    def record(self) -> list[Column]:
        """Return the flat entry columns aliased to the document's field names."""
        return [col(column).alias(field) for field, column in self.fields.items()]

    def entries(self, records: DataFrame) -> DataFrame:
        """Convert ranked records with document field names to flat entries, casting decimal strings to double."""
        columns = [col(field).alias(column) for field, column in self.fields.items()]
        entries_df = records.select(lit(self.title).alias("section"), "pos", *columns)
        if "amount" in entries_df.columns and is_string_column(entries_df, "amount"):
            entries_df = entries_df.withColumn("amount", col("amount").cast("double"))
        return entries_df.withColumn("item", col("item").cast("string"))


# The section and field names that downstream consumers expect, in document order.
SECTIONS = {
    "customers": Section(
        "top_5_customers_by_total_spend",
        {"customer_id": "item", "customer_name": "name", "total_spent": "amount"},
    ),
    "products": Section(
        "top_5_products_by_revenue",
        {"product_id": "item", "product_name": "name", "total_revenue": "amount"},
    ),
    "carriers": Section(
        "shipping_performance_by_carrier",
        {
            "total_shipments": "total",
            "on_time_deliveries": "on_time",
            "delayed_shipments": "delayed",
            "carrier": "item",
            "undelivered_shipments": "undelivered",
        },
    ),
    "reasons": Section(
        "return_reason_analysis",
        {"reason": "item", "total_returns": "total", "total_refund_amount": "amount"},
    ),
}


def build_report_sections(entries: DataFrame) -> dict[str, DataFrame]:
    """Split flat report entries into the document's four sections, keyed by title."""
    return {
        section.title: entries.filter(col("section") == section.title).select(
            "pos", *section.record()
        )
        for section in SECTIONS.values()
    }
