"""Market basket analysis. A basket is the set of products that one customer ordered on one day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, lit, size

from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.basket_graph import BasketGraph
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.joins import join_dimension, hint_shuffle_join
from tallyhouse.plans.report.sales import filter_dated_orders
from tallyhouse.registry import job
from tallyhouse.sources.tables import ORDERS, read_table


def filter_valid_purchases(orders: DataFrame) -> DataFrame:
    """Return order records with a customer, a product, a positive quantity and a valid date."""
    return (
        filter_dated_orders(orders)
        .dropna(subset=["customer_id", "product_id"])
        .filter(col("quantity") > 0)
    )


def build_daily_baskets(orders: DataFrame) -> Baskets:
    line_items = filter_valid_purchases(orders).withColumnsRenamed(
        {"customer_id": "owner", "product_id": "item"}
    )
    return Baskets.gather(line_items, ["order_day"])


def find_product_pairs(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence in each direction and lift."""
    baskets = build_daily_baskets(orders)
    pairs = baskets.frequent_pairs(min_baskets).withColumnsRenamed(
        {"a": "product_a", "b": "product_b"}
    )
    item_counts = summarise(baskets.members(), ["item"], baskets=count("*"))
    for side in "ab":
        pairs = join_dimension(
            pairs,
            item_counts.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
            "left",
        )
    return pairs.withColumns(
        {
            "confidence_ab": ratio("baskets", "baskets_a"),
            "confidence_ba": ratio("baskets", "baskets_b"),
            "lift": ratio("baskets", "baskets_a")
            * ratio(lit(baskets.total()), "baskets_b"),
        }
    )


def find_product_bundles(
    orders: DataFrame, min_customers: int = 5, min_size: int = 3
) -> DataFrame:
    """Return itemsets of ``min_size`` or more products bought together by at least ``min_customers`` customers."""
    baskets = build_daily_baskets(orders)
    eligible_baskets = Baskets(
        baskets.small.filter(size("items") >= min_size), baskets.large
    )
    bundles = union_all(
        *find_frequent_itemsets(eligible_baskets, min_customers)
    ).filter(size("items") >= min_size)
    return bundles.select(
        array_join(col("items").cast("array<string>"), ",").alias("product_set"),
        size("items").alias("set_size"),
        "baskets",
        col("owners").alias("customer_count"),
    )


def compute_centrality(
    orders: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree and weighted PageRank of every product that shares a basket with another."""
    graph = BasketGraph(build_daily_baskets(orders))
    scores = hint_shuffle_join(graph.page_rank(iterations, damping))
    return graph.degrees().join(scores, "item").withColumnRenamed("item", "product_id")


@job(
    "product_a bigint, product_b bigint, baskets bigint, confidence_ab double, confidence_ba double, lift double"
)
def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find pairs of products that customers order on the same day.

    ``confidence_ab`` is the fraction of baskets containing the first product that also contain the second, and
    ``confidence_ba`` is the reverse. ``lift`` is the ratio of observed to expected co-occurrence under independence.
    """
    return find_product_pairs(read_table(spark, data_dir, ORDERS), min_baskets)


@job("product_set string, set_size bigint, baskets bigint, customer_count bigint")
def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_customers: int = 5
) -> DataFrame:
    """Find frequent itemsets of three or more products that customers order together.

    ``product_set`` lists the comma-separated ids in ascending order. Repeat purchases by the same customer increase
    ``baskets`` but not ``customer_count``.
    """
    return find_product_bundles(read_table(spark, data_dir, ORDERS), min_customers)


@job("product_id bigint, neighbours bigint, score double")
def product_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph.

    Two products are ``neighbours`` if they share a basket. ``score`` is PageRank weighted by the number of baskets
    shared, and sums to 1.
    """
    return compute_centrality(read_table(spark, data_dir, ORDERS), iterations)
