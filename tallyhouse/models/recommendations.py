"""Product recommendations based on community detection.

Customers and products are clustered by label propagation on the purchase graph (Barber and Clark, 2009). Each
customer is recommended their community's top products, then overall best sellers, excluding past purchases. Every
step is linear in the number of purchases: there is no customer-product cross join and no product pairing.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    log,
    sequence,
    when,
)

from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.ranking import keep_first_by_key, top_k
from tallyhouse.plans.analytics.baskets import filter_valid_purchases
from tallyhouse.registry import job
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.tables import ORDERS, read_table
from tallyhouse.storage.scratch import materialize_table

TRAINING_CUTOFF_DATE = datetime.date(2025, 4, 1)
NUM_RECOMMENDATIONS = 10

# Ranking positions per page. Paging spreads one customer's lookups across tasks.
_PAGE_SIZE = 1024
# Added to best-seller positions so that they sort after all community recommendations.
_FALLBACK_OFFSET = 1 << 48


def detect_customer_communities(purchases: DataFrame, iterations: int = 3) -> DataFrame:
    """Assign each customer a ``community`` from their per-product purchase counts (``times``)."""
    purchase_count = col("times")
    totals = purchases.agg(
        F.sum(purchase_count).alias("times"),
        count_distinct("customer_id").alias("customers"),
    ).first()
    product_stats = summarise(
        purchases,
        ["product_id"],
        product_times=F.sum(purchase_count),
        buyers=count("*"),
    )
    purchases = materialize_table(
        join_dimension(purchases, product_stats, "product_id")
    )

    # Seed each customer's label with their highest TF-IDF product: one they buy often and few others buy.
    tf_idf = purchase_count * log(totals.customers / col("buyers"))
    customer_labels = keep_first_by_key(
        purchases, "customer_id", [-tf_idf, "product_id"]
    )
    customer_labels = customer_labels.select(
        "customer_id", col("product_id").alias("community")
    )
    for _ in range(iterations):
        # Label each product with the community that most exceeds its expected share, then relabel customers by vote.
        labelled = join_dimension(purchases, customer_labels, "customer_id")
        shares = summarise(
            labelled,
            ["product_id", "community"],
            share=F.sum(purchase_count) / F.max("product_times"),
        )
        expected_shares = summarise(
            labelled, ["community"], chance=F.sum(purchase_count) / lit(totals.times)
        )
        excess = join_dimension(shares, expected_shares, "community").withColumn(
            "excess", col("share") - col("chance")
        )
        product_labels = keep_first_by_key(
            excess, "product_id", [-col("excess"), "community"]
        )
        vote_weight = (purchase_count * col("excess")).cast("decimal(28,9)")
        votes = summarise(
            join_dimension(purchases, product_labels, "product_id"),
            ["customer_id", "community"],
            votes=F.sum(vote_weight),
        )
        customer_labels = materialize_table(
            keep_first_by_key(votes, "customer_id", [-col("votes"), "community"]).drop(
                "votes"
            )
        )
    return customer_labels


def recommend(
    orders: DataFrame,
    before: datetime.date = TRAINING_CUTOFF_DATE,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Rank the top ``k`` products bought only by others, for each customer with a purchase before the cutoff."""
    history = filter_valid_purchases(orders).filter(col("order_day") < before)
    purchases = materialize_table(
        summarise(history, ["customer_id", "product_id"], times=count("*"))
    )
    customer_labels = detect_customer_communities(purchases)

    # Every customer also belongs to the null community, which ranks the overall best sellers.
    memberships = customer_labels.withColumn(
        "community", explode(array("community", lit(None)))
    )
    buyer_counts = summarise(
        join_dimension(purchases, memberships, "customer_id"),
        ["community", "product_id"],
        buyers=count("*"),
    )
    buyer_counts = join_dimension(
        buyer_counts,
        summarise(purchases, ["product_id"], all_buyers=count("*")),
        "product_id",
    )
    rankings = with_row_number(
        buyer_counts, [-col("buyers"), -col("all_buyers"), "product_id"], ["community"]
    )

    # A customer's top k unpurchased products are within a ranking's first k + (products purchased) positions.
    depth, page_start = col("depth"), col("first")
    pages = (
        memberships.join(
            summarise(purchases, ["customer_id"], depth=count("*") + k), "customer_id"
        )
        .withColumn("first", explode(sequence(lit(1), depth, lit(_PAGE_SIZE))))
        .repartition(
            get_shuffle_partitions(orders.sparkSession), "customer_id", "first"
        )
    )
    positions = pages.withColumn(
        "pos", explode(sequence(page_start, least(page_start + _PAGE_SIZE - 1, depth)))
    )
    candidates = join_dimension(
        positions, rankings, ["community", "pos"], "left", match_nulls=True
    )
    sort_key = col("pos") + when(col("community").isNull(), _FALLBACK_OFFSET).otherwise(
        0
    )
    ranked = summarise(
        candidates,
        ["customer_id", "product_id"],
        standing=F.min(sort_key),
        listed=count("product_id"),
    )
    unpurchased = ranked.filter(col("listed") > 0).join(
        purchases, ["customer_id", "product_id"], "left_anti"
    )
    return top_k(unpurchased, k, ["standing"], ["customer_id"]).select(
        "customer_id", "pos", "product_id"
    )


@job("customer_id string, pos bigint, product_id bigint")
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    before: datetime.date = TRAINING_CUTOFF_DATE,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend products (ten by default) that each customer has not bought but similar customers have.

    Only purchases dated earlier than ``before`` are used, leaving later ones for evaluation. A customer gets fewer
    than ``k`` recommendations only if they have bought nearly every product.
    """
    return recommend(read_table(spark, data_dir, ORDERS), before, k)
