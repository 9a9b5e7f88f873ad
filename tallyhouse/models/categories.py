"""Naive Bayes imputation of missing product categories from product names and prices.

The model is a table of counts by token and category. Scoring is a join against that table, so it scales to any
number of tokens and categories.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    size,
)

from tallyhouse.functions.text import folded
from tallyhouse.models.saving import load_model_table, save_model
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import keep_first_by_key
from tallyhouse.plans.report.sales import catalog
from tallyhouse.registry import job
from tallyhouse.sources.tables import PRODUCTS, read_table
from tallyhouse.storage.scratch import materialize_table, resolve_output_folder

# Products whose id is divisible by this value are held out for evaluation.
HOLDOUT_MODULUS = 5

# Additive smoothing: the pseudocount added to every (token, category) pair.
SMOOTHING = 0.05


class CategoryModel(NamedTuple):
    """Naive Bayes model: product ``counts`` by token and category, and product and token totals in ``categories``."""

    counts: DataFrame
    categories: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit a model that predicts ``known_category`` from ``product_name`` and ``price``."""
        tokenized = examples.select(
            col("known_category").alias("category"), _product_tokens().alias("tokens")
        )
        exploded_tokens = tokenized.withColumn("token", explode("tokens"))
        counts = summarise(exploded_tokens, ["token", "category"], products=count("*"))
        categories = summarise(
            tokenized, ["category"], members=count("*"), tokens=F.sum(size("tokens"))
        )
        return cls(materialize_table(counts), materialize_table(categories))

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> Self:
        return cls(*[load_model_table(spark, output_dir, name) for name in cls._fields])

    def predict(self, products: DataFrame) -> DataFrame:
        """Add ``predicted_category``: the most likely category with a matching token, or else the majority class."""
        vocabulary = self.counts.select("token").distinct()
        majority_class = (
            self.categories.orderBy(desc("members"), "category")
            .select("category")
            .limit(1)
            .scalar()
        )
        tokens = products.select(
            "product_id",
            size(_product_tokens()).alias("length"),
            explode(_product_tokens()).alias("token"),
        )
        candidates = summarise(
            join_dimension(tokens, self.counts, "token", "left"),
            ["product_id", "length", "category"],
            evidence=F.sum(log1p(col("products") / SMOOTHING)),
        )
        unseen_log_prob = log(
            SMOOTHING / (col("tokens") + SMOOTHING * (vocabulary.count() + 1))
        )
        # Round so that floating-point summation order does not affect tie-breaking.
        score = F.round(
            log("members") + col("evidence") + col("length") * unseen_log_prob, 9
        )
        scored = join_dimension(
            candidates.dropna(subset="category"), self.categories, "category", "left"
        )
        top_candidates = keep_first_by_key(
            scored, "product_id", [score.desc(), "category"]
        )
        predictions = products.join(
            top_candidates.select("product_id", "category"), "product_id", "left"
        )
        return predictions.withColumn(
            "predicted_category", coalesce("category", majority_class)
        ).drop("category")


def _product_tokens() -> Column:
    """Return the distinct words in the product name, plus a log-scale price bucket token."""
    words = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    price_bucket = concat(lit("price band "), floor(log2("price")).cast("string"))
    return array_distinct(array_compact(array_append(words, price_bucket)))


def predict_categories(products: DataFrame, output_dir: str) -> DataFrame:
    """Train and save the model, then predict categories for holdout and uncategorized products."""
    examples = materialize_table(
        catalog(products).select(
            "product_id",
            "product_name",
            "price",
            folded("category").alias("known_category"),
        )
    )
    is_training = col("known_category").isNotNull() & (
        col("product_id") % HOLDOUT_MODULUS != 0
    )
    model = CategoryModel.fit(examples.filter(is_training))
    save_model(products.sparkSession, None, output_dir, **model._asdict())
    return model.predict(examples.filter(~is_training))


@job("product_id bigint, known_category string, predicted_category string")
def product_category_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on product names and prices, save it, and predict missing and held-out categories.

    Category matching ignores case and extra whitespace. Rows with a non-null ``known_category`` form the holdout
    set, so comparing it with ``predicted_category`` evaluates the model.
    """
    return predict_categories(
        read_table(spark, data_dir, PRODUCTS),
        resolve_output_folder(spark, output_dir, "categories"),
    )
