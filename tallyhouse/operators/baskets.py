"""Market baskets and item pair co-occurrence counts.

Small baskets are exploded into pairs directly, which produces a bounded number of rows per item. Large baskets, such
as a reseller's, would produce far too many, so their pairs are counted without exploding. No basket is dropped.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize_table

# Maximum number of line items in a small basket.
MAX_SMALL_BASKET_SIZE = 32

# Approximate number of large-basket pairs that one task counts at a time.
PAIRS_PER_BLOCK = 2_000_000


class Baskets(NamedTuple):
    """Baskets split by size, each with a ``basket`` ID and an ``owner``.

    ``small`` has one row per basket, with its sorted ``items``. ``large`` has one row per basket and ``item``, with
    the basket's ``size``, and is None if there are no large baskets.
    """

    small: DataFrame
    large: DataFrame | None

    @classmethod
    def gather(cls, lines: DataFrame, by: Sequence[str]) -> Self:
        """Group lines into baskets by ``owner`` and ``by``, deduplicating items. The basket ID is the minimum ``seq``."""
        basket_key = ["owner", *by]
        line_counts = summarise(
            lines, basket_key, basket=F.min("seq"), lines=count("*")
        )
        large_baskets = materialize_table(
            line_counts.where(col("lines") > MAX_SMALL_BASKET_SIZE)
        )
        small_lines = join_dimension(lines, large_baskets, basket_key, "left_anti")
        small_baskets = summarise(
            small_lines,
            basket_key,
            basket=F.min("seq"),
            items=sort_array(collect_set("item")),
        )
        small_baskets = materialize_table(small_baskets.drop(*by))
        if large_baskets.isEmpty():
            return cls(small_baskets, None)
        basket_items = (
            join_dimension(lines, large_baskets, basket_key)
            .select("basket", "owner", "item")
            .distinct()
        )
        sizes = summarise(basket_items, ["basket"], size=count("*"))
        return cls(
            small_baskets,
            materialize_table(join_dimension(basket_items, sizes, "basket")),
        )

    def members(self) -> DataFrame:
        """Return one row per basket and item for all baskets, with the same columns as ``large``."""
        small = self.small.select(
            "basket",
            "owner",
            size("items").alias("size"),
            explode("items").alias("item"),
        )
        return small if self.large is None else union_all(small, self.large)

    def total(self) -> int:
        return self.small.count() + (
            0 if self.large is None else self.large.select("basket").distinct().count()
        )

    def small_pairs(self) -> DataFrame:
        """Return item pairs ``a < b`` with the number of small ``baskets`` containing both."""
        exploded = self.small.select("items", posexplode("items").alias("place", "a"))
        later_items = F.slice("items", col("place") + 2, size("items"))
        return summarise(
            exploded.select("a", explode(later_items).alias("b")),
            ["a", "b"],
            baskets=count("*"),
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return item pairs ``a < b`` that co-occur in at least ``min_baskets`` ``baskets`` of any size."""
        pairs = self.small_pairs()
        if self.large is not None:
            pairs = _add_large_basket_counts(
                pairs, self.large.select("basket", "item"), min_baskets
            )
        return pairs.where(col("baskets") >= min_baskets)


def _add_large_basket_counts(
    pairs: DataFrame, basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add large-basket co-occurrence counts for the pairs that could be frequent.

    An item is flagged ``regular`` if it occurs in at least ``min_baskets`` large baskets. A pair with any other item
    can only be frequent if it also occurs in a small basket, so it is enough to probe that item's few large baskets
    for those pairs.
    """
    item_flags = materialize_table(
        summarise(basket_items, ["item"], regular=count("*") >= min_baskets)
    )
    basket_items = join_dimension(basket_items, item_flags, "item")
    for side in "ab":
        pairs = join_dimension(
            pairs, item_flags.toDF(side, f"{side}_regular"), side, "left"
        )
    pairs = materialize_table(
        pairs.withColumn("both", (col("a_regular") & col("b_regular")).eqNullSafe(True))
    )

    probe_pair = when(col("a_regular"), array("b", "a")).otherwise(array("a", "b"))
    probes = (
        pairs.where("NOT both")
        .dropna()
        .select("a", "b", probe_pair[0].alias("item"), probe_pair[1].alias("partner"))
    )
    lookups = join_dimension(
        probes, basket_items.where("NOT regular"), "item"
    ).withColumn("item", col("partner"))
    matches = join_dimension(
        lookups, basket_items.drop("regular"), ["basket", "item"], "left_semi"
    ).withColumn("baskets", lit(1))
    return union_all(
        summarise(
            union_all(pairs.where("NOT both"), matches),
            ["a", "b"],
            baskets=F.sum("baskets"),
        ),
        _count_pairs_in_blocks(
            basket_items.where("regular"), pairs.where("both"), min_baskets
        ),
    )


def _count_pairs_in_blocks(
    basket_items: DataFrame, pairs: DataFrame, min_baskets: int
) -> DataFrame:
    """Find frequent pairs in ``basket_items`` with a blocked sparse matrix product, adding the counts in ``pairs``.

    Items are hashed into buckets, and each pair of buckets forms a block. A basket contributes only its two item
    lists to a block, and the block returns only the pairs that meet the threshold.
    """

    def count_block(block: pd.DataFrame) -> pd.DataFrame:
        left_counts = block["left"].map(len).to_numpy()
        right_counts = block["right"].map(len).to_numpy()
        num_pairs = left_counts * right_counts
        left, left_items = pd.factorize(np.concatenate(block["left"]))
        right, right_items = pd.factorize(np.concatenate(block["right"]))
        # Flatten the Cartesian product of each row's two lists, then sum the counts by item pair.
        row = np.repeat(np.arange(len(block)), num_pairs)
        left_offset, right_offset = np.divmod(
            np.arange(len(row)) - (num_pairs.cumsum() - num_pairs)[row],
            right_counts[row],
        )
        left = left[(left_counts.cumsum() - left_counts)[row] + left_offset]
        right = right[(right_counts.cumsum() - right_counts)[row] + right_offset]
        totals = (
            pd.Series(block["baskets"].to_numpy()[row])
            .groupby(left * len(right_items) + right, sort=False)
            .sum()
        )
        totals = totals[totals >= min_baskets]
        left, right = np.divmod(totals.index.to_numpy(), len(right_items))
        return pd.DataFrame(
            {
                "left": left_items[left],
                "right": right_items[right],
                "baskets": totals.to_numpy(),
            }
        )

    total_pairs = (
        summarise(basket_items, ["basket"], pairs=F.pow(count("*"), 2))
        .agg(F.sum("pairs"))
        .first()[0]
        or 0
    )
    num_blocks = max(
        (total_pairs + pairs.count()) / PAIRS_PER_BLOCK,
        8 * get_shuffle_partitions(basket_items.sparkSession),
    )

    def bucket_item(item_col: str) -> Column:
        bucket = pmod(xxhash64(item_col), lit(math.ceil(math.sqrt(num_blocks))))
        return struct(bucket.alias("group"), col(item_col).alias("item"))

    # The bucket count scales with the baskets, so a list holds at most about sqrt(PAIRS_PER_BLOCK) items.
    item_lists = summarise(
        basket_items,
        ["basket", bucket_item("item")["group"]],
        items=collect_list("item"),
    )
    from_large = join_dimension(
        item_lists.toDF("basket", "row", "left"),
        item_lists.toDF("basket", "column", "right"),
        "basket",
    )
    low = least(bucket_item("a"), bucket_item("b"))
    high = greatest(bucket_item("a"), bucket_item("b"))
    from_small = pairs.select(
        low["group"], array(low["item"]), high["group"], array(high["item"]), "baskets"
    )
    pair_counts = (
        from_large.where(col("row") <= col("column"))
        .groupBy("row", "left", "column", "right")
        .agg(count("*").alias("baskets"))
        .union(from_small)
        .repartition(get_shuffle_partitions(basket_items.sparkSession), "row", "column")
        .groupBy("row", "column")
        .applyInPandas(count_block, "left bigint, right bigint, baskets bigint")
    )
    pair_cols = [
        least("left", "right").alias("a"),
        greatest("left", "right").alias("b"),
    ]
    return pair_counts.where(bucket_item("left") < bucket_item("right")).select(
        *pair_cols, "baskets"
    )
