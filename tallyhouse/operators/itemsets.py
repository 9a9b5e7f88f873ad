"""Frequent itemset mining, with support measured in distinct basket owners."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from tallyhouse.operators.baskets import PAIRS_PER_BLOCK, MAX_SMALL_BASKET_SIZE, Baskets
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import top_k
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize_table

_PAIR_COLUMNS = ["prefix", "a", "b"]


def find_frequent_itemsets(baskets: Baskets, min_owners: int) -> Iterator[DataFrame]:
    """Yield frequent pairs, then triples, and so on, as sorted ``items`` with ``baskets`` and ``owners`` counts.

    An itemset is frequent if it occurs in baskets of at least ``min_owners`` distinct owners. Candidates are built
    from two smaller frequent itemsets that share a basket and a prefix, so infrequent itemsets are never extended.
    Each size is computed lazily; the last DataFrame yielded is empty.
    """
    occurrences = baskets.members().select(
        array("item").alias("items"), "basket", "owner", "size"
    )
    frequent = _filter_by_support(occurrences, min_owners)
    while True:
        length = size("items")
        extensions = join_dimension(
            occurrences.filter(col("size") > length),
            frequent.select("items"),
            "items",
            "left_semi",
        )
        prefix = F.slice("items", 1, length - 1).alias("prefix")
        item = element_at("items", -1).alias("item")
        extensions = materialize_table(
            extensions.select(prefix, item, "basket", "owner", "size")
        )
        pairs = (
            _small_basket_pairs(extensions)
            if baskets.large is None
            else _candidate_pairs(extensions, min_owners)
        )
        occurrences = pairs.select(
            concat("prefix", array("a", "b")).alias("items"), "basket", "owner", "size"
        )
        frequent = materialize_table(_filter_by_support(occurrences, min_owners))
        yield frequent
        if frequent.isEmpty():
            return


def _filter_by_support(occurrences: DataFrame, min_owners: int) -> DataFrame:
    support = summarise(
        occurrences, ["items"], baskets=count("*"), owners=count_distinct("owner")
    )
    return support.filter(col("owners") >= min_owners)


def _small_basket_pairs(extensions: DataFrame) -> DataFrame:
    """Return item pairs ``a < b`` that extend the same prefix in the same small basket."""
    item_lists = summarise(
        extensions,
        ["prefix", "basket", "owner", "size"],
        items=sort_array(collect_list("item")),
    )
    exploded = item_lists.select("*", posexplode("items").alias("place", "a"))
    later_items = F.slice("items", col("place") + 2, size("items"))
    return exploded.withColumn("b", explode(later_items)).drop("items", "place")


def _candidate_pairs(extensions: DataFrame, min_owners: int) -> DataFrame:
    """Generate pairs like ``_small_basket_pairs``, covering every frequent pair without exploding large baskets.

    A frequent pair either occurs in a small basket or is frequent in the large baskets alone, where blockwise counting
    finds it. The large baskets are then probed for only those candidates, starting from the less frequent item.
    """
    is_large = col("size") > MAX_SMALL_BASKET_SIZE
    small_pairs = _small_basket_pairs(extensions.filter(~is_large))
    large = extensions.filter(is_large)
    if large.isEmpty():
        return small_pairs
    small_pairs = materialize_table(small_pairs)
    support = summarise(
        large, ["prefix", "item"], holders=count_distinct("owner"), places=count("*")
    )
    support = materialize_table(support)

    def join_support(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = join_dimension(
                pairs,
                support.toDF("prefix", side, f"holders_{side}", f"places_{side}"),
                ["prefix", side],
            )
        return pairs

    from_small = join_support(
        summarise(small_pairs, _PAIR_COLUMNS, owners=count_distinct("owner"))
    )
    viable_pairs = from_small.filter(
        col("owners") + least("holders_a", "holders_b") >= min_owners
    ).drop("owners")
    frequent_items = join_dimension(
        large,
        support.filter(col("holders") >= min_owners),
        ["prefix", "item"],
        "left_semi",
    )
    candidates = union_all(
        viable_pairs,
        join_support(_find_frequent_pairs_blockwise(frequent_items, min_owners)),
    ).distinct()

    probe_pair = when(col("places_a") <= col("places_b"), array("a", "b")).otherwise(
        array("b", "a")
    )
    probes = materialize_table(
        candidates.select(
            *_PAIR_COLUMNS, probe_pair[0].alias("item"), probe_pair[1].alias("partner")
        )
    )
    lookups = join_dimension(probes, large, ["prefix", "item"]).withColumn(
        "item", col("partner")
    )
    matches = join_dimension(
        lookups,
        large.select("prefix", "basket", "item"),
        ["prefix", "basket", "item"],
        "left_semi",
    )
    return union_all(small_pairs, materialize_table(matches.drop("item", "partner")))


def _find_frequent_pairs_blockwise(extensions: DataFrame, min_owners: int) -> DataFrame:
    """Return pairs that extend the same prefix in baskets of at least ``min_owners`` owners, emitting no other pairs.

    Each prefix's items are hashed into buckets, whose number scales with its pair count, and each pair of buckets forms
    a block. A basket contributes only its two item lists to a block. Small blocks are batched into one task.
    """

    def find_pairs_in_batch(table: pa.Table) -> pa.Table:
        table = table.sort_by("owner").combine_chunks()
        prefixes, owners = (
            table[name].chunk(0).dictionary_encode().indices.to_numpy()
            for name in ("label", "owner")
        )
        left_counts, right_counts = (
            pc.list_value_length(table[side]).to_numpy().astype(int)
            for side in ("left", "right")
        )
        items = [pc.list_flatten(table[side]).to_numpy() for side in ("left", "right")]
        left_codes, right_codes = (
            np.unique(
                np.column_stack([np.repeat(prefixes, counts), values]),
                axis=0,
                return_inverse=True,
            )[1]
            for counts, values in zip([left_counts, right_counts], items)
        )
        # Flatten the Cartesian product of each row's two lists, then sort by pair and owner.
        num_pairs = left_counts * right_counts
        row = np.repeat(np.arange(len(table)), num_pairs)
        left_offset, right_offset = np.divmod(
            np.arange(len(row)) - (num_pairs.cumsum() - num_pairs)[row],
            right_counts[row],
        )
        left = (left_counts.cumsum() - left_counts)[row] + left_offset
        right = (right_counts.cumsum() - right_counts)[row] + right_offset
        pair_codes = left_codes[left] * len(right_codes) + right_codes[right]
        order = np.argsort(pair_codes, kind="stable")
        is_new_pair = np.diff(pair_codes[order], prepend=-1) != 0
        is_new_owner = is_new_pair | (np.diff(owners[row[order]], prepend=-1) != 0)
        frequent_idx = order[is_new_pair][
            np.add.reduceat(is_new_owner, np.flatnonzero(is_new_pair), dtype=int)
            >= min_owners
        ]
        pair_items = np.sort(
            [items[0][left[frequent_idx]], items[1][right[frequent_idx]]], axis=0
        )
        return pa.table(
            {
                "prefix": table["prefix"].take(row[frequent_idx]),
                "a": pair_items[0],
                "b": pair_items[1],
            }
        )

    spark = extensions.sparkSession
    per_basket = summarise(
        extensions, ["prefix", "basket"], pairs=F.pow(count("*"), 2)
    ).filter(col("pairs") > 1)
    per_prefix = materialize_table(
        summarise(per_basket, ["prefix"], pairs=F.sum("pairs"))
    )
    if not (total_pairs := per_prefix.agg(F.sum("pairs")).first()[0]):
        return extensions.select("prefix", "item", "item").toDF(*_PAIR_COLUMNS).limit(0)
    bucket = pmod(
        xxhash64("item"), ceil(sqrt(4 * col("pairs") / PAIRS_PER_BLOCK))
    ).alias("group")
    keys = ["prefix", "basket", "owner"]
    item_lists = summarise(
        join_dimension(extensions, per_prefix, "prefix"),
        [*keys, bucket],
        items=collect_list("item"),
    )
    blocks = join_dimension(
        item_lists.toDF(*keys, "row", "left"),
        item_lists.toDF(*keys, "column", "right"),
        keys,
    )
    blocks = blocks.filter(col("row") <= col("column")).drop("basket").distinct()
    # Cap identical lists at min_owners owners; more cannot change which pairs meet the threshold.
    blocks = top_k(blocks, min_owners, ["owner"], ["prefix", "left", "right"])
    batch = pmod(
        xxhash64("prefix", "row", "column"),
        lit(math.ceil(total_pairs / PAIRS_PER_BLOCK)),
    )
    return (
        blocks.withColumns({"batch": batch, "label": col("prefix").cast("string")})
        .repartition(get_shuffle_partitions(spark), "batch")
        .groupBy("batch")
        .applyInArrow(find_pairs_in_batch, "prefix array<bigint>, a bigint, b bigint")
        .filter(col("a") < col("b"))
    )
