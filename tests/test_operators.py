"""Test generic operators against pure Python reference results, with hot keys large enough to be split."""

import random
from collections import Counter, defaultdict
from contextlib import ExitStack
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when, xxhash64

from tallyhouse.operators import basket_graph, itemsets
from tallyhouse.operators.basket_graph import BasketGraph
from tallyhouse.operators.baskets import MAX_SMALL_BASKET_SIZE, Baskets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import (
    SLICE_COLUMN,
    RangeSlices,
    max_before,
    previous_row,
    scan,
    sum_before,
    with_row_number,
)
from tallyhouse.operators.quantiles import values_at_ranks
from tallyhouse.operators.ranking import get_latest_records, keep_last_by_key
from tallyhouse.session import setting
from tests.support import (
    assert_same_rows,
    create_dataframe,
    in_order,
    collect_sorted_rows,
)

KEYED_SCHEMA = "seq bigint, key string, value bigint"
LINE_ITEM_SCHEMA = "seq bigint, visit bigint, owner bigint, item bigint"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(2)
    return [
        (
            seq * 7,
            rng.choice(["hot", None, str(rng.randrange(900))]),
            rng.choice([None, 0, rng.randrange(-99, 99)]),
        )
        for seq in range(18_000)
    ]


def test_deduplication_keeps_entire_latest_record(spark):
    df = create_dataframe(
        spark,
        "seq bigint, id string, name string",
        [(9, "a", None), (2, "a", "old"), (5, None, "lost")],
    )
    assert collect_sorted_rows(get_latest_records(df)) == [(9, "a", None)]
    assert collect_sorted_rows(keep_last_by_key(df)) == [
        (5, None, "lost"),
        (9, "a", None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_too_large_to_broadcast_uses_skew_join(spark, how):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    join_key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    fact_df = spark.range(90_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("seq")
    )
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(setting(spark, name, value))
        result_df = join_dimension(
            fact_df, keep_last_by_key(fact_df, "key").toDF("key", "last"), "key", how
        ).agg(F.max(F.hash("*")))
        result_df.collect()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_split_into_small_slices(spark, skewed):
    df = create_dataframe(spark, KEYED_SCHEMA, skewed)
    slice_sizes_df = (
        RangeSlices(df, ["key"], ["seq"]).label(df).groupBy("key", SLICE_COLUMN).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < len(skewed) / 10


def test_running_aggregates_carry_across_slices(spark, skewed):
    expected = []
    running_sum = Counter()
    running_max = {}
    previous = {}
    for seq, key, value in skewed:
        expected.append(
            (seq, key, value, running_sum[key], running_max.get(key), previous.get(key))
        )
        previous[key] = (value,)
        if value is not None:
            running_sum[key] += value
            running_max[key] = max(value, running_max.get(key, value))
    value = col("value")
    aggregates = {
        "total": sum_before(value),
        "peak": max_before(value),
        "last": previous_row(value),
    }
    assert (
        collect_sorted_rows(
            scan(
                create_dataframe(spark, KEYED_SCHEMA, skewed),
                ["key"],
                ["seq"],
                **aggregates,
            )
        )
        == expected
    )


def test_global_row_number_with_ties(spark, skewed):
    rows = [row for row in skewed if row[2] is not None]
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])), 1)
    ]
    assert collect_sorted_rows(
        with_row_number(
            create_dataframe(spark, KEYED_SCHEMA, rows), [-col("value"), "seq"]
        )
    ) == in_order(expected)


def test_values_at_ranks(spark, skewed):
    groups = defaultdict(list)
    for seq, key, _ in skewed:
        groups[key].append(seq)
    ranks = {"middle": lambda n: ceil(n / 2), "top": lambda n: n}
    expected = [
        (key, values[(len(values) - 1) // 2], values[-1])
        for key, values in groups.items()
    ]
    assert collect_sorted_rows(
        values_at_ranks(
            create_dataframe(spark, KEYED_SCHEMA, skewed), ["key"], "seq", **ranks
        )
    ) == in_order(expected)


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(1000), 1000)
    star = [(2000, leaf) for leaf in range(2001, 3000)]
    edges = [*zip(chain, chain[1:]), *star, (-1, -2), (-2, -3), (-3, -1), (-9, -9)]
    components = defaultdict(list)
    for node, label in collect_sorted_rows(
        connected_components(create_dataframe(spark, "a bigint, b bigint", edges))
    ):
        components[label].append(node)
    assert sorted(components.values()) == [
        [-3, -2, -1],
        list(range(1000)),
        list(range(2000, 3000)),
    ]


def build_baskets(spark, baskets):
    rows = [
        (basket_id, basket_id, owner, item)
        for basket_id, (owner, items) in enumerate(baskets)
        for item in items
    ]
    return Baskets.gather(create_dataframe(spark, LINE_ITEM_SCHEMA, rows), ["visit"])


@pytest.fixture(scope="module")
def baskets():
    """Return (owner, items) pairs: many small baskets and a few large ones, several with the same owner."""
    rng = random.Random(4)
    small = [
        (rng.randrange(40), rng.sample(range(14), rng.randint(1, 5)))
        for _ in range(150)
    ]
    large = [
        (
            owner,
            rng.sample(range(14), 6)
            + rng.sample(range(14, 400), MAX_SMALL_BASKET_SIZE + 5),
        )
        for owner in (0, 0, 0, 1, 2, 3, 50, 51)
    ]
    return [*small, *large, (60, [900, 901]), (61, [902])]


def test_frequent_itemsets_count_baskets_of_every_size(spark, baskets, monkeypatch):
    monkeypatch.setattr(itemsets, "PAIRS_PER_BLOCK", 100)
    extra_large_baskets = [
        (owner, [500, 501, 502, *range(owner * 40, owner * 40 + 40)])
        for owner in (90, 90, 91, 92)
    ]
    baskets = [*baskets, *extra_large_baskets]
    for size, itemsets_df in enumerate(
        find_frequent_itemsets(build_baskets(spark, baskets), 3), 2
    ):
        owners_by_itemset = defaultdict(list)
        for owner, items in baskets:
            frequent_items = [
                item
                for item in sorted(items)
                if len(
                    {
                        basket_owner
                        for basket_owner, basket_items in baskets
                        if item in basket_items
                    }
                )
                >= 3
            ]
            for itemset in combinations(frequent_items, size):
                owners_by_itemset[itemset].append(owner)
        expected = {
            itemset: (len(owners), len(set(owners)))
            for itemset, owners in owners_by_itemset.items()
            if len(set(owners)) >= 3
        }
        assert {
            tuple(row["items"]): (row.baskets, row.owners)
            for row in itemsets_df.collect()
        } == expected
    assert size > 3


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_count_baskets_of_every_size(spark, baskets, min_baskets):
    baskets = [
        *baskets,
        (70, [900, 901] * MAX_SMALL_BASKET_SIZE),
        (71, [900, 901, 3]),
        (72, [900, 3]),
        (73, range(901)),
    ]
    pair_counts = Counter(
        pair for _, items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    actual = (
        build_baskets(spark, baskets).frequent_pairs(min_baskets).toArrow().to_pydict()
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert sorted(zip(actual["a"], actual["b"], actual["baskets"])) == expected


def test_large_baskets_are_probed_without_pair_explosion(spark):
    large_baskets = [(owner, range(60_000)) for owner in (1, 2)]
    baskets = build_baskets(spark, [*large_baskets, (3, [5, 70]), (4, [8, 60_001])])
    assert [
        tuple(row) for row in next(find_frequent_itemsets(baskets, 3)).collect()
    ] == [([5, 70], 3, 3)]
    assert collect_sorted_rows(baskets.frequent_pairs(3)) == [(5, 70, 3)]


@pytest.mark.parametrize(
    "dense_page", [MAX_SMALL_BASKET_SIZE + 8, basket_graph.DENSE_PAGE]
)
def test_hub_representation_matches_explicit_edges(
    spark, baskets, monkeypatch, dense_page
):
    monkeypatch.setattr(basket_graph, "DENSE_PAGE", dense_page)
    baskets = [*baskets, (80, range(10, MAX_SMALL_BASKET_SIZE + 12))]
    weights = defaultdict(Counter)
    for _, items in baskets:
        for item, neighbour in permutations(items, 2):
            weights[item][neighbour] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(3):
        contributions = {item: scores[item] / weights[item].total() for item in weights}
        scores = {
            item: 0.15 / len(weights)
            + 0.85
            * sum(
                contributions[source] * weight for source, weight in neighbours.items()
            )
            for item, neighbours in weights.items()
        }
    graph = BasketGraph(build_baskets(spark, baskets))
    assert collect_sorted_rows(graph.degrees()) == in_order(
        (item, len(neighbours)) for item, neighbours in weights.items()
    )
    assert_same_rows(
        collect_sorted_rows(graph.page_rank(3, 0.85)), list(scores.items())
    )
