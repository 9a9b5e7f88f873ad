"""Test shuffles, broadcasts and skew handling in PageRank iterations."""

import re

import pytest

from tallyhouse.operators import basket_graph
from tallyhouse.operators.baskets import MAX_SMALL_BASKET_SIZE, Baskets
from tallyhouse.storage.scratch import materialize_table
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows


def build_basket_graph(spark, baskets):
    line_items = [
        {"owner": owner, "item": item}
        for owner, items in enumerate(baskets)
        for item in items
    ]
    return basket_graph.BasketGraph(
        Baskets.gather(
            create_dataframe(
                spark, "seq bigint, owner bigint, item bigint", line_items
            ),
            [],
        )
    )


@pytest.mark.parametrize("size", [3, MAX_SMALL_BASKET_SIZE + 1])
def test_iterations_do_not_broadcast_or_shuffle_edges(spark, monkeypatch, capsys, size):
    def explain_and_materialize(scores_df):
        scores_df.explain()
        return materialize_table(scores_df)

    graph = build_basket_graph(spark, [[0, 1], [1, 100], range(size)])
    monkeypatch.setattr(basket_graph, "materialize_table", explain_and_materialize)
    graph.page_rank(2, 0.85).explain()
    plans = capsys.readouterr().out
    assert "Broadcast" not in plans
    assert plans.count("InMemoryTableScan") == 2
    assert not re.search(
        r"Exchange.*\n(.*(Filter|Project).*\n)*.*InMemoryTableScan", plans
    )


def test_splitting_high_degree_node_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(basket_graph, "EDGES_PER_PART", 3)
    leaves = range(1, 20)
    centre_score = leaf_score = 1 / 20
    for _ in range(5):
        centre_score, leaf_score = (
            0.15 / 20 + 0.85 * 19 * leaf_score,
            0.15 / 20 + 0.85 * centre_score / 19,
        )
    scores_df = build_basket_graph(spark, [[0, item] for item in leaves]).page_rank(
        5, 0.85
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        [(0, centre_score), *[(item, leaf_score) for item in leaves]],
    )
