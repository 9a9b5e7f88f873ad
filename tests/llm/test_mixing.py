"""Tests for source mixing: targets against a Python reference, and invariants of sampling rates and copy counts."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from tallyhouse.llm.mixing import cycling_weights, mix_sources, named_weights, plan_mix
from tallyhouse.llm.queries import source_mix
from tallyhouse.llm.tables import read_corpus
from tests.llm.support import (
    collect_multiset,
    edge_case_rows,
    plan_of,
    make_table,
    with_conflicting_columns,
    split_words,
)

WEIGHTS = cycling_weights([3, 1, 2])


def compute_expected_targets(sizes, weights, share, max_copies):
    targets, budget, remaining = {}, share * sum(sizes.values()), dict(weights)
    while remaining:
        allocations = {
            source: budget * weight / sum(remaining.values())
            for source, weight in remaining.items()
        }
        if not (
            capped := [
                source
                for source in remaining
                if allocations[source] > max_copies * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped:
            targets[source] = max_copies * sizes[source]
            budget -= targets[source]
            del remaining[source]
    return targets


def check_plan(plan, rows):
    sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = compute_expected_targets(
        sizes, zip(sorted_sources, cycle([3, 1, 2])), Fraction(3, 2), 2
    )
    for doc in plan:
        plan_by_source[doc.source].append(doc)
        assert (doc.source_size, doc.target) == (
            sizes[doc.source],
            pytest.approx(float(targets[doc.source])),
        )
        assert (
            doc.copies in (math.floor(doc.rate), math.ceil(doc.rate))
            and 0 <= doc.copies <= 2
        )
    assert Counter((doc.doc_id, doc.size) for doc in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, docs in plan_by_source.items():
        assert sum(doc.rate * doc.size for doc in docs) == pytest.approx(
            float(targets[source]), rel=2e-4
        )
        assert (
            abs(sum(doc.copies * doc.size for doc in docs) - targets[source])
            <= max(doc.size for doc in docs) / 2
        )
        tilts = [
            math.log(doc.rate) / doc.size
            for doc in docs
            if doc.size and 1e-200 < doc.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


@pytest.fixture(scope="module")
def rows():
    """Return skewed data: one source accounts for half of the rows, and one duplicated row for a quarter."""
    rng = random.Random(0)
    sources = ["hot"] * 20 + ["B", "a", "a", "", "\uffff", "😀", "😀", None, None]
    random_rows = [
        (doc_id, "w " * int(rng.lognormvariate(4, 1)), None, rng.choice(sources))
        for doc_id in range(3000)
    ]
    edge_cases = [(*row, None, "odd") for row in edge_case_rows(5000)]
    return [
        *random_rows,
        *[(7, "same again " * 9, None, "a")] * 1000,
        *edge_cases,
        (6000, None, None, "wordless"),
    ]


def test_exponentially_tilted_rates_meet_source_targets(spark, rows):
    plan_df = plan_mix(
        with_conflicting_columns(make_table(spark, "documents", rows)), WEIGHTS, 1.5
    )
    check_plan(plan_df.collect(), rows)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(plan_df))


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, rows):
    planned_copies = Counter()
    for row in plan_mix(
        make_table(spark, "documents", rows, 1), WEIGHTS, 1.5
    ).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    docs_df = with_conflicting_columns(make_table(spark, "documents", rows[::-1], 7))
    mixed_df = mix_sources(docs_df, WEIGHTS, 1.5)
    assert (
        mixed_df.columns == docs_df.columns
        and collect_multiset(mixed_df).keys() <= collect_multiset(docs_df).keys()
    )
    assert collect_multiset(mixed_df, "doc_id", "source") == planned_copies


def test_mean_copy_count_approximates_sampling_rate(spark):
    rows = [
        (doc_id, "w " * (10 + 30 * (doc_id % 2)), None, "only")
        for doc_id in range(4000)
    ]
    plan_df = plan_mix(make_table(spark, "documents", rows), WEIGHTS, 0.4, seed=5)
    for row in plan_df.groupBy("size").avg("rate", "copies").collect():
        assert row[2] == pytest.approx(row[1], abs=0.03)


@pytest.mark.parametrize("seed", [0, 1])
def test_short_documents_offset_rounding_error_of_long_document(spark, seed):
    """Rounding the long document to one or two copies would, on its own, miss the target by over 1,500 words."""
    rows = [
        (0, "w " * 5000, None, None),
        *[(doc_id, "w " * 10, None, None) for doc_id in range(1, 501)],
    ]
    plan = plan_mix(
        make_table(spark, "documents", rows), WEIGHTS, 1.3, seed=seed
    ).collect()
    assert sum(row.copies * row.size for row in plan) == 13_000
    assert all(
        row.copies in (math.floor(row.rate), math.ceil(row.rate)) for row in plan
    )


def test_texts_are_neither_shuffled_nor_sorted(spark, rows):
    mixed_df = mix_sources(make_table(spark, "documents", rows), WEIGHTS, 1.5)
    assert not re.search("partitioning|Sort|Window", plan_of(mixed_df))


def test_excludes_unweighted_sources_and_caps_targets_at_max_copies(spark):
    docs_df = make_table(
        spark,
        "documents",
        [(1, "a b", None, "x"), (2, "c " * 9, None, "y"), (3, "d", None, None)],
    )
    plan_df = plan_mix(docs_df, named_weights({"x": 1}), share=5, max_copies=3)
    assert sorted(collect_multiset(plan_df, "doc_id", "target", "copies")) == [
        (1, 6, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_table(spark, "documents", []), WEIGHTS).isEmpty()


def test_sample_mix_matches_reference(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    check_plan(plan, read_corpus(spark, sample_dir, "documents").collect())
    assert all(row.taken == row.copies * row.size for row in plan)
