"""Tests for SimHash fingerprints and near-duplicate groups against a Python reference. The texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.pivots import PIVOTS, compute_pivot_distances, find_spanning_edges
from tallyhouse.llm.queries import near_duplicate_groups
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicates,
)
from tallyhouse.llm.tables import read_corpus
from tallyhouse.session import setting
from tests.llm.support import (
    collect_multiset,
    edge_case_rows,
    plan_of,
    generate_text,
    make_table,
    with_conflicting_columns,
    split_words,
)


def simhash(text, shingle_size=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_size]).encode(), 42
        )
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def find_connected_components(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: frozenset(component) for node, component in components.items()}


def find_near_duplicate_components(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )


def compute_expected_groups(rows):
    fingerprints = [simhash(text) for _, text in rows]
    components = find_near_duplicate_components(fingerprints, 2)
    min_doc_ids = {}
    for doc_id, bits in sorted(
        (row[0], bits) for row, bits in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(components[bits], doc_id)
    return [
        (doc_id, bits, min_doc_ids.get(components[bits]))
        for (doc_id, _), bits in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference(spark, length):
    rows = [*edge_case_rows(), (1, "a b c d"), (2, "A a A a A a b")]
    fingerprints_df = compute_fingerprints(make_table(spark, "documents", rows), length)
    assert collect_multiset(fingerprints_df, "doc_id", "fingerprint") == Counter(
        (doc_id, signed(simhash(text, length))) for doc_id, text in rows
    )


def test_pivot_distances_differ_by_at_most_hamming_distance():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    pivot_distances = compute_pivot_distances(fingerprints)
    assert pivot_distances[7].tolist() == [
        (int(fingerprints[7]) % 2**64 ^ pivot).bit_count() for pivot in PIVOTS.tolist()
    ]
    assert (
        np.abs(pivot_distances - compute_pivot_distances(fingerprints ^ 0b100001)).max()
        == 2
    )
    assert np.abs(pivot_distances[1:] - pivot_distances[:-1]).max(axis=1).min() > 2


@pytest.mark.parametrize(
    ("distance", "slice_rows"), [(0, 512), (1, 8), (2, 512), (2, 8), (3, 16)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(spark, distance, slice_rows):
    rng = random.Random(distance)

    def flip_random_bits(bits, positions, count):
        return bits ^ sum(1 << position for position in rng.sample(positions, count))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), range(64), rng.randint(0, 4))
        )
    fingerprints += [
        flip_random_bits(fingerprints[2], range(0, 64, 5), rng.randint(0, 7))
        for _ in range(400)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 97):
        edges_df = find_spanning_edges(
            make_table(spark, "fingerprint bigint", zip(map(signed, fingerprints))),
            distance,
            slice_rows,
        )
        actual = find_connected_components(
            fingerprints, [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
        )
    assert actual == find_near_duplicate_components(fingerprints, distance)


def test_dense_cluster_is_connected_with_bounded_edge_count(spark):
    edges = find_spanning_edges(
        spark.range(1024).toDF("fingerprint"), 2, slice_rows=1024
    ).collect()
    assert (
        len(edges) < 10 * 1024
        and len(set(find_connected_components(range(1024), edges).values())) == 1
    )


@pytest.fixture(scope="module")
def rows():
    original = generate_text("original", 1500)
    near_duplicates = [
        (doc_id, f"{original} edit{doc_id}") for doc_id in range(40, 10, -1)
    ]
    return [
        *near_duplicates,
        *[(doc_id, generate_text("copied").upper()) for doc_id in range(100, 400)],
        (None, original),
        *edge_case_rows(),
    ]


def test_edge_case_groups_match_reference(spark, rows):
    expected = Counter(
        (doc_id, signed(bits), min_doc_id)
        for doc_id, bits, min_doc_id in compute_expected_groups(rows)
    )
    assert (
        collect_multiset(
            find_near_duplicates(
                with_conflicting_columns(make_table(spark, "documents", rows))
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = with_conflicting_columns(make_table(spark, "documents", rows))
    deduplicated = collect_multiset(drop_near_duplicates(docs_df))
    representatives = {
        (doc_id, bits)
        for doc_id, bits, min_doc_id in compute_expected_groups(rows)
        if doc_id == min_doc_id
    }
    assert deduplicated <= collect_multiset(docs_df) and Counter(
        (row[0], simhash(row[1])) for row in deduplicated.elements()
    ) == Counter(representatives)


def test_texts_are_shuffled_once(spark, sample_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = plan_of(
            drop_near_duplicates(
                read_corpus(spark, sample_dir, "documents"), max_distance=0
            )
        )
    assert re.findall(r"hashpartitioning\((\S*key)#", plan) == ["key", "key"]


def test_empty_input_returns_no_groups(spark):
    docs_df = make_table(spark, "documents", [])
    assert (
        find_near_duplicates(docs_df).isEmpty()
        and drop_near_duplicates(docs_df).isEmpty()
    )


def test_sample_groups_match_reference(spark, sample_dir):
    expected = compute_expected_groups(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert any(doc_id != min_doc_id for doc_id, _, min_doc_id in expected)
    assert collect_multiset(near_duplicate_groups(spark, sample_dir)) == Counter(
        (doc_id, f"{bits:016x}", min_doc_id) for doc_id, bits, min_doc_id in expected
    )
