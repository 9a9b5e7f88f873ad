"""Tests comparing seed search with brute-force n-gram matching. Benchmark items and documents are synthetic."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm import decontamination
from tallyhouse.llm.arrays import PUNCTUATION
from tallyhouse.llm.decontamination import (
    SeedSearchConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tallyhouse.llm.queries import benchmark_contamination
from tallyhouse.llm.tables import read_corpus
from tests.llm.support import (
    collect_multiset,
    edge_case_rows,
    generate_text,
    make_table,
    with_conflicting_columns,
    split_words,
)

BENCHMARK_ITEMS = [
    (1, generate_text("a", 13)),
    (2, generate_text("b", 40)),
    (3, generate_text("c", 8)),
    (4, generate_text("d", 6)),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [
    (7, BENCHMARK_ITEMS[1][1]),
    BENCHMARK_ITEMS[0],
    (None, generate_text("e", 14)),
]


def tokens(text):
    return [
        word
        for word in (word.strip(PUNCTUATION).lower() for word in split_words(text))
        if word
    ]


def replace_words(text, *positions):
    return " ".join(
        f"other{position}" if position in positions else word
        for position, word in enumerate(split_words(text))
    )


def brute_force_overlaps(rows, items):
    vocab = defaultdict(lambda: len(vocab))
    matches_by_window = defaultdict(list)
    for doc_id, text in set(rows):
        doc_tokens = np.array([vocab[word] for word in tokens(text)])
        for item_id, item_text in items:
            item_tokens = np.array([vocab[word] for word in tokens(item_text)])
            if 7 <= (window_size := min(13, len(item_tokens))) <= len(doc_tokens):
                substitutions = (
                    sliding_window_view(doc_tokens, window_size)[:, None]
                    != sliding_window_view(item_tokens, window_size)
                ).sum(axis=2)
                for doc_start, item_start in np.argwhere(
                    substitutions <= (2 if window_size == 13 else 0)
                ):
                    matches_by_window[
                        doc_id, text, doc_start, doc_start + window_size
                    ].append((item_id, substitutions[doc_start, item_start]))
    return Counter(
        (
            doc_id,
            start,
            end,
            min(
                (matched_id for matched_id, _ in matches if matched_id is not None),
                default=None,
            ),
            min(n for _, n in matches),
        )
        for (doc_id, _, start, end), matches in matches_by_window.items()
    )


@pytest.fixture(scope="module")
def rows():
    single_window_item, long_item, short_item, too_short_item = (
        text for _, text in BENCHMARK_ITEMS[:4]
    )
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"{generate_text(n, n % 9)} {replace_words(single_window_item, *positions)} {generate_text(-n, n % 5)}"
        for n, positions in enumerate(edits)
    ]
    texts += [
        "“" + long_item.upper().replace(" ", " — ") + "”",
        replace_words(long_item, *range(0, 40, 7)),
        f"{generate_text('filler', 30_000)} {long_item}",
        f"so {short_item} then",
        replace_words(short_item, 7),
        too_short_item,
        BENCHMARK_ITEMS[-1][1],
        " ".join(split_words(single_window_item)[:8]),
        " ".join(split_words(single_window_item)[8:]),
    ]
    return [
        *enumerate(texts),
        (None, long_item),
        (0, texts[0]),
        (0, generate_text("clean")),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_FILTER_BITS": 64}, {"CROWDED_CONTEXTS": 0}]
)
def test_seed_search_matches_brute_force(spark, rows, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(decontamination, name, value)
    docs = make_table(spark, "documents", rows, 1)
    benchmark = make_table(spark, "benchmark", BENCHMARK_ITEMS)
    actual = find_overlaps(
        with_conflicting_columns(docs), with_conflicting_columns(benchmark)
    )
    expected = brute_force_overlaps(rows, BENCHMARK_ITEMS)
    assert (
        collect_multiset(
            actual, "doc_id", "first_word", "end_word", "item_id", "substitutions"
        )
        == expected
    )
    assert len(expected) > 150


def test_finds_overlaps_when_many_items_share_a_prefix(spark):
    prefix = generate_text("opening", 9)
    items = [
        (item_id, f"{prefix} {generate_text(item_id, 4 * (item_id % 2) + 1)}")
        for item_id in range(150)
    ]
    rows = [
        (doc_id, f"{prefix} {replace_words(generate_text(doc_id, 5), doc_id % 7)}")
        for doc_id in range(130, 170)
    ]
    actual = find_overlaps(
        make_table(spark, "documents", rows), make_table(spark, "benchmark", items)
    )
    expected = brute_force_overlaps(rows, items)
    assert (
        expected
        and collect_multiset(
            actual, "doc_id", "first_word", "end_word", "item_id", "substitutions"
        )
        == expected
    )


def test_annotates_all_rows_and_drops_only_contaminated(spark, rows):
    docs = with_conflicting_columns(make_table(spark, "documents", rows))
    benchmark = make_table(spark, "benchmark", BENCHMARK_ITEMS)
    overlap_counts = {
        row: brute_force_overlaps([row], BENCHMARK_ITEMS).total() for row in rows
    }
    expected = Counter(
        (row[0], overlap_counts[row] > 0, overlap_counts[row]) for row in rows
    )
    assert (
        collect_multiset(
            flag_contaminated(docs, benchmark), "doc_id", "contaminated", "n_overlaps"
        )
        == expected
    )
    assert collect_multiset(drop_contaminated(docs, benchmark)) == {
        row: n
        for row, n in collect_multiset(docs).items()
        if not overlap_counts[row[:2]]
    }


def test_empty_tables(spark):
    docs = make_table(spark, "documents", BENCHMARK_ITEMS)
    benchmark = make_table(spark, "benchmark", BENCHMARK_ITEMS)
    assert collect_multiset(
        drop_contaminated(docs, benchmark.limit(0))
    ) == collect_multiset(docs)
    assert flag_contaminated(docs.limit(0), benchmark).isEmpty()


def test_rejects_seed_masks_that_could_miss_overlaps():
    SeedSearchConfig(8, 0, ("11111111",))
    with pytest.raises(ValueError, match="every overlap"):
        SeedSearchConfig(13, 2, ("1111111", "1110010111"))
    with pytest.raises(ValueError, match="window"):
        SeedSearchConfig(5, 0, ("111111",))


def test_flags_sample_documents_containing_benchmark_ngrams(spark, sample_dir):
    def extract_ngrams(text):
        words = tokens(text)
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item.text)
            for item in read_corpus(spark, sample_dir, "benchmark").collect()
        )
    )
    docs = read_corpus(spark, sample_dir, "documents").collect()
    expected = Counter(
        (doc.doc_id, bool(extract_ngrams(doc.text) & benchmark_ngrams)) for doc in docs
    )
    assert (
        collect_multiset(
            benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(flagged for _, flagged in expected)
