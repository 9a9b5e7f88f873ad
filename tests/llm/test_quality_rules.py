"""Tests for the quality rules against a Python reference implementation. The texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.quality_rules import (
    BASE_MEASURES,
    QualityRule,
    apply_rules,
    filter_by_rules,
)
from tallyhouse.llm.queries import quality_verdicts
from tallyhouse.llm.tables import read_corpus
from tests.llm.support import (
    collect_multiset,
    edge_case_rows,
    plan_of,
    generate_text,
    make_table,
    with_conflicting_columns,
    split_words,
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(1)
    small_vocab_texts = [
        "".join(rng.choice("ab") + rng.choice("   \n") for _ in range(size))
        for size in range(70)
    ]
    rows = [
        *enumerate(
            [
                *small_vocab_texts,
                "a " * 8,
                "a " * 9,
                "a " * 50_000,
                "same\r\nsame\n \n \nsame",
            ]
        ),
        *edge_case_rows(),
    ]
    metrics_df = apply_rules(
        with_conflicting_columns(make_table(spark, "documents", rows))
    )
    expected = Counter((doc_id, *reference_metrics(text)) for doc_id, text in rows)
    assert (
        collect_multiset(metrics_df, "doc_id", *BASE_MEASURES, "base_failed")
        == expected
    )
    assert metrics_df.where("base_failed AND kept").isEmpty()


def test_base_thresholds_are_inclusive(spark):
    def make_text(n_words, n_repeated):
        words = [f"w{i}" for i in range(n_words - n_repeated)]
        return " ".join(words + words[:n_repeated])

    rows = enumerate(
        [make_text(19, 0), make_text(20, 0), make_text(60, 9), make_text(59, 9)]
    )
    result_df = apply_rules(make_table(spark, "documents", rows), rules=[])
    assert sorted(collect_multiset(result_df, "doc_id", "kept")) == list(
        enumerate([False, True, True, False])
    )


def test_each_rule_flags_only_its_own_violation(spark):
    valid_text = generate_text(0, 200)
    invalid_texts = {
        "symbols": valid_text.replace(".", " ###"),
        "capitals": re.sub(r"\w{4,}", lambda match: match[0].upper(), valid_text),
        "digits": re.sub("[klmrsbuo]", "7", valid_text),
        "stop_words": re.sub(r"\b\w{2,3}\b", "", valid_text),
        "word_length": re.sub(r"(\w{4,})", r"\1\1\1\1", valid_text),
        "repeated_lines": "\nmenu\n".join(
            valid_text.replace(" the", "\nthe").splitlines()
        ),
        "bullet_lines": "- " + valid_text.replace("\n", "\n • "),
        "ellipsis_lines": valid_text.replace(".", "..."),
    }
    results = (
        apply_rules(
            make_table(
                spark, "documents", enumerate([valid_text, *invalid_texts.values()])
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.broken_rules for row in results] == [
        [],
        *[[name] for name in invalid_texts],
    ]
    assert [row.kept for row in results] == [True] + [False] * len(invalid_texts)


def test_supports_custom_rules_and_stop_words(spark):
    docs_df = make_table(
        spark, "documents", [(1, generate_text(1)), (2, generate_text(1) + " Och")]
    )
    assert collect_multiset(
        filter_by_rules(
            docs_df, [QualityRule("swedish", "n_stop_words", low=1)], ["och"]
        ),
        "doc_id",
    ) == {(2,): 1}
    with pytest.raises(ValueError, match="n_emoji"):
        apply_rules(docs_df, [QualityRule("emoji", "n_emoji", high=0)])


def test_filter_leaves_rows_unchanged_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(make_table(spark, "documents", edge_case_rows()))
    assert collect_multiset(filter_by_rules(docs_df)) == {
        row: n
        for row, n in collect_multiset(docs_df).items()
        if len(split_words(row[1])) >= 20
    }
    assert (
        apply_rules(docs_df.limit(0)).isEmpty()
        and filter_by_rules(docs_df.limit(0)).isEmpty()
    )


def test_rules_use_single_projection_and_split_text_once(spark, sample_dir):
    docs_df = read_corpus(spark, sample_dir, "documents")
    for plan in map(plan_of, [apply_rules(docs_df), filter_by_rules(docs_df)]):
        assert not re.search("Exchange|Generate|Python|Arrow|Pandas", plan)
        assert plan.partition("FileScan")[0].count("words, regexp_extract_all") == 1


def test_rule_results_agree_with_sample_labels(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    docs = read_corpus(spark, sample_dir, "documents").collect()
    expected = Counter((doc.doc_id, *reference_metrics(doc.text)) for doc in docs)
    assert (
        collect_multiset(result_df, "doc_id", *BASE_MEASURES, "base_failed") == expected
    )
    labeled_df = result_df.where("n_words >= 20").join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(labeled_df, "quality", "kept")
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
