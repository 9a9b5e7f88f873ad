"""Tests for URL rules, word segmentation and naive Bayes against a Python reference. All URLs are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest

from tallyhouse.llm.queries import URL_RULES, url_verdicts
from tallyhouse.llm.segmentation import Unigrams
from tallyhouse.llm.tables import read_corpus
from tallyhouse.llm.url_filter import (
    BLOCKED_WORDS,
    UrlClassifier,
    UrlRule,
    classify_urls,
    label_by_keywords,
)
from tests.llm.support import collect_multiset, make_table, with_conflicting_columns

BAD = "casino poker lucky jackpot bonus pills cheap spin".split()
ALLOWED_WORDS = "garden school river museum recipe travel library choir".split()
NEUTRAL_WORDS = "best my the online world www test page".split()
LABELED_URL_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def unigrams(spark):
    return Unigrams.fit(
        make_table(
            spark,
            "text string",
            [(" ".join(BAD + ALLOWED_WORDS + NEUTRAL_WORDS),), (None,)],
        )
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlClassifier.fit(
        make_table(spark, LABELED_URL_SCHEMA, []),
        Unigrams.fit(make_table(spark, "text string", [])),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x?y://É.example.com/de/\nb://c#d": (
            "É.example.com",
            "/de/\nb://c",
            "example.com/de/",
            "block",
        ),
        "http://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        "file:///x": ("", "/x", None, "allow"),
        f"http://{'ab' * 5000}/{'c' * 9000}": (
            "ab" * 5000,
            "/" + "c" * 9000,
            None,
            "allow",
        ),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    classified_df = classify_urls(
        with_conflicting_columns(make_table(spark, "pages", rows)), URL_RULES, untrained
    )
    assert collect_multiset(classified_df) == Counter(
        (page_id, *cases[url], 0) for page_id, url in rows
    )


def test_handles_no_pages_no_rules_and_tied_rules(spark, untrained):
    pages_df = make_table(spark, "pages", [(1, "http://a.b/cd")])
    assert classify_urls(pages_df.limit(0), [], untrained).isEmpty()
    tied_rules = [UrlRule("block", "b", "/cd"), UrlRule("allow", "a.b")]
    assert collect_multiset(
        classify_urls(pages_df, tied_rules, untrained), "rule", "verdict"
    ) == {("b/cd", "block"): 1}


def test_segmentation_maximizes_likelihood(spark):
    rng = random.Random(0)
    counts = Counter(
        "".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)
    )
    names = ["".join(rng.choices("abcx", k=rng.randint(1, 10))) for _ in range(150)]

    def log_likelihood(words):
        return sum(
            math.log(counts[word] / 61 if word in counts else 1e-5 / 10 ** len(word))
            for word in words
        )

    def iter_segmentations(name):
        for split_mask in product([False, True], repeat=len(name) - 1):
            boundaries = [
                0,
                *(
                    position
                    for position, is_split in enumerate(split_mask, 1)
                    if is_split
                ),
                len(name),
            ]
            yield [name[start:end] for start, end in pairwise(boundaries)]

    model = Unigrams.fit(
        make_table(
            spark,
            "text string",
            [(f"{word.upper()}, 1",) for word in counts.elements()],
        )
    )
    actual = model.segment(make_table(spark, "name string", zip(names))).collect()
    assert sorted(name for name, _ in actual) == sorted(set(names))
    for name, words in actual:
        assert "".join(words) == name and log_likelihood(words) == pytest.approx(
            max(map(log_likelihood, iter_segmentations(name)))
        )


def test_log_odds_match_naive_bayes(spark, unigrams):
    examples = [
        ("x://luckycasino/spin", True),
        ("x://casino", True),
        ("x://lucky-garden/", False),
        ("x://spin", None),
    ]
    classifier = UrlClassifier.fit(
        make_table(
            spark, LABELED_URL_SCHEMA, [*examples, (None, False), (None, False)]
        ),
        unigrams,
    )

    def compute_weight(n_blocked, n_allowed):
        """Return a word's smoothed log-likelihood ratio, given 4 blocked tokens, 2 allowed and a vocabulary of 4."""
        return math.log((n_blocked + 5 / 8) / (4 + 4 * 5 / 8)) - math.log(
            (n_allowed + 3 / 8) / (2 + 4 * 3 / 8)
        )

    pages_df = make_table(
        spark, "pages", [(1, "x://casinoluckycasino.river/spin/garden")]
    )
    (row,) = classify_urls(pages_df, [], classifier).collect()
    assert row.log_odds == pytest.approx(
        math.log(3 / 4)
        + 2 * compute_weight(2, 0)
        + compute_weight(1, 1)
        + compute_weight(1, 0),
        abs=1e-6,
    )
    assert row.verdict == "block"


def test_classifies_unseen_concatenated_hostnames_by_their_words(spark, unigrams):
    rng = random.Random(0)

    def make_url(words):
        name = "".join(
            rng.sample(
                [
                    *rng.sample(words, 2),
                    rng.choice(NEUTRAL_WORDS + BAD + ALLOWED_WORDS),
                ],
                3,
            )
        )
        return f"https://www.{name}.test/{rng.choice(words + NEUTRAL_WORDS)}/{rng.randrange(99)}"

    examples = list(
        {
            make_url(BAD if i % 5 == 0 else ALLOWED_WORDS): i % 5 == 0
            for i in range(3000)
        }.items()
    )
    train_hosts = {url.split("/")[2] for url, _ in examples[:1500]}
    held_out = [
        example
        for example in examples[1500:]
        if example[0].split("/")[2] not in train_hosts
    ]
    classifier = UrlClassifier.fit(
        make_table(spark, LABELED_URL_SCHEMA, examples[:1500]), unigrams
    )
    classified_df = classify_urls(
        make_table(spark, "pages", [(int(blocked), url) for url, blocked in held_out]),
        [],
        classifier,
    )
    confusion_matrix = collect_multiset(classified_df, "page_id", "verdict")
    assert (
        confusion_matrix[1, "allow"] <= 0.05 * confusion_matrix[1, "block"]
        and confusion_matrix[0, "block"] <= 0.02 * confusion_matrix[0, "allow"]
    )


def test_keyword_labeling_matches_only_whole_words_in_host(spark):
    pages_df = make_table(
        spark,
        "pages",
        enumerate(["x://Free-Bets.test/", "x://alphabets.test/bets", None]),
    )
    assert [
        url for url, blocked in label_by_keywords(pages_df).collect() if blocked
    ] == ["x://Free-Bets.test/"]


def test_blocks_sample_hosts_with_blocked_words_when_no_rule_matches(spark, large_dir):
    results = url_verdicts(spark, large_dir).collect()
    assert len(results) == read_corpus(spark, large_dir, "pages").count()
    unmatched_counts = Counter(
        (any(word in row.host for word in BLOCKED_WORDS), row.verdict)
        for row in results
        if not row.rule
    )
    assert unmatched_counts.keys() == {(True, "block"), (False, "allow")}
