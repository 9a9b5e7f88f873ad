"""Allow or block pages by URL, using explicit rules first and falling back to naive Bayes over the URL's words.

Each distinct host and path is scored once, however many pages share it, and the model weights stay in a DataFrame.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    explode_outer,
    lit,
    log,
    regexp_extract,
    stack,
    when,
)

from tallyhouse.llm.segmentation import Unigrams, extract_letter_runs
from tallyhouse.llm.text import ascii_lower, or_empty
from tallyhouse.operators.frames import summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.storage.scratch import materialize_table

ALLOW, BLOCK = "allow", "block"

# Keywords found in the hostnames of gambling, adult, drug, piracy and advertising sites.
BLOCKED_WORDS = tuple("""
    casino poker bets betting slots jackpot roulette
    adult porn xxx escort
    pills viagra cialis
    warez keygen
    spam ads adserver popups
    """.split())

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return ascii_lower(regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def label_by_keywords(
    pages_df: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Generate weak labels for unlabeled pages: ``blocked`` if the host contains a blocked keyword as a whole word.

    From these labels the classifier learns co-occurring words too, and detects both in concatenated hostnames.
    """
    is_blocked = exists(
        extract_letter_runs(extract_host("url")),
        lambda word: word.isin(list(blocked_words)),
    )
    return pages_df.select("url", is_blocked.alias("blocked"))


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes: the ``prior`` log odds of blocking, and additive weights as (field, word, weight) rows."""

    unigrams: Unigrams
    weights: DataFrame
    prior: float

    @classmethod
    def fit(
        cls, training_df: DataFrame, unigrams: Unigrams, smoothing: float = 1.0
    ) -> "UrlClassifier":
        """Train on all (url, blocked) rows, ignoring those where ``blocked`` is null.

        Each word's ``smoothing`` pseudocount is split between the classes in proportion to their size. An equal split
        would bias every rare word toward the minority class.
        """
        is_blocked = col("blocked")
        field_counts_df = summarise(
            training_df.dropna(subset="blocked").select(
                "blocked", _fields(extract_host("url"), extract_path("url"))
            ),
            ["field", "value"],
            blocked=count_if(is_blocked),
            allowed=count_if(~is_blocked),
        )
        field_counts_df = materialize_table(field_counts_df)
        class_sums = {"blocked": F.sum("blocked"), "allowed": F.sum("allowed")}
        word_counts_df = materialize_table(
            summarise(
                _explode_words(field_counts_df, unigrams),
                ["field", "word"],
                **class_sums,
            )
        )
        url_totals = (
            summarise(field_counts_df.filter(col("field") == "host"), [], **class_sums)
            .fillna(0)
            .first()
        )
        word_totals = (
            summarise(word_counts_df, [], **class_sums, different=count("*"))
            .fillna(0)
            .first()
        )

        def log_likelihood(label: str) -> Column:
            pseudocount = (
                smoothing
                * (word_totals[label] + 1)
                / (word_totals.blocked + word_totals.allowed + 2)
            )
            return log(
                (col(label) + pseudocount)
                / (word_totals[label] + pseudocount * max(word_totals.different, 1))
            )

        has_both_classes = word_totals.blocked and word_totals.allowed
        weight = (
            log_likelihood("blocked") - log_likelihood("allowed")
            if has_both_classes
            else lit(0.0)
        )
        prior = math.log((url_totals.blocked + 1) / (url_totals.allowed + 1))
        return cls(
            unigrams,
            word_counts_df.select("field", "word", weight.alias("weight")),
            prior,
        )

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add the ``log_odds`` of blocking to rows with a ``host`` and a ``path``. Unseen words have zero weight."""
        fields_df = materialize_table(
            urls_df.select(_fields(col("host"), col("path"))).distinct()
        )
        weighted_df = join_dimension(
            _explode_words(fields_df, self.unigrams),
            self.weights,
            ["field", "word"],
            "left",
        )
        scores_df = materialize_table(
            summarise(weighted_df, ["field", "value"], score=F.sum("weight"))
        )
        for field in ("host", "path"):
            field_scores_df = (
                scores_df.filter(col("field") == field)
                .select("value", "score")
                .toDF(field, f"{field}_score")
            )
            urls_df = join_dimension(urls_df, field_scores_df, field, "left")
        log_odds = (
            self.prior
            + coalesce("host_score", lit(0.0))
            + coalesce("path_score", lit(0.0))
        )
        # Round to mask floating-point differences caused by summation order.
        return urls_df.withColumn("log_odds", F.round(log_odds, 6)).drop(
            "host_score", "path_score"
        )


def classify_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], classifier: UrlClassifier
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and log_odds for every row of ``pages_df``, including duplicates.

    The longest matching rule takes precedence, with ties going to the first listed. If none matches, ``rule`` is null
    and the page is blocked when ``log_odds`` is positive. A null URL, or one without ``://``, has an empty host and
    path and gets the prior log odds. Long URLs are scored without truncation. Other columns are ignored, and empty
    input produces an empty result.
    """
    urls_df = pages_df.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    rule_matches = [
        when(rule.fits(col("host"), col("path")), lit([str(rule), rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    verdict = coalesce(best_match[1], when(col("log_odds") > 0, BLOCK).otherwise(ALLOW))
    return classifier.score(urls_df).select(
        *urls_df.columns,
        best_match[0].alias("rule"),
        verdict.alias("verdict"),
        "log_odds",
    )


def _fields(host: Column, path: Column) -> Column:
    return stack(lit(2), lit("host"), host, lit("path"), path).alias("field", "value")


def _explode_words(fields_df: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Segment each ``value`` into words and return one row per ``word``."""
    letter_runs_df = fields_df.withColumn("name", explode(extract_letter_runs("value")))
    segmented_df = join_dimension(
        letter_runs_df, unigrams.segment(letter_runs_df), "name", "left"
    )
    return segmented_df.select(*fields_df.columns, explode_outer("words").alias("word"))
