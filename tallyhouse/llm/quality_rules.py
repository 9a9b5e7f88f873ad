"""Threshold-based quality rules, compiled into a single Spark expression over the text.

There are no shuffles or UDFs, so the cost is one scan at any scale.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.text import WORD_PATTERN, or_empty, words
from tallyhouse.operators.frames import bind_once, alias_columns

WINDOW_WORDS = 8
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par sur au pas avec
    el y los del se las por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Requires ``measure``, or its ratio to the measure ``per``, to be between ``low`` and ``high`` inclusive.

    Texts with fewer than ``from_words`` words always pass, as they are too short for the rule to be meaningful.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def is_broken(self, measures: Column) -> Column:
        """Return whether the rule is violated. Uses exact fractions, so a ratio equal to a bound passes, as does 0/0."""
        denominator = measures[self.per] if self.per else lit(1)
        violations = [
            compare(
                measures[self.measure] * Fraction(str(bound)).denominator,
                denominator * Fraction(str(bound)).numerator,
            )
            for bound, compare in [(self.low, operator.lt), (self.high, operator.gt)]
            if bound is not None
        ]
        return (measures["n_words"] >= self.from_words) & reduce(
            operator.or_, violations, lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", low=20),
    QualityRule("repetitive", "n_repeat_words", "n_words", high=0.3),
)

PROSE_RULES = (
    QualityRule("word_length", "word_chars", "n_words", low=3, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", high=0.4),
    QualityRule("digits", "n_digits", "word_chars", high=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", low=0.04, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3, from_words=50
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the ``evaluate_quality`` fields for each row of ``docs``, including duplicates.

    Null or empty texts have all-zero measures and are rejected, long texts are not truncated, and a ratio equal to its
    threshold passes. Other columns are ignored regardless of name, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id", evaluate_quality(col("text"), rules, stop_words).alias("it")
    ).select("doc_id", "it.*")


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` whose text passes every rule, with all columns unchanged.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together. Empty input gives an empty result.
    """
    return docs.filter(
        evaluate_quality(col("text"), rules, stop_words)["kept"].eqNullSafe(True)
    )


def evaluate_quality(
    text: Column,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the full text's measures, ``base_failed``, ``kept`` and the names of its ``broken_rules``.

    ``BASE_RULES`` apply in addition to ``rules``. Null or blank texts have all-zero measures and fail as too short.
    Words are delimited by ASCII whitespace, and only lines containing a word count. The base measures include:

    - ``word_chars``: code points in words;
    - ``n_symbols``: characters among ``#*$%&|<>``;
    - ``n_dup_lines``: lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any eight-word window that occurs more than once in the text.

    Other measures are computed only if a rule uses them.
    """
    all_rules = [*BASE_RULES, *rules]
    required = dict.fromkeys(
        [
            *BASE_MEASURES,
            *(name for rule in rules for name in (rule.measure, rule.per) if name),
        ]
    )
    text = or_empty(text)

    def select_measures(parsed: Column) -> Column:
        available = _compute_measures(
            text, parsed["words"], parsed["lines"], stop_words
        )
        if unknown := required.keys() - available.keys():
            raise ValueError(
                f"unknown measures {sorted(unknown)}; choose from {list(available)}"
            )
        return struct(
            *alias_columns({name: available[name].cast("bigint") for name in required})
        )

    def evaluate_rules(measures: Column) -> Column:
        broken_rules = array_compact(
            array(*[when(rule.is_broken(measures), rule.name) for rule in all_rules])
        )
        return struct(
            *alias_columns({name: measures[name] for name in required}),
            reduce(
                operator.or_, [rule.is_broken(measures) for rule in BASE_RULES]
            ).alias("base_failed"),
            (size(broken_rules) == 0).alias("kept"),
            broken_rules.alias("broken_rules"),
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        bind_once(
            struct(words(text).alias("words"), lines.alias("lines")), select_measures
        ),
        evaluate_rules,
    )


def _compute_measures(
    text: Column, tokens: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    def count_lines(predicate) -> Column:
        return size(F.filter(lines, lambda line: predicate(btrim(line, lit(" \t\r")))))

    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )
    return {
        "n_words": size(tokens),
        "word_chars": F.length(array_join(tokens, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_stop_words": size(
            F.filter(tokens, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": when(
            _may_have_duplicate_windows(tokens), _count_repeated_words(tokens)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_lines(lambda line: substring(line, 1, 1).isin(*"-*•")),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    }


def _may_have_duplicate_windows(tokens: Column) -> Column:
    """Check for duplicate window hashes. Most texts have none and can skip sorting their windows.

    Each pass hashes two adjacent n-grams into one of twice the length.
    """

    def merge_ngrams(ngrams: Column, n: int) -> Column:
        count = size(ngrams) - n
        return zip_with(
            F.slice(ngrams, 1, count),
            F.slice(ngrams, n + 1, count),
            lambda a, b: xxhash64(a, b),
        )

    hashes = bind_once(
        bind_once(merge_ngrams(tokens, 1), lambda bigrams: merge_ngrams(bigrams, 2)),
        lambda fourgrams: merge_ngrams(fourgrams, 4),
    )
    num_windows = size(tokens) - WINDOW_WORDS + 1
    return when(num_windows > 1, size(array_distinct(hashes)) < num_windows)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent. Each contributes the words up to the next duplicate window, at most eight.
    Windows are sorted as strings with the start index as a ninth word, which is several times faster than structs.
    """

    def encode_window(start: Column) -> Column:
        return concat_ws(
            " ",
            *[tokens[start + offset] for offset in range(WINDOW_WORDS)],
            start.cast("string"),
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_windows, index - 1)
            next_entry = get(sorted_windows, index + 1)
            window = concat(substring_index(entry, " ", WINDOW_WORDS), lit(" "))
            return bind_once(
                window,
                lambda prefix: prev_entry.startswith(prefix)
                | next_entry.startswith(prefix),
            )

        duplicates = F.filter(sorted_windows, is_duplicate)
        return sort_array(
            transform(
                duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
            )
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(WINDOW_WORDS)
            ),
        )
        return aggregate(lengths, lit(0), lambda total, length: total + length)

    windows = transform(sequence(lit(0), size(tokens) - WINDOW_WORDS), encode_window)
    return bind_once(
        bind_once(sort_array(windows), find_duplicate_starts), count_covered_words
    )
