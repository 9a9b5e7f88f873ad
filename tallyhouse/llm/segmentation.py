"""Word segmentation of concatenated names, using the Viterbi algorithm over a unigram model.

The model table can be any size: it is joined to the substrings of each distinct name and never collected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    greatest,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.llm.text import or_empty
from tallyhouse.operators.frames import bind_once, summarise
from tallyhouse.operators.joins import join_dimension
from tallyhouse.storage.scratch import materialize_table

# A hostname label has at most 63 characters. Longer runs of letters are split into chunks of that length.
LETTER_RUN_PATTERN = r"\p{L}{1,63}"

# Probability floor for words in the lexicon.
LEXICON_PROBABILITY = 1e-5


def extract_letter_runs(text: Column | str) -> Column:
    """Return the lowercased runs of consecutive letters in a text."""
    return regexp_extract_all(lower(or_empty(text)), lit(LETTER_RUN_PATTERN), 0)


@dataclass(frozen=True)
class Unigrams:
    """A unigram model: (word, n) counts summing to ``total``, and a ``lexicon`` of words the corpus may lack."""

    counts: DataFrame
    total: int
    lexicon: Sequence[str] = ()

    @classmethod
    def fit(cls, texts: DataFrame, lexicon: Sequence[str] = ()) -> "Unigrams":
        """Count word frequencies in the ``text`` column."""
        words = texts.select(explode(extract_letter_runs("text")).alias("word"))
        counts = materialize_table(summarise(words, ["word"], n=F.count("*")))
        return cls(counts, counts.agg(F.sum("n")).first()[0] or 0, lexicon)

    def segment(self, names: DataFrame) -> DataFrame:
        """Split each distinct ``name`` into its most probable ``words``. Names must come from ``extract_letter_runs``.

        An out-of-vocabulary word's probability drops tenfold per letter, so unknown spans are not split further.
        """
        name = col("name")
        length = F.length(name)
        substrings = flatten(
            transform(
                sequence(lit(1), length),
                lambda start: transform(
                    sequence(lit(1), length - start + 1),
                    lambda n: name.substr(start, n),
                ),
            )
        )
        candidates = (
            names.select("name")
            .distinct()
            .withColumn("word", explode(array_distinct(substrings)))
        )
        # collect_list is bounded: a name has at most 63 * 64 / 2 substrings.
        word_counts = map_from_entries(
            collect_list(when(col("n").isNotNull(), struct("word", "n")))
        )
        lattices = summarise(
            join_dimension(candidates, self.counts, "word", "left"),
            ["name"],
            known=word_counts,
        )
        return lattices.select(
            "name", self._best_split(name, col("known")).alias("words")
        )

    def _best_split(self, name: Column, word_counts: Column) -> Column:
        """Run Viterbi, where ``best[i]`` holds the score and words of the best split of the first ``i`` letters."""

        def viterbi_step(best: Column, end: Column) -> Column:
            def build_candidate(start: Column) -> Column:
                def append_word(word: Column) -> Column:
                    score = best[start]["score"] + self._log_probability(
                        word, try_element_at(word_counts, word)
                    )
                    return struct(
                        score.alias("score"),
                        concat(best[start]["words"], array(word)).alias("words"),
                    )

                return bind_once(name.substr(start + 1, end - start), append_word)

            return concat(
                best,
                array(array_max(transform(sequence(lit(0), end - 1), build_candidate))),
            )

        initial = array(struct(lit(0.0), array())).cast(
            "array<struct<score: double, words: array<string>>>"
        )
        return aggregate(
            sequence(lit(1), F.length(name)),
            initial,
            viterbi_step,
            lambda best: element_at(best, -1),
        )["words"]

    def _log_probability(self, word: Column, count: Column) -> Column:
        oov_base_probability = min(1 / (self.total + 1), LEXICON_PROBABILITY)
        return greatest(
            log(count / (self.total + 1)),
            when(word.isin(list(self.lexicon)), math.log(LEXICON_PROBABILITY)),
            math.log(oov_base_probability) - F.length(word) * math.log(10),
        )
