"""Detect license statements in documents using conditional compression.

Candidate blocks are extracted around license keywords. Each block is compressed with each template as a raw
Zstandard dictionary: the more of the template it contains, the more bytes are saved. The top-ranked templates are
then aligned with the block word by word, and only that alignment can confirm a license. Runs as a single scan with
no shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_distinct, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import pieces
from tallyhouse.llm.license_templates import (
    LICENSE_KEYWORD_PATTERN,
    RESTRICTED,
    TEMPLATES,
    LicenseTemplate,
)
from tallyhouse.llm.text import select_keyed_texts

CONTEXT_CHARS = 200
BLOCK_CHARS = 3000

# Align the top-ranked templates, plus any that achieve at least this fraction of the savings on their own text.
WINNERS = 4
MIN_MATCH_RATIO = 0.5

# Maximum fraction of a template's words that may differ in confirmed and altered findings, respectively.
MAX_VARIANT_RATIO = 0.1
MAX_ALTERED_RATIO = 0.25

# Adding or removing any of these words changes a license's terms or identity.
CRITICAL_WORDS = frozenset(
    "not no never neither nor without only except nc nd sa noncommercial lesser affero".split()
)

_TOKEN_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_NEGATION_PATTERN = re.compile(r"\b(?:not|never|no longer)(?: \w+){0,2}$")
_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "confirmed": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int64(),
        "differences": pa.list_(
            pa.struct({"expected": pa.string(), "found": pa.string()})
        ),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)})


class Finding(NamedTuple):
    """A template match spanning code points [``start``, ``end``), with its word-level differences."""

    license: str
    category: str
    confirmed: bool
    start: int
    end: int
    saved_bytes: int
    differences: list[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Return doc_id, licenses, restricted, needs_review and findings for each row of ``docs``, including duplicates.

    ``findings`` lists every license statement in the full text, in order. A finding is confirmed if at most 10% of
    its words differ, no difference involves a critical word or version, and it is not negated (e.g. "not released
    under"). ``licenses`` lists the confirmed licenses, ``restricted`` is true if any of them forbids free reuse, and
    ``needs_review`` is true if any finding is unconfirmed. When several templates match the same span, the closest
    match is used, with ties broken by template order.

    Null and empty texts have no findings. Extra columns are ignored, and empty input returns an empty result.
    """
    scan_partition = partial(_scan_batches, templates=tuple(templates), cues=cues)
    scanned = (
        select_keyed_texts(docs)
        .drop("text_hash")
        .mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return scanned.select(
        "doc_id",
        sort_array(array_distinct(confirmed["license"])).alias("licenses"),
        array_contains(confirmed["category"], RESTRICTED).alias("restricted"),
        (F.size(confirmed) < F.size("findings")).alias("needs_review"),
        "findings",
    )


class LicenseScanner:
    """Scans text for license statements using one prebuilt compressor per template."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        cues: str = LICENSE_KEYWORD_PATTERN,
    ):
        self._templates = templates
        self._cue = re.compile(cues, re.IGNORECASE)
        self._wordings = [
            [_spelling(word) for word in _TOKEN_PATTERN.findall(template.text)]
            for template in templates
        ]
        self._overlap = 2 * max(len(template.text) for template in templates)
        self._plain = _build_compressor(None)
        texts = [_join_and_pad(words) for words in self._wordings]
        self._primed = [_build_compressor(text) for text in texts]
        baseline_savings = [
            len(self._plain.compress(text)) - len(compressor.compress(text))
            for compressor, text in zip(self._primed, texts)
        ]
        self._own_savings = np.maximum(baseline_savings, 1)

    def scan(self, text: str) -> list[Finding]:
        """Return the highest-scoring non-overlapping findings, ordered by position."""
        candidates = [
            candidate
            for start, end in self._blocks(text)
            for candidate in self._scan_block(text, start, end)
        ]
        covered, findings = np.zeros(len(text), bool), []
        for _, finding in sorted(
            candidates, key=lambda candidate: candidate[0], reverse=True
        ):
            if not covered[finding.start : finding.end].any():
                covered[finding.start : finding.end] = True
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding.start)

    def savings(self, words: Sequence[str]) -> np.ndarray:
        """Return the bytes saved by compressing ``words`` with each template as the dictionary."""
        block = _join_and_pad(words)
        return len(self._plain.compress(block)) - np.array(
            [len(compressor.compress(block)) for compressor in self._primed]
        )

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans around keywords, splitting long ones into blocks whose overlap exceeds the longest template."""
        spans = []
        for keyword_match in self._cue.finditer(text):
            start = max(keyword_match.start() - CONTEXT_CHARS, 0)
            end = keyword_match.end() + CONTEXT_CHARS
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end))
        for start, end in spans:
            for block_start in range(
                start, max(end - self._overlap, start + 1), BLOCK_CHARS
            ):
                yield block_start, min(block_start + BLOCK_CHARS + self._overlap, end)

    def _scan_block(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[tuple, Finding]]:
        """Yield the best (score, finding) pair in a block, then repeat on the text before and after it."""
        pending = [(start, end)]
        while pending:
            start, end = pending.pop()
            if self._cue.search(text, start, end) and (
                best := self._best(list(_TOKEN_PATTERN.finditer(text, start, end)))
            ):
                yield best
                pending += [(start, best[1].start), (best[1].end, end)]

    def _best(self, tokens: list[re.Match]) -> tuple[tuple, Finding] | None:
        words = [_spelling(token[0]) for token in tokens]
        savings = self.savings(words)
        match_ratios = savings / self._own_savings
        top_indices = np.argsort(-match_ratios, kind="stable")[
            : max(WINNERS, np.count_nonzero(match_ratios >= MIN_MATCH_RATIO))
        ]
        vocabulary, candidates = set(words), []
        for template_index in top_indices.tolist():
            template_words = self._wordings[template_index]
            if sum(
                word not in vocabulary for word in template_words
            ) > MAX_ALTERED_RATIO * len(template_words):
                continue
            start, end, changes = _align_template(template_words, words)
            num_edits = sum(
                max(len(expected), len(actual)) for _, expected, actual in changes
            )
            if num_edits > MAX_ALTERED_RATIO * len(template_words):
                continue
            confirmed = num_edits <= MAX_VARIANT_RATIO * len(
                template_words
            ) and not any(_is_critical_change(*change) for change in changes)
            negation = _NEGATION_PATTERN.search(
                " ".join(words[max(start - 4, 0) : start])
            )
            finding = Finding(
                *self._templates[template_index][:2],
                confirmed
                and not (
                    negation
                    and _is_single_clause(
                        tokens[start - len(negation[0].split()) : start + 1]
                    )
                ),
                tokens[start].start(),
                tokens[end - 1].end(),
                int(savings[template_index]),
                [
                    (" ".join(expected), " ".join(actual))
                    for _, expected, actual in changes
                ],
            )
            candidates.append(
                (
                    (confirmed, len(template_words) - 2 * num_edits, -template_index),
                    finding,
                )
            )
        return max(candidates, key=lambda candidate: candidate[0], default=None)


def _spelling(word: str) -> str:
    return word.lower().replace("licence", "license").removesuffix(".0")


def _join_and_pad(words: Sequence[str]) -> bytes:
    """Join and encode words, with padding because Zstandard skips matches in an input's or dictionary's last 8 bytes."""
    return f" {' '.join(words)} ".encode() + bytes(8)


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    """Build a Zstandard compressor with an optional raw dictionary.

    The fast level leaves literals uncompressed, so savings reflect shared text rather than character frequencies.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=14,
        window_log=17,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _align_template(
    template_words: list[str], words: list[str]
) -> tuple[int, int, list[tuple[str, list[str], list[str]]]]:
    """Align a template with ``words`` and return (start, end, changes).

    Each change is (preceding word, expected words, actual words). The alignment is anchored on the longest common
    run so that spurious distant matches do not widen the span.
    """
    anchor = SequenceMatcher(
        None, template_words, words, autojunk=False
    ).find_longest_match()
    margin = int(MAX_ALTERED_RATIO * len(template_words))
    offset = max(anchor.b - anchor.a - margin, 0)
    window = words[offset : anchor.b - anchor.a + len(template_words) + margin]
    matches = SequenceMatcher(
        None, template_words, window, autojunk=False
    ).get_matching_blocks()[:-1]
    start = max(matches[0].b - matches[0].a, 0)
    end = min(matches[-1].b + len(template_words) - matches[-1].a, len(window))
    changes, template_pos, window_pos = [], 0, start
    for a, b, size in [*matches, (len(template_words), end, 0)]:
        if template_pos < a or window_pos < b:
            changes.append(
                (
                    template_words[template_pos - 1] if template_pos else "",
                    template_words[template_pos:a],
                    window[window_pos:b],
                )
            )
        template_pos, window_pos = a + size, b + size
    return offset + matches[0].b, offset + matches[-1].b + matches[-1].size, changes


def _is_critical_change(before: str, expected: list[str], actual: list[str]) -> bool:
    """Return whether a change affects a version number or a critical word. List numbering is not critical."""
    return before in ("version", "v") or not CRITICAL_WORDS.isdisjoint(
        expected + actual
    )


def _is_single_clause(tokens: list[re.Match]) -> bool:
    return not re.search(
        "[.!?;]", tokens[0].string[tokens[0].end() : tokens[-1].start()]
    )


def _scan_batches(
    batches: Iterable[pa.RecordBatch], templates: Sequence[LicenseTemplate], cues: str
) -> Iterator[pa.RecordBatch]:
    scanner = LicenseScanner(templates, cues)
    for batch in pieces(batches, "text"):
        keyword_mask = pc.match_substring_regex(
            batch["text"], cues, ignore_case=True
        ).to_pylist()
        findings = [
            scanner.scan(batch["text"][row].as_py()) if has_keyword else []
            for row, has_keyword in enumerate(keyword_mask)
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "findings": findings}, _SCAN_SCHEMA
        )
