"""Tests for license detection in prose. The documents and the edits to license texts are synthetic."""

import random
import textwrap
from collections import Counter

import pytest

from tallyhouse.llm import licenses
from tallyhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyhouse.llm.licenses import LicenseScanner, scan_licenses
from tallyhouse.llm.queries import license_findings
from tallyhouse.llm.tables import read_corpus
from tests.llm.support import (
    edge_case_rows,
    plan_of,
    generate_text,
    make_table,
    with_conflicting_columns,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
MIT_GRANT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def get_scan_results(scanner, text):
    return [(finding.license, finding.confirmed) for finding in scanner.scan(text)]


def test_locates_every_template_regardless_of_line_wrapping(scanner):
    for i, template in enumerate(TEMPLATES):
        comment = "\n * ".join(
            textwrap.wrap(template.text.upper(), 50, break_on_hyphens=False)
        )
        for variant in (template.text, comment):
            text = f"{generate_text(i, i * 3)}\n{variant}\n{generate_text(-i, i % 50)}"
            (finding,) = scanner.scan(text)
            assert (finding.license, finding.confirmed, finding.differences) == (
                template.license,
                True,
                [],
            )
            assert (
                text[finding.start : finding.end] == variant.rstrip(".")
                and finding.saved_bytes > 0
            )


def test_matching_template_has_highest_savings(scanner):
    savings = scanner.savings(f"{generate_text(1)} {MIT_GRANT}".lower().split())
    assert TEMPLATES[savings.argmax()].text == MIT_GRANT


def test_top_ranked_templates_match_exhaustive_scan(scanner, monkeypatch):
    rng = random.Random(0)
    texts = [
        " ".join(
            f"{rng.choice(TEMPLATES).text}. {generate_text(rng.random(), rng.randrange(60))}"
            for _ in range(count)
        )
        for count in [1, 2, 3, 5, 8, 60] * 4
    ]
    ranked_results = [get_scan_results(scanner, text) for text in texts]
    assert [len(findings) for findings in ranked_results] == [1, 2, 3, 5, 8, 60] * 4
    monkeypatch.setattr(licenses, "WINNERS", len(TEMPLATES))
    assert ranked_results == [get_scan_results(scanner, text) for text in texts]


def test_reports_differences_and_leaves_material_changes_unconfirmed(scanner):
    (reworded_grant,) = scanner.scan(MIT_GRANT.replace("any person", "anyone"))
    assert reworded_grant.confirmed and reworded_grant.differences == [
        ("any person", "anyone")
    ]
    (negated_grant,) = scanner.scan(MIT_GRANT.replace("is hereby", "is not hereby"))
    assert not negated_grant.confirmed and negated_grant.differences == [("", "not")]


@pytest.mark.parametrize(
    "text",
    [
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under CC BY-NC 3.0.",
        "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 4 of the License",
        "A driving license is no copyright. Ask for permission.",
    ],
)
def test_near_misses_are_not_confirmed(scanner, text):
    assert not any(confirmed for _, confirmed in get_scan_results(scanner, text))


def test_ignores_negation_in_another_sentence(scanner):
    assert get_scan_results(scanner, "Why not. Released under the MIT Licence.") == [
        ("MIT", True)
    ]


def test_scans_edge_case_rows_and_end_of_long_text(spark):
    license_rows = [
        (
            1,
            f"{generate_text(1, 50_000)} Released under the MIT License. All rights reserved.",
        ),
        (2, "All rights reserved. " * 300),
        (None, "Never published under the ISC License"),
    ]
    rows = [*license_rows, license_rows[1], *edge_case_rows()]
    actual = scan_licenses(
        with_conflicting_columns(make_table(spark, "documents", rows))
    ).collect()
    expected = Counter((doc_id, (), False, False, 0) for doc_id, _ in edge_case_rows())
    expected += {
        (1, (ALL_RIGHTS_RESERVED, "MIT"), True, False, 2): 1,
        (2, (ALL_RIGHTS_RESERVED,), True, False, 300): 2,
    }
    expected += {(None, (), False, True, 1): 1}
    assert (
        Counter(
            (doc_id, tuple(names), *flags, len(findings))
            for doc_id, names, *flags, findings in actual
        )
        == expected
    )


def test_supports_custom_templates_and_empty_input(spark):
    docs_df = make_table(
        spark, "documents", [(1, "So: for members' eyes only, always.")]
    )
    custom_templates = [
        LicenseTemplate("LicenseRef-Members", "restricted", "For members' eyes only")
    ]
    assert scan_licenses(docs_df, custom_templates, "members").first().licenses == [
        "LicenseRef-Members"
    ]
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_detects_sample_notices_without_shuffle(spark, large_dir):
    notices = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "under the MIT License",
    }
    docs = read_corpus(spark, large_dir, "documents").collect()
    expected = {
        doc.doc_id: [name for name, notice in notices.items() if notice in doc.text]
        for doc in docs
    }
    findings_df = license_findings(spark, large_dir)
    assert {
        row.doc_id: row.licenses for row in findings_df.collect()
    } == expected and any(expected.values())
    assert "Exchange" not in plan_of(findings_df)
