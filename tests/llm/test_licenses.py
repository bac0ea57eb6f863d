"""Tests for license phrase matching and SPDX expression evaluation. All notices are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkaudit.llm.license_expressions import evaluate, parse_expression
from linkaudit.llm.licenses import BASE_PHRASES, scan_licenses, scan_text
from linkaudit.llm.queries import license_findings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_tokenize,
    generate_text,
)
from tests.support import to_multiset, read_rows

FRAGMENTS = [
    "cc",
    "CC-BY",
    "by",
    "MIT",
    "license",
    "licensed",
    "apache",
    "é",
    " ",
    "-",
    "\n",
    "_",
]
FRAGMENTS += [" cc by", " MIT license ", "SPDX-License-Identifier:"]


def reference_license_matches(text: str | None) -> tuple[int, list[int], list[str]]:
    words = reference_tokenize(text)
    matches = [
        (position, label)
        for position in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if words[position : position + phrase.count(" ") + 1] == phrase.split()
    ]
    return (
        len(words),
        [position for position, _ in matches],
        sorted({label for _, label in matches}),
    )


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_base_phrase_detection_matches_reference(fragments):
    text = "".join(fragments)
    n_words, positions, base_labels, labels, _, score = scan_text(text.encode())
    assert (n_words, positions, base_labels) == reference_license_matches(text)
    assert set(base_labels) <= set(labels) and 0 <= score <= 1


@pytest.mark.parametrize(
    "text, postfix",
    [
        ("a OR b AND c", "a b c AND OR"),
        ("(a or b) and c", "a b OR c AND"),
        ("a AND b WITH x OR c", "a b x WITH AND c OR"),
        ("a OR b OR c", "a b OR c OR"),
        ("((GPL-2.0+)) */ OR b", "GPL-2.0+"),
        ("MIT--> more", "MIT"),
        ("MIT. See the file", "MIT"),
        ("MIT\nOR b", "MIT"),
        ("MIT) AND b", "MIT"),
        *(
            (malformed, None)
            for malformed in ("", "a OR", "AND a", "(a", "()", "a OR OR b")
        ),
    ],
)
def test_parses_expression_to_postfix(text, postfix):
    assert parse_expression(text.encode())[0] == (postfix and postfix.split())


@given(
    st.recursive(
        st.integers(0, 9).map(lambda n: (str(n), n)),
        lambda operands: st.builds(
            lambda left, right, op: (
                f"({left[0]} {op[0]} {right[0]})",
                op[1](left[1], right[1]),
            ),
            operands,
            operands,
            st.sampled_from([("AND", max), ("or", min)]),
        ),
    )
)
def test_evaluates_nested_expressions(expression):
    text, expected = expression
    assert evaluate(parse_expression(text.encode())[0], int)[0] == expected


@pytest.mark.parametrize(
    "text, labels, score",
    [
        ("Nothing to see, not even an spdx license identifier", [], 0),
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"], 0.9),
        ("MIT License. All rights\nreserved", ["all-rights-reserved", "mit"], 1),
        (
            "é // SPDX-License-Identifier: MIT OR CC-BY-NC-4.0",
            ["cc-by", "cc-by-nc", "mit"],
            0.2,
        ),
        (
            "spdx-license-identifier: (BSD-3-Clause AND GPL-3.0-only)",
            ["bsd", "gpl"],
            0.6,
        ),
        (
            "SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0",
            ["gpl"],
            0.45,
        ),
        ("SPDX-License-Identifier: LicenseRef-own", ["unknown"], 1),
        ("SPDX-License-Identifier: " + "(" * 50_000 + "MIT", ["malformed-tag"], 1),
    ],
    ids=lambda value: str(value)[:40],
)
def test_labels_and_scores(text, labels, score):
    result = scan_text(text.encode())
    assert result[3] == labels and result[5] == pytest.approx(score)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (1, f"Apache License {generate_text(1, 50_000)} GNU General\nPublic-License"),
    ]
    findings_df = scan_licenses(documents(spark, rows))
    expected = [(doc_id, *reference_license_matches(text)) for doc_id, text, *_ in rows]
    assert to_multiset(row[:4] for row in findings_df.collect()) == to_multiset(
        expected
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_findings_match_reference_on_sample_corpus(spark, medium_tables):
    expected = []
    for row in read_rows(medium_tables, "documents"):
        n_words, positions, labels = reference_license_matches(row["text"])
        position_bounds = min(positions, default=None), max(positions, default=None)
        expected.append(
            (row["doc_id"], n_words, len(positions), *position_bounds, ",".join(labels))
        )
    assert to_multiset(
        license_findings(spark, medium_tables).drop("labels", "score")
    ) == to_multiset(expected)
