"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from againcast.llm.personal_data import find_personal_data, scan_text, redacted
from againcast.llm.transducers import build_deobfuscators
from tests.llm.corpora import make_edge_case_rows, table

TRANSDUCERS = build_deobfuscators()
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0255",
    "256",
    "1.2.",
    "b.c",
    "é",
    "4111",
    "1111",
    "1111111",
]


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(number):
    return (
        sum(
            int("0246813579"[int(d)] if i % 2 else d)
            for i, d in enumerate(reversed(number))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_unobfuscated_findings_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        finding[:3] for finding in scan_text(text, TRANSDUCERS) if not finding.disguised
    ] == expected


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example (dot) com"),
        ("email", "jane at mail dot example dot org"),
        ("email", "jane AT example.com"),
        ("email", "jane.doe at example.com"),
        ("email", "j\u0430ne＠exa\u200bmple．c\u03bfm"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "four one one one 1111 １１１１ 111 one"),
        ("phone", "plus vier neun, drei null 555 0100 fünf"),
    ],
)
def test_obfuscated_finding_maps_to_original_offsets(kind, disguise):
    text = f"\U0001f600 seven\u200b days: \u200b{disguise}\u200b; nine"
    [finding] = scan_text(text, TRANSDUCERS)
    assert (finding.kind, text[finding.start : finding.end], finding.disguised) == (
        kind,
        disguise,
        True,
    )


def test_ordinary_prose_has_no_false_positives():
    text = "Meet at one or two at the point of sale. See us at example.com, un peu plus 4, version 1.2.3."
    assert scan_text(text, TRANSDUCERS) == []


def test_handles_edge_case_rows_and_very_long_tokens(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 500_000 + " @ " + "7" * 500_000 + ". x@example.com"),
        (2, "0" * 9000 + ".1.2.3"),
    ]
    results = find_personal_data(table(spark, rows)).collect()
    assert [row.doc_id for row in results] == [doc_id for doc_id, _ in rows]
    assert [tuple(finding) for row in results for finding in row.findings] == [
        ("email", 1_000_005, 1_000_018, False),
        ("ip", 0, 9006, False),
    ]
    assert find_personal_data(table(spark, [])).count() == 0


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        "é +1.202.55.50.100 or zoé@example.com, jo [at] example [dot] com!": "é [PHONE] or [EMAIL], [EMAIL]!",
        "one ａ": "one ａ",
        "": "",
        None: None,
    }
    redacted_df = table(spark, list(enumerate(expected))).select(
        redacted(F.col("text"))
    )
    assert [row[0] for row in redacted_df.collect()] == list(expected.values())
