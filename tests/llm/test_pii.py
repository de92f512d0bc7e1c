"""PII tests. All addresses and numbers are synthetic or published examples of their formats."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import pii
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support.results import collect_by_key, collect_rows

FRAGMENTS = [
    *"a_.@-+ (é😀\n0",
    "b.c",
    "@d.e",
    "1.2",
    "255.",
    "256",
    "007.",
    "4111 1111 ",
    "+49 30",
]


def found(text):
    return [
        (span.kind, text[span.start : span.end]) for span in pii.find_pii_spans(text)
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "4111111111111111"]), max_size=14).map(
        "".join
    )
)
def test_base_spans_match_reference_patterns(text):
    base_spans = [span[:3] for span in pii.find_pii_spans(text) if span.is_base]
    assert base_spans == brute_force.find_base_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        ("4111 1111 1111 1112", []),
        ("4111 1111 1111 1111 12/29", [("embedded_card", "4111 1111 1111 1111")]),
        ("1.2.3.256.7", []),
        ("to GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("to GB83 WEST 1234 5698 7654 32.", []),
        ("BE68 5390 0754 7034 BIC GKCC", [("iban", "BE68 5390 0754 7034")]),
        ("BE69 5390 0754 7034 BIC GKCC", []),
        ("RE12 GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("BE68539007547034 BE68539007547034", [("iban", "BE68539007547034")] * 2),
        ("Call (212) 555-0142", [("local_phone", "(212) 555-0142")]),
        ("Item (212) 555-0142", []),
        ("Call about order 212-555-0142", []),
        ("Call +1 (212) 555-0142", [("phone", "+1 (212) 555-0142")]),
        ("SSN: 219-09-9999", [("ssn", "219-09-9999")]),
        ("SSN: 666-09-9999", []),
        ("routing 123456780", [("routing_number", "123456780")]),
        ("from 2001:db8::1 at 12:30:45", [("ipv6", "2001:db8::1")]),
        ("jo [at] example [dot] org", [("spelled_email", "jo [at] example [dot] org")]),
    ],
)
def test_detection_applies_validators_and_context_rules(text, expected):
    assert found(text) == expected


def test_context_adjusts_base_span_score_without_dropping_span():
    texts = "server 192.0.2.1", "then 192.0.2.1", "version 192.0.2.1"
    assert [span.score for text in texts for span in pii.find_pii_spans(text)] == [
        0.9,
        0.6,
        0.3,
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "a.", "+1(", ":", "a(at)", "AB12"]
)
def test_detects_pii_after_long_repetitive_prefix(unit):
    assert ("email", "jo@example.org") in found(unit * 200_000 + " jo@example.org")


def test_masking_replaces_spans_and_preserves_nulls(documents):
    docs_df = documents(["😀 jo@example.org or +1 212 555 0142.", "nothing", None])
    masked_texts = collect_by_key(pii.mask_pii(docs_df), "doc_id", "text")
    assert masked_texts == {0: "😀 <EMAIL> or <PHONE>.", 1: "nothing", 2: None}


def test_edge_case_rows_have_no_spans_and_preserve_columns(odd_docs, no_docs):
    result_df = pii.find_pii(pii.find_pii(odd_docs))
    assert result_df.columns == [*odd_docs.columns, "pii"]
    assert collect_rows(result_df, "pii") == [[]] * len(EDGE_CASE_ROWS)
    assert collect_rows(pii.find_pii(no_docs)) == []
