"""Test anchor-based PII detection against a full-text regex reference. All PII in these tests is synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.errors import InputError
from evenkeel.llm import jobs
from evenkeel.llm.jobs import BASE_KINDS
from evenkeel.llm.pii import (
    find_personal_data,
    find_spans,
    redact,
    redact_personal_data,
)
from tests.llm import samples
from tests.support import row_multiset


def extract_digits(text):
    return [int(char) for char in re.findall("[0-9]", text)]


def passes_luhn(card_number):
    weighted_digits = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(card_number)))
    ]
    return sum(extract_digits(str(weighted_digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [*"@.+- ()a0_:\n\x00é\U0001f600٣"]
FRAGMENTS += [
    "1.",
    "255.",
    "256",
    "10.0.0.1",
    "a@b.c",
    "+1 555",
    "4111 1111 ",
    "00000000",
]


def find_spans_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_base_kind_spans_match_regex_reference(text):
    assert [
        span for span in find_spans(text) if span.kind in BASE_KINDS
    ] == find_spans_by_regex(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Write to ann.lee+x@mail.example.com.", "Write to <EMAIL>."),
        ("from 192.0.2.7, card 4111-1111-1111-1111", "from <IP>, card <CARD>"),
        ("call +1 (555) 010-7788 or tel:555-0100", "call <PHONE> or tel:<DIALLED>"),
        ("+1 (555) 010-7788 198.51.100.27 called", "<MSISDN> <IP> called"),
        ("Call +44 20 7946 0123. 15000 did.", "Call <MSISDN>. 15000 did."),
        ("+1 555 010 7788 4111111111111111", "<MSISDN> <PAN>"),
        ("4111 1111 1111 1111 12/29", "<PAN> 12/29"),
        ("in 2024 4111-1111-1111-1111 3782 822463 10005", "in 2024 <PAN> <PAN>"),
        ("root@192.0.2.7 logged in", "<EMAIL> logged in"),
        ("host [2001:db8::8a2e:7334]:80", "host [<IPV6>]:80"),
        ("lives at 221B Old Mill Road, upstairs", "lives at <STREET>, upstairs"),
        ("ftp://ann:hunter2@fileserver/x", "ftp://<LOGIN>@fileserver/x"),
        ("IBAN: DE89 3704 0044 0532 0130 00.", "IBAN: <IBAN>."),
        (
            "Account no. 0012-3456-78, SSN 123-45-6789",
            "Account no. <ACCOUNT>, SSN <SSN>",
        ),
        ('API_TOKEN = "0a1b2c3d4e5f"', 'API_TOKEN = "<SECRET>"'),
    ],
)
def test_redacts_full_span_of_each_pii_kind(text, expected):
    assert redact(text, find_spans(text)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "meet @ noon, follow @someone, a@localhost",
        "version 1.2.3 of 300.1.1.1 at 12:30:45, in std::vector and a::b",
        "4111 1111 1111 1112, 1+2 = 3, IBAN DE89 3704 0044 0532 0130 01",
        " ".join(map(str, range(1900, 2100))),
        "+12345678901234567890 and 0.4111111111111111 1234",
        "the hotel 1234567 took into account 12 Roads; a token: goodwill; https://example.com:8080/a@b",
    ],
)
def test_pii_like_text_has_no_false_positives(text):
    assert find_spans(text) == []


def test_standalone_number_is_reported_once():
    assert [
        span.kind for span in find_spans("4111 1111 1111 1111 or +1 555 010 7788 then")
    ] == ["card", "phone"]


@pytest.mark.parametrize(
    "unit",
    ["1", "1.", "a@", "a", "+1 ", ":", "a:", "://", "://a:", "token=", "tel1", " Road"],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 50_000 + "@")
    assert time.process_time() - start_time < 3


def test_handles_edge_case_rows_and_column_name_collisions(frame, odd_documents):
    trailing_pii_df = frame(
        [(9, f"\U0001f600{samples.LONG_TEXT} a@b.example", None, None, None)],
        samples.DOCUMENT_SCHEMA,
    )
    rows = find_personal_data(
        samples.with_clashing_columns(odd_documents.union(trailing_pii_df), "pii")
    ).collect()
    start = len(samples.LONG_TEXT) + 2
    assert [row.pii for row in rows] == [[]] * 11 + [[("email", start, start + 11)]]
    assert samples.keeps_clashing_columns(rows) and row_multiset(
        redact_personal_data(odd_documents)
    ) == row_multiset(odd_documents)
    assert find_personal_data(odd_documents.limit(0)).isEmpty()


def test_redacts_only_selected_kinds(documents):
    docs_df = documents(["a@b.example at 192.0.2.7"])
    assert redact_personal_data(docs_df, ["ip"]).first().text == "a@b.example at <IP>"
    with pytest.raises(InputError, match="shoe_size"):
        redact_personal_data(docs_df, ["shoe_size"])


def test_corpus_pii_report_matches_regex_reference(spark, given_dir):
    def build_expected_row(doc_id, text):
        spans = find_spans_by_regex(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    docs = jobs.read_table(spark, given_dir, "documents")["doc_id", "text"].collect()
    assert row_multiset(jobs.personal_data_report(spark, given_dir).drop("spans")) == {
        build_expected_row(*doc): 1 for doc in docs
    }
