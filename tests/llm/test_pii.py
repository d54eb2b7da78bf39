"""Anchor expansion finds all base pattern matches plus extended PII. All PII here is synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from rxlists.llm.jobs import personal_data_report
from rxlists.llm.pii import BASE_KINDS, find_pii, redact_pii, scan_texts
from rxlists.llm.spans import mask_text, build_span_report
from rxlists.llm.tables import read_corpus_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    digest_row,
    make_documents_df,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_digits = [
        d * 2 - 9 * (d > 4) if i % 2 else d
        for i, d in enumerate(reversed(extract_digits(text)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..+- ()aİ😀07:",
    "x.org",
    "1.2.3",
    "255",
    "256",
    "+90 ",
    "4111 1111 ",
    "1111" * 2,
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
@settings(deadline=None, max_examples=1500)
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in scan_texts([text])[0] if span.base
    ] == find_reference_spans(text)


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir, "documents").collect()
    expected = [
        digest_row(row.doc_id, find_reference_spans(row.text), REFERENCE_RULES)
        for row in rows
    ]
    assert to_multiset(
        personal_data_report(spark, sample_dir).drop("spans")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("İ a@b.example.org, 010.0.0.1.", "İ [EMAIL], [IP]."),
        ("+1 (202) 555-0147 4111111111111111 ok", "[PHONE] [CARD] ok"),
        ("10.0.0.17 4111 1111 1111 1111 12", "[IP] [CARD] 12"),
        ("amex 3782 822463 10005", "amex [CARD]"),
        (
            "ask ayşe@örnek.example or kim [at] example [DOT] org",
            "ask [EMAIL] or [EMAIL]",
        ),
        ("ftp://kim:pw!@localhost/a", "ftp://[LOGIN]@localhost/a"),
        ("from 2001:db8::8a2e:370:7334.", "from [IP]."),
        ("GB82 WEST 1234 5698 7654 32 AND GB82WEST12345698765432", "[IBAN] AND [IBAN]"),
        (
            "Account no. 12-345678, SSN: 219-09-9999",
            "Account no. [ACCOUNT], SSN: [IDENTITY]",
        ),
        ("Tel: (0312) 555 01 47", "Tel: [PHONE]"),
        ("at 12b Old Mill Road today", "at [ADDRESS] today"),
    ],
)
def test_span_boundaries(text, expected):
    assert mask_text(text, scan_texts([text])[0]) == expected


def test_near_matches_are_not_flagged():
    texts = [
        "@handle, a@b, 1.2.3, 1.2.3.256, +1 23, 12:30:45, std::vector, https://example.org/a",
        "4111 1111 1111 1112, GB83 WEST 1234 5698 7654 32, SSN 000-12-3456, account 12",
        "hotel: 1234567, the 5 Main Streets, 2 miles down the road",
    ]
    assert scan_texts(texts) == [[], [], []]


@pytest.mark.parametrize(
    "unit", ["1", "1 ", "1.", "a@", "+1", ":", "a", "AB12 ", "://", "acct "]
)
def test_scans_repetitive_input_in_linear_time(unit):
    (spans,) = scan_texts([unit * 60_000 + "; kim@example.org"])
    assert spans[0][:2] == ("email", len(unit) * 60_000 + 2)


def test_report_and_redaction_handle_edge_case_rows(spark):
    clean_rows = EDGE_CASE_ROWS[:-1]
    documents_df = make_documents_df(
        spark, [*clean_rows, (9, f"😀 1.2.3.4 {LONG_TEXT} a@b.example")]
    )
    end = len(LONG_TEXT) + 22
    spans = f"email:{end - 11}:{end},ip:2:9"

    assert to_multiset(
        build_span_report(find_pii(documents_df), BASE_KINDS)
    ) == to_multiset(
        [
            (doc_id, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "")
            for doc_id, _ in clean_rows
        ]
        + [(9, 1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)]
    )
    redacted_df = redact_pii(documents_df.withColumn("n", length("text")), "n")
    expected_df = make_documents_df(
        spark, [*clean_rows, (9, f"😀 [IP] {LONG_TEXT} [EMAIL]")]
    )
    assert to_multiset(redacted_df) == to_multiset(
        expected_df.withColumn("n", length("text"))
    )


def test_empty_table(spark):
    assert find_pii(make_documents_df(spark, [])).isEmpty()
    assert redact_pii(make_documents_df(spark, [])).isEmpty()
