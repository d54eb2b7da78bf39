"""The Markov models distinguish secret keys from identifiers. All credentials here are synthetic."""

import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxlists.llm import secret_scan
from rxlists.llm.jobs import secret_report
from rxlists.llm.spans import build_span_report
from rxlists.llm.tables import read_corpus_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    digest_row,
    make_documents_df,
)

KINDS = ["assign", "access", "hex"]
REFERENCE_RULES = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        2,
        6,
    ),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *" =:\"'.İ",
    "Token",
    "toKen",
    "API_key",
    "secret=",
    "AKIA",
    "X7Y8Z9W0",
    "012345ab",
]

IDENTIFIERS = """
    getUserAccountBalanceById AbstractSingletonProxyFactoryBean MAX_CONNECTION_RETRY_COUNT
    internationalization usr/local/share/applications quick-brown-fox-jumps-over-2024
    Donaudampfschifffahrtsgesellschaft xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx test_parse_utf8_headers_v2
    HttpServletRequestWrapper ---------------------------------------- 12345678901234567890
""".split()


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    return secret_scan.fit_randomness_model(secret_scan.bootstrap_samples(documents_df))


def find_reference_spans(text):
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [(KINDS[rule_index], start, end) for start, rule_index, end in matches]


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
@settings(deadline=None, max_examples=1000)
def test_base_spans_match_reference_regexes(model, text):
    assert [
        span[:3] for span in model.scan_texts([text])[0] if span.base
    ] == find_reference_spans(text)


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir, "documents").collect()
    expected = [
        digest_row(row.doc_id, find_reference_spans(row.text), KINDS) for row in rows
    ]
    assert to_multiset(secret_report(spark, sample_dir).drop("spans")) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_unseen_keys_are_classified_as_random(model, alphabet):
    rng = random.Random(1)
    spans_per_key = model.scan_texts(
        ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    )
    assert sum(spans == [("random", 0, 32, False)] for spans in spans_per_key) >= 285


def test_out_of_domain_identifiers_are_not_flagged(model):
    assert [
        name for name, spans in zip(IDENTIFIERS, model.scan_texts(IDENTIFIERS)) if spans
    ] == []


def test_sample_corpus_random_spans_occur_only_in_documents_with_base_spans(
    spark, sample_dir, model
):
    secrets_df = secret_scan.find_secrets(
        read_corpus_table(spark, sample_dir, "documents"), model
    )
    base_flags = [{span.base for span in row.spans} for row in secrets_df.collect()]
    assert {True, False} in base_flags and {False} not in base_flags


def test_randomness_model_learns_from_labels(spark):
    rows = [
        ("ab" * 9, True),
        ("cd" * 9, False),
        (None, True),
        ("é", False),
        ("cd" * 9, None),
    ]
    samples_df = spark.createDataFrame(rows, "sample string, is_random boolean")
    ratios = secret_scan.fit_randomness_model(samples_df).log_likelihood_ratios(
        ["abab", "cdcd"]
    )
    assert ratios[0] > 0 > ratios[1]


def test_report_and_redaction_handle_edge_case_rows(spark, model):
    clean_rows = EDGE_CASE_ROWS[:-1]
    key = "q8ZrT2xK9vLm4WpJ7cYd3HsB"
    documents_df = make_documents_df(
        spark, [*clean_rows, (9, f"😀 passwd: letmein {LONG_TEXT} {key}")]
    )
    start = len(LONG_TEXT) + 19

    report_df = build_span_report(
        secret_scan.find_secrets(documents_df, model), secret_scan.BASE_KINDS
    )
    assert to_multiset(report_df.drop("base_sha256")) == to_multiset(
        [(doc_id, 0, 0, 0, "") for doc_id, _ in clean_rows]
        + [(9, 1, 0, 0, f"assign:2:17,random:{start}:{start + len(key)}")]
    )
    expected_df = make_documents_df(
        spark, [*clean_rows, (9, f"😀 [ASSIGN] {LONG_TEXT} [RANDOM]")]
    )
    assert to_multiset(secret_scan.redact_secrets(documents_df, model)) == to_multiset(
        expected_df
    )


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    model = secret_scan.fit_randomness_model(secret_scan.bootstrap_samples(empty_df))
    assert not model.log_ratios.any()
    assert secret_scan.find_secrets(empty_df, model).isEmpty()
