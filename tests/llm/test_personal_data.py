"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelmill.llm.identifiers import KINDS, find_identifiers
from funnelmill.llm.personal_data import (
    Policy,
    disclosing_terms,
    find_personal_data,
    sanitise,
)
from funnelmill.llm.queries import personal_data_spans
from tests.comparison import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SNIPPETS = [
    *"@._-+ (é01a",
    "b.c",
    "255.",
    "256.",
    "1.2.",
    "4111 1111 1111 1111",
    "000000",
    "+1 (555) 010",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def make_email_corpus() -> list[tuple]:
    """Build a corpus in which two names co-occur with one email address.

    One of the names shares its prefix with a common word and also occurs once without the address.
    """
    email_texts = [
        f"{prose(n, 15)} the Zoë Quillon, Z@x.example {prose(-n, 3)}"
        for n in range(1, 5)
    ]
    near_duplicates = [
        f"the copied page names 10.0.0.1 {prose(9, 10)} {n}" for n in range(5)
    ]
    clean_texts = [f"the quiet {prose(n, 10)}" for n in range(20, 110)]
    return list(
        enumerate([*email_texts, "é🙂 ask Quillon", *near_duplicates, *clean_texts])
    )


@settings(database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(SNIPPETS), max_size=30).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert [
        identifier[:3] for identifier in find_identifiers(text)
    ] == reference_pii_spans(text)


def test_query_finds_every_identifier_and_no_spans_in_other_documents(spark, corpus):
    actual = {
        doc_id: rest for doc_id, *rest in personal_data_spans(spark, corpus).collect()
    }
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        spans = sorted(reference_pii_spans(text), key=lambda span: span[1])
        expected = [":".join(map(str, span)) for span in spans]
        *counts, digest, all_spans = actual.pop(doc_id)
        assert counts == [[span[0] for span in spans].count(kind) for kind in KINDS]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert re.findall(r"\b(?!term)[a-z]+:\d+:\d+", all_spans) == expected and bool(
            all_spans
        ) == bool(expected)
    assert not actual


@pytest.mark.parametrize("copies", [0, 50])
def test_disclosure_is_pmi_over_information_content_regardless_of_duplicates(
    spark, copies
):
    rows = make_email_corpus() + make_email_corpus()[:1] * copies
    assert rows_of(disclosing_terms(documents(spark, rows))) == [
        (
            "quillon",
            pytest.approx(math.log(4 * 100 / (5 * 4)) / math.log(100 / 4)),
            "qui*",
        ),
        ("zoë", 1.0, "[REDACTED]"),
    ]


def test_disclosing_terms_are_generalised_or_redacted_in_every_document(
    spark, at_scale
):
    df = with_conflicting_columns(
        documents(
            spark, [*make_email_corpus(), (200, None), (201, "+1.2.3.4 555 0100!")]
        )
    )
    sanitised_df = sanitise(df, Policy(protected=frozenset({"copied"})))
    texts = dict(rows_of(sanitised_df, "doc_id", "text"))
    assert sanitised_df.columns == df.columns and len(texts) == 102
    assert texts[0] == f"{prose(1, 15)} the [REDACTED] qui*, [EMAIL] {prose(-1, 3)}"
    assert texts[5] == f"the [PROTECTED] page names [IP] {prose(9, 10)} 0"
    assert (texts[4], texts[10], texts[200], texts[201]) == (
        "é🙂 ask qui*",
        make_email_corpus()[10][1],
        None,
        "[PHONE]!",
    )


def test_returns_spans_for_edge_case_long_and_duplicate_rows(spark):
    long_text = f"{'a' * 1_500_000} {'1' * 1_000_000}.1.1.1 🙂 a@b.c"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, "1.2.3.4@a.b"),
        (21, "1.2.3.4@a.b"),
        (None, "+123456789"),
    ]
    actual = rows_of(
        find_personal_data(with_conflicting_columns(documents(spark, rows))),
        "doc_id",
        "spans",
    )
    overlapping = [("email", 0, 11), ("ip", 0, 7)]
    expected = [
        *[[]] * len(EDGE_CASE_TEXTS),
        [("email", len(long_text) - 5, len(long_text))],
        overlapping,
        overlapping,
        [("phone", 0, 10)],
    ]
    assert [[span[:3] for span in spans] for _, spans in actual] == expected


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()
