"""PII tests. All addresses, numbers and secrets are synthetic or published examples."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries
from storepulse.llm.personal_data import (
    BASE_DETECTORS,
    find_personal_data,
    find_spans,
    redact,
)
from tests.building import assert_rows, collect_tuples
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows


def reference_base_spans(text: str) -> list[tuple]:
    def reversed_digits(value: str) -> list[int]:
        return [int(c) for c in reversed(value) if c.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_digits = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(reversed_digits(value))
        )
        return (
            16 <= len(reversed_digits(value)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a@._+-( é",
    "@b.c",
    "1",
    "00",
    "256",
    "1.2.",
    "+1 555",
    "0100",
    "4111111111111111",
]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    actual = [span[:3] for span in find_spans(text) if span.kind in BASE_DETECTORS]
    assert actual == reference_base_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.example_c@d.example", "<email><email>"),
        ("10.0.0.255 and 10.0.0.256", "<ip> and 10.0.0.256"),
        ("4111-1111 1111-1111, 4111111111111112", "<card>, 4111111111111112"),
        ("+1 (202) 555-0100 or +1 555", "<phone> or +1 555"),
        ("to GB82 WEST 1234 5698 7654 32 today", "to <iban> today"),
        ("to GB83 WEST 1234 5698 7654 32 today", None),
        ("amex 378282246310005", "amex <short_card>"),
        ("parcel 378282246310005", None),
        ("call 202-555-0100", "call <local_phone>"),
        ("call +1 202-555-0100", "call <phone>"),
        ("call about order 202-555-0100", None),
        ("SSN 123-45-6789, not 000-45-6789", "SSN <ssn>, not 000-45-6789"),
        ('token = "0123456789abcdef0123456789abcdef"', 'token = "<secret>"'),
        ("commit 0123456789abcdef0123456789abcdef", None),
        ("+10.20.30.40", "<phone>"),
    ],
)
def test_redaction_depends_on_checksums_and_context(text, expected):
    assert redact(text, find_spans(text)) == (expected or text)


def test_context_adjusts_score_without_dropping_base_spans():
    scores = [
        find_spans(f"{word} 10.0.0.1")[0].score for word in ("version", "see", "login")
    ]
    assert scores == [0.3, 0.6, 0.9]


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "0.", "a@", "+1("])
def test_scans_long_repetitive_input_in_linear_time(unit):
    spans = find_spans(unit * 200_000 + "; x@y.example")
    assert [span.start for span in spans if span.kind == "email"] == [
        200_000 * len(unit) + 2
    ]


def test_handles_edge_case_rows_and_uses_code_point_offsets(spark):
    docs_df = documents(spark, [*make_edge_case_rows(), (1, "\U0001f600é x@y.example")])
    pii_df = find_personal_data(docs_df)
    expected = [(row[0], row[1] or "") for row in make_edge_case_rows()] + [
        (1, "\U0001f600é <email>")
    ]
    assert_rows(pii_df.select("doc_id", "redacted"), expected)
    assert_rows(
        pii_df.selectExpr("doc_id", "inline(spans)"), [(1, "email", 3, 14, 0.8)]
    )
    assert_rows(find_personal_data(documents(spark, [])), [])


def test_query_span_counts_and_digests_match_reference_on_sample(spark, sample_dir):
    result = {
        row[0]: row[1:]
        for row in collect_tuples(queries.personal_data_spans(spark, sample_dir))
    }
    for row in read_sample_rows(sample_dir, "documents"):
        spans = reference_base_spans(row["text"] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        *counts, digest, all_spans = result[row["doc_id"]]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS
        ]
        assert digest == sha256(
            serialized.encode()
        ).hexdigest() and all_spans.startswith(serialized)
    assert all(any(row[kind] for row in result.values()) for kind in range(4))
