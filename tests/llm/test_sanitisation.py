"""Test PII detection against reference regexes, and the masking of identifiers and quasi-identifiers.

All names, addresses and numbers here are synthetic.
"""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from isotherm.llm import jobs
from isotherm.llm.frames import read_corpus
from isotherm.llm.identifiers import PII_PREFILTER_REGEX, PII_KINDS, find_identifiers
from isotherm.llm.sanitisation import sanitise
from isotherm.session import BROADCAST_ROWS_KEY
from tests.llm.support import EDGE_CASE_ROWS, documents, normalize_rows
from tests.support import settings

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NUMBERS = ["1.2", ".255", ".0256", "4111 1111 ", "1111-1111", "+1 (555) ", "010-0199"]
FRAGMENTS = [*"@._-+() é😀\n07", "a", "b.c", "a@b", *NUMBERS]


def find_spans_reference(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            passes_luhn = (
                sum(
                    sum(map(int, str(digit * (1 + pos % 2))))
                    for pos, digit in enumerate(digits)
                )
                % 10
                == 0
            )
            is_valid = {
                "email": True,
                "card": 14 <= len(digits) <= 19 and passes_luhn,
                "phone": 10 <= len(digits) <= 15,
            }
            if (
                max(map(int, match[0].split("."))) <= 255
                if kind == "ip"
                else is_valid[kind]
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@examples(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=20).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == find_spans_reference(text)
    assert re.search(PII_PREFILTER_REGEX, text) or not find_spans_reference(text)


def test_scans_long_character_runs_in_linear_time():
    text = " ".join(["a" * 10**6, "1" * 10**5, "0" * 10**5 + "1.2.3.4", "x@y.z"])
    assert [span.kind for span in find_identifiers(text)] == ["ip", "email"]


CASES = [
    *[(doc_id, f"the quiet doctor visit{doc_id}", None) for doc_id in range(40)],
    *[
        (
            n,
            f"the doctor (Quillon) Xzavier, q@clinic.example n{n}",
            f"the doctor (qui*) <TERM>, <EMAIL> n{n}",
        )
        for n in range(50, 55)
    ],
    (60, "Xzavier alone", None),
    *[(61, "copied Rarename at 10.0.0.1", "copied <TERM> at <IP>")] * 4,
    (
        62,
        "😀 +1 555 010 0199 or 4111 1111 1111 1111@pay.example.",
        "😀 <PHONE> or <CARD>.",
    ),
    (63, "999.1.1.1 and 4111 1111 1111 1112", None),
    *[(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS],
]


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_generalises_or_redacts_quasi_identifiers_and_preserves_other_terms(
    spark, broadcast_rows
):
    docs_df = documents(spark, [case[:2] for case in CASES])
    with settings(spark, {BROADCAST_ROWS_KEY: broadcast_rows}):
        masked_df = sanitise(docs_df)
    rows = masked_df.collect()
    assert sorted(masked_df.columns) == sorted(docs_df.columns)
    assert normalize_rows(row[:2] for row in rows) == normalize_rows(
        (doc_id, masked_text or text) for doc_id, text, masked_text in CASES
    )
    (spans,) = [row.spans for row in rows if row.doc_id == 50]
    assert spans == [
        ("term", 12, 19, "qui*"),
        ("term", 21, 28, "<TERM>"),
        ("email", 30, 46, "<EMAIL>"),
    ]


def test_masks_terms_associated_with_rare_identifiers(spark):
    cases = [
        *[(f"ask the quiet doctor visit{i}",) * 2 for i in range(20)],
        ("ask doctor Quillon q@clinic.example", "ask doctor qui* <EMAIL>"),
        ("ask Xzavier 10.0.0.2", "ask <TERM> <IP>"),
        ("the doctor Xzavier 10.0.0.2 once", "the doctor <TERM> <IP> once"),
        (
            "ask Doctor yarrow at t.yarrow@clinic.example",
            "ask Doctor <TERM> at <EMAIL>",
        ),
        (
            "Seldom ask the quiet doctor about it 10.0.0.3",
            "Seldom ask the quiet doctor about it <IP>",
        ),
    ]
    masked_df = sanitise(documents(spark, enumerate(text for text, _ in cases)))
    assert sorted(row[:2] for row in masked_df.collect()) == list(
        enumerate(masked_text for _, masked_text in cases)
    )


def test_job_reports_pii_spans_in_sample_data(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, sample).collect()
    }
    assert any(row.spans for row in rows_by_id.values())
    for doc in read_corpus(spark, sample, "documents").collect():
        spans, row = find_spans_reference(doc.text), rows_by_id[doc.doc_id]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            formatted_spans
        ) == bool(row.spans)
