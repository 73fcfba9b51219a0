"""Test per-section token counts against a token-by-token reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from isotherm.llm import jobs
from isotherm.llm.attribution import ATTRIBUTION_RULES, attribute_tokens, concat_fields
from isotherm.llm.frames import read_corpus
from isotherm.session import create_local_dataframe
from tests.llm.support import BYTES, EDGE_CASE_ROWS, documents, encode, generate_text

SECTIONED_DOC_SCHEMA = "doc_id long, text string, sections array<struct<name: string, start: long, end: long>>"


def allocate_tokens_reference(text, sections, rule):
    counts = [0.0] * len(sections)
    crossing_counts = [0] * len(sections)
    for start, end in encode(BYTES, text).offsets:
        overlaps = {
            idx: min(end, high) - max(start, low)
            for idx, (_, low, high) in enumerate(sections)
        }
        overlaps = {idx: size for idx, size in overlaps.items() if size > 0}
        section_by_rule = {
            "first": min(overlaps),
            "last": max(overlaps),
            "majority": max(overlaps, key=overlaps.get),
        }
        for idx, size in overlaps.items():
            counts[idx] += (
                size / (end - start)
                if rule == "proportional"
                else idx == section_by_rule[rule]
            )
            crossing_counts[idx] += len(overlaps) > 1
    return counts, crossing_counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_reference_at_random_boundaries(spark, rule):
    rng, rows = random.Random(1), []
    for doc_id in range(30):
        text = f"internationalization 😀 of {generate_text(8, doc_id)} understanding"
        bounds = [0, *sorted(rng.choices(range(len(text) + 1), k=15)), len(text)]
        rows.append(
            (
                doc_id,
                text,
                [("part", low, high) for low, high in zip(bounds, bounds[1:])],
            )
        )
    actual = sorted(
        attribute_tokens(
            create_local_dataframe(spark, rows, SECTIONED_DOC_SCHEMA),
            BYTES,
            F.col("sections"),
            rule,
        ).collect()
    )
    expected = [
        allocate_tokens_reference(text, sections, rule) for _, text, sections in rows
    ]
    assert [row.n_tokens for row in actual] == pytest.approx(
        [count for counts, _ in expected for count in counts]
    )
    assert [row.n_crossing for row in actual] == [
        count for _, crossing_counts in expected for count in crossing_counts
    ]


def test_handles_gaps_overlaps_and_invalid_sections(spark):
    sections = [
        ("late", 4, 9),
        None,
        ("early", 2, 6),
        ("open", 3, None),
        ("beyond", 11, 99),
    ]
    df = create_local_dataframe(
        spark, [(1, "one two three", sections), (2, "none", None)], SECTIONED_DOC_SCHEMA
    )
    actual = sorted(attribute_tokens(df, BYTES, F.col("sections")).collect())
    expected = [
        (None, 0, 2),
        ("early", 2, 6),
        ("late", 6, 9),
        (None, 9, 11),
        ("beyond", 11, 13),
        (None, 0, 4),
    ]
    assert [(row.name, row.start, row.end) for row in actual] == expected


def test_counts_field_tokens_in_concatenated_text(spark):
    rows = [(1, "A title", "and its body"), (2, None, "alone")]
    df = create_local_dataframe(spark, rows, "doc_id long, title string, body string")
    concatenated_df = concat_fields(df, ["title", "body"], " ")
    counts_df = attribute_tokens(concatenated_df, BYTES, F.col("sections")).filter(
        "name is not null"
    )
    assert sorted(
        (row.doc_id, row.name, row.n_tokens) for row in counts_df.collect()
    ) == [
        (1, "body", 3),
        (1, "title", 2),
        (2, "body", 1),
        (2, "title", 0),
    ]


def test_preserves_token_totals_for_edge_case_rows(spark):
    rows = attribute_tokens(documents(spark, EDGE_CASE_ROWS), BYTES).collect()
    actual = Counter()
    expected = Counter()
    for row in rows:
        actual[row.doc_id] += row.n_tokens
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(encode(BYTES, text))
    assert actual == expected and sum(row.section == 0 for row in rows) == len(
        EDGE_CASE_ROWS
    )
    assert attribute_tokens(documents(spark, []), BYTES).count() == 0


def test_job_matches_reference_on_sample_data(spark, sample):
    rows = sorted(jobs.section_token_counts(spark, sample).collect())
    for doc in read_corpus(spark, sample, "documents").collect():
        sections = [row for row in rows if row.doc_id == doc.doc_id]
        counts, _ = allocate_tokens_reference(
            doc.text, [(row.name, row.start, row.end) for row in sections], "majority"
        )
        assert (
            [row.n_tokens for row in sections] == counts
            and sum(counts) == sections[0].doc_tokens
            and sections[0].name == "lead"
        )
