"""Test winnowing-based decontamination against brute-force n-gram matching."""

from __future__ import annotations

import re

import pytest

from isotherm.llm import jobs
from isotherm.llm.decontamination import build_contamination_report, drop_contaminated
from isotherm.session import BROADCAST_ROWS_KEY, create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_statement,
    normalize_rows,
)
from tests.support import assert_same_rows, get_physical_plan, settings

LONG_ITEM = generate_text(40, "item")
BENCHMARK_ITEMS = [
    (1, LONG_ITEM),
    (1, LONG_ITEM),
    (10, LONG_ITEM[: len(LONG_ITEM) // 2]),
    (2, "Über naïve"),
    (3, "twice"),
    (4, "la " * 12),
    (5, generate_text(9, "nine")),
    (6, generate_text(60, "binary", vocabulary=2)),
    (7, " ".join(EDGE_CASE_ROWS[-1][1].split()[-10:])),
    (8, None),
    (9, "?!"),
    (None, "a row"),
]
DOCS = [
    *[
        (
            start,
            f"{generate_text(start % 7, start)} {' '.join(LONG_ITEM.split()[start : start + 10])}",
        )
        for start in range(31)
    ],
    *[
        (100 + start, f"x {' '.join(LONG_ITEM.split()[start : start + 9])} y")
        for start in range(31)
    ],
    *[(200 + i, generate_text(50, i, vocabulary=2)) for i in range(20)],
    (300, LONG_ITEM.upper().replace(" ", ",\n")),
    (301, "la " * 30),
    (302, f"über naïve {generate_text(9, 'nine')}"),
    (None, LONG_ITEM),
    *EDGE_CASE_ROWS,
]


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(doc_id, text):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if item_id and split_words(item_text)
    ):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        }
        for pos in (
            pos
            for pos in range(len(words))
            if tuple(words[pos : pos + width]) in ngrams
        ):
            matched_positions.update(range(pos, pos + width))
            matched_item_ids.add(item_id)
    return doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_report_matches_brute_force(spark, benchmark, broadcast_rows):
    with settings(spark, {BROADCAST_ROWS_KEY: broadcast_rows}):
        report_df = build_contamination_report(documents(spark, DOCS), benchmark)
    assert normalize_rows(report_df.collect()) == normalize_rows(
        brute_force_contamination(*doc) for doc in DOCS
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))


def test_drop_contaminated_preserves_clean_rows_and_columns(spark, benchmark):
    docs_df = documents(spark, DOCS)
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    expected = [doc for doc in DOCS if not brute_force_contamination(*doc)[2]]
    assert normalize_rows(row[:2] for row in clean_df.collect()) == normalize_rows(
        expected
    )


def test_word_count_splits_exactly_on_separators(spark, benchmark):
    # Synthetic texts that place each character before, between and after letters.
    chars = map(chr, [*range(256), 0x2028, 0x1F600])
    docs = [
        (doc_id, f"{char}a{char}b{char}{char}c{char}")
        for doc_id, char in enumerate(chars)
    ]
    report_df = build_contamination_report(
        documents(spark, docs).repartition(2), benchmark
    )
    assert normalize_rows(report_df.collect()) == normalize_rows(
        brute_force_contamination(*doc) for doc in docs
    )
    assert "split(" in get_physical_plan(
        report_df
    ) and "regexp_" not in get_physical_plan(report_df)


def test_handles_empty_tables(spark, benchmark):
    assert build_contamination_report(documents(spark, []), benchmark).count() == 0
    assert build_contamination_report(
        documents(spark, DOCS[:1]), benchmark.limit(0)
    ).collect() == [(0, 10, 0, [])]


def test_job_matches_reference_sql(spark, sample):
    expected = run_statement("benchmark_contamination", sample)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_contamination(spark, sample).toArrow(), expected)
