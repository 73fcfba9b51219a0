"""Test that fingerprint collision rates approximate generalised Jaccard similarity."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.llm.fingerprints import (
    fingerprint_terms,
    fingerprint_texts,
    estimate_similarity,
)
from isotherm.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import get_physical_plan

WEIGHTED_TERMS_SCHEMA = (
    "pair int, side int, terms array<struct<term: string, weight: double>>"
)


@pytest.mark.parametrize("n_terms", [1, 4, 200])
def test_collision_rate_approximates_generalised_jaccard_similarity(spark, n_terms):
    rng = np.random.default_rng(n_terms)
    rows = []
    expected = []
    for pair in range(300):
        left = rng.lognormal(0, 1.5, n_terms)
        right = left * rng.lognormal(0, 0.2 + pair % 3, n_terms)
        expected.append(np.minimum(left, right).sum() / np.maximum(left, right).sum())
        terms = [f"{pair}-{i}" for i in range(n_terms)]
        rows += [
            (pair, side, list(zip(terms, weights.tolist())))
            for side, weights in enumerate([left, right])
        ]
    fingerprints_df = fingerprint_terms(
        create_local_dataframe(spark, rows, WEIGHTED_TERMS_SCHEMA), ["pair", "side"]
    )
    estimates = sorted(
        fingerprints_df.groupBy("pair")
        .agg(estimate_similarity(F.min("fingerprint"), F.max("fingerprint")))
        .collect()
    )
    errors = np.array([similarity for _, similarity in estimates]) - expected
    assert all(abs(errors[noise_level::3].mean()) < 0.02 for noise_level in range(3))
    assert errors.std() < 0.07


def test_text_fingerprints_are_weighted_by_term_frequency(spark):
    docs_df = documents(
        spark,
        [
            (1, "Rain rain\train sun"),
            (2, "sun rain rain RAIN"),
            (3, "rain sun sun sun"),
        ],
    )
    fingerprints = dict(
        fingerprint_texts(docs_df, weight=lambda count: count).collect()
    )
    n_collisions = sum(
        fingerprints[1][pos : pos + 4] == fingerprints[3][pos : pos + 4]
        for pos in range(0, 256, 4)
    )
    assert fingerprints[1] == fingerprints[2] and 0.15 < n_collisions / 64 < 0.55


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    changed_suffix_row = (
        1,
        f"{long_text[: len(long_text) // 2]} {generate_text(15_000, 'end', vocabulary=10**6)}",
    )
    rows = fingerprint_texts(
        documents(spark, [*EDGE_CASE_ROWS, changed_suffix_row])
    ).collect()
    fingerprints = dict(rows)
    assert len(rows) == len(set(EDGE_CASE_ROWS)) + 1 and all(
        re.fullmatch("[0-9a-f]{256}", fingerprint) for _, fingerprint in rows
    )
    assert (
        fingerprints[900]
        == fingerprints[901]
        == fingerprints[902]
        == "0" * 256
        != fingerprints[903]
    )
    assert fingerprints[1] != fingerprints[-906]
    assert fingerprint_texts(documents(spark, [])).count() == 0


def test_ignores_terms_with_invalid_weights(spark):
    invalid_terms = [
        ("b", 0.0),
        ("c", -1.0),
        ("d", None),
        ("e", float("nan")),
        ("f", float("inf")),
        None,
    ]
    rows = [
        (1, 0, [("a", 2.0)]),
        (2, 0, [("a", 2.0), *invalid_terms]),
        (3, 0, invalid_terms),
        (4, 0, None),
    ]
    fingerprints = dict(
        fingerprint_terms(
            create_local_dataframe(spark, rows, WEIGHTED_TERMS_SCHEMA),
            ["pair"],
            samples=8,
        ).collect()
    )
    assert (
        fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
        == "0" * 32
    )


def test_plan_has_one_hash_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        fingerprint_texts(documents(spark, EDGE_CASE_ROWS[:5]).repartition(2))
    )
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Pandas|Arrow", plan
    )
