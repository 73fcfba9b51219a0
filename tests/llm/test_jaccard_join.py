"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm import jobs
from isotherm.llm.components import connected_components
from isotherm.llm.count_tree import CountTree, build_count_vectors
from isotherm.llm.jaccard_join import JaccardJoin, SimilarityConfig
from isotherm.llm.shingles import compute_shingle_sets, build_text_profiles
from isotherm.session import BROADCAST_ROWS_KEY, create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_statement,
    normalize_rows,
    make_word,
)
from tests.support import assert_same_rows, settings


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            make_word(rng.randrange(3))
        ] * rng.randrange(2)
    return " ".join(words)


CHAIN_WORDS = generate_text(140, "chain").split()
TEXTS = [
    *[apply_random_edits(generate_text(100, "crowd"), i % 9, i) for i in range(150)],
    *[apply_random_edits(generate_text(60, i // 4), i % 4, i) for i in range(60)],
    *[" ".join(CHAIN_WORDS[start : start + 50]) for start in range(0, 90, 6)],
    *[
        f"{generate_text(80, 'boilerplate')} {generate_text(n_words, -n_words)}"
        for n_words in range(5, 45)
    ],
    *["a b c d e f g", "a b c d e f g h", "a b c d e f g h i j k"],
    *["Two Words", "two\twords", "two words more", "É", "é"],
    *["a text with many copies"] * 30,
    *["one id", "with two different texts", "a row without an id", "", None],
]
ROWS = [*zip(random.Random(0).sample(range(800), len(TEXTS)), TEXTS), *EDGE_CASE_ROWS]

# Use tiny cells and batches so that the large near-duplicate cluster is split many times.
LOW_MEMORY_SETTINGS = SimilarityConfig(cell_shingles=2500, batch_bytes=80_000)


@cache
def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }


def compute_overlap(left_text, right_text):
    """Return the shingle intersection and union sizes if Jaccard similarity is at least 0.75, else None."""
    n_shared = len(shingles(left_text) & shingles(right_text))
    n_union = len(shingles(left_text)) + len(shingles(right_text)) - n_shared
    return (n_shared, n_union) if n_shared and 100 * n_shared >= 75 * n_union else None


@pytest.fixture(scope="module")
def join(spark):
    return JaccardJoin(documents(spark, ROWS), LOW_MEMORY_SETTINGS)


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_components_match_brute_force(spark, join, broadcast_rows):
    components = {doc_id: doc_id for doc_id, _ in ROWS}
    for (left_id, left_text), (right_id, right_text) in combinations(
        [row for row in ROWS if row[0] is not None], 2
    ):
        if components[left_id] != components[right_id] and compute_overlap(
            left_text, right_text
        ):
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    with settings(spark, {BROADCAST_ROWS_KEY: broadcast_rows}):
        actual = join.components().collect()
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, len(shingles(text)), components[doc_id]) for doc_id, text in ROWS
    )


def test_pairs_match_brute_force_on_distinct_texts(join):
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(
            (row for row in ROWS if row[0] is not None), reverse=True
        )
    }
    expected = [
        (*sorted([min_id_by_text[a], min_id_by_text[b]]), *compute_overlap(a, b))
        for a, b in combinations(min_id_by_text, 2)
        if compute_overlap(a, b)
    ]
    assert (3, 4) in [pair[2:] for pair in expected]
    assert normalize_rows(join.pairs().collect()) == normalize_rows(expected)


def test_count_tree_keeps_all_matches_and_prunes_most_other_pairs():
    texts = TEXTS[:265]
    hashes, bounds = compute_shingle_sets(pa.array(texts), 5)
    vectors = build_count_vectors(hashes, np.diff(bounds), 96)
    candidates = {
        pair
        for batch in CountTree(vectors).search(vectors, 75)
        for pair in zip(*batch)
        if pair[0] < pair[1]
    }
    matches = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if compute_overlap(texts[a], texts[b])
    }
    assert (
        matches <= candidates and len(candidates - matches) < 0.1 * len(texts) ** 2 / 2
    )


def test_shared_boilerplate_alone_produces_no_candidates(spark):
    rows = [
        (doc_id, f"{generate_text(60, 'boilerplate')} {generate_text(40, doc_id)}")
        for doc_id in range(50)
    ]
    profiles_df = build_text_profiles(documents(spark, rows), 5, 75, batch_bytes=10_000)
    assert [row.prefix for row in profiles_df.collect()] == [[]] * 50


def test_large_near_duplicate_cluster_requires_linear_work(spark, monkeypatch):
    def search_spy(join, tiles, spanning):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("tile").count().collect()
        )
        return original_search(join, tiles, spanning)

    tile_sizes = []
    original_search = JaccardJoin._search
    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    rows = [
        (
            doc_id,
            f"{apply_random_edits(generate_text(120, 'crowd'), 1, doc_id)} n{doc_id}",
        )
        for doc_id in range(3000)
    ]
    components_df = JaccardJoin(
        documents(spark, rows), SimilarityConfig(cell_shingles=5000)
    ).components()
    assert components_df.select("component_id").distinct().collect() == [(0,)]
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 6 * len(rows)


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 150)],
        (7, 7),
        (300, None),
    ]
    actual = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )


def test_job_matches_reference_sql(spark, sample):
    expected = run_statement("near_duplicate_groups", sample)
    assert len(expected["component_id"].unique()) < len(expected)
    assert_same_rows(jobs.near_duplicate_groups(spark, sample).toArrow(), expected)
