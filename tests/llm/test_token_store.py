"""Test wavelet matrix queries against plain arrays, and token store write/read round trips."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from isotherm.llm import jobs
from isotherm.llm.frames import read_corpus
from isotherm.llm.token_store import TokenStore, write_token_store
from isotherm.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    BYTES,
    EDGE_CASE_ROWS,
    documents,
    encode,
    unpack_token_ids,
    generate_text,
    normalize_rows,
)

ROWS = [
    *[(doc_id, generate_text(40, doc_id)) for doc_id in range(300, 0, -1)],
    *EDGE_CASE_ROWS,
]


@settings(max_examples=60, deadline=None)
@given(
    length=st.sampled_from([0, 1, 7, 511, 512, 513, 3000]),
    variety=st.sampled_from([1, 2, 256, 257, 70_000]),
)
def test_wavelet_matrix_matches_linear_scan(length, variety):
    tokens = (np.random.default_rng(length).integers(variety, size=length) + 5).astype(
        "<u4"
    )
    matrix = WaveletMatrix.build(tokens)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in (0, *tokens[:3], *tokens[-1:]):
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        assert matrix.count(token, length // 3, length) == np.count_nonzero(
            tokens[length // 3 :] == token
        )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("store")
    write_token_store(documents(spark, ROWS), str(path), BYTES, shard_bytes=10_000)
    return path


def test_documents_round_trip_in_id_order_including_edge_cases(spark, folder):
    store = TokenStore(spark, str(folder))
    stored_docs = sorted(store.documents().collect(), key=lambda row: row.start)
    expected = [(doc_id, [*encode(BYTES, text).ids, 2]) for doc_id, text in ROWS]
    assert normalize_rows(
        (row.doc_id, unpack_token_ids(row.ids)) for row in stored_docs
    ) == normalize_rows(expected)
    assert [row.doc_id for row in stored_docs] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in stored_docs] == list(
        accumulate([row.n_tokens for row in stored_docs[:-1]], initial=0)
    )
    assert len(list(folder.glob("shards/part-*"))) == store.shards.count() > 8


def test_range_count_and_occurrence_queries_span_shards(spark, folder):
    store = TokenStore(spark, str(folder))
    stored_docs = sorted(store.documents().collect(), key=lambda row: row.start)
    corpus = [token for row in stored_docs for token in unpack_token_ids(row.ids)]
    start = len(corpus) - 20_000
    query_token = corpus[-1000]
    assert (
        sorted(store.tokens_between(start, len(corpus) + 9).collect())
        == list(enumerate(corpus))[start:]
    )
    assert dict(store.counts([2, query_token, 50_000]).collect()) == {
        2: len(ROWS),
        query_token: corpus.count(query_token),
        50_000: 0,
    }
    expected_occurrences = [
        (row.start + offset, row.doc_id, offset)
        for row in stored_docs
        for offset, token in enumerate(unpack_token_ids(row.ids))
        if token == query_token
    ]
    assert normalize_rows(store.occurrences(query_token).collect()) == normalize_rows(
        expected_occurrences
    )


def test_raises_when_overwriting_store_or_reading_incomplete_store(
    spark, folder, tmp_path
):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, []), str(folder), BYTES)
    with pytest.raises(FileNotFoundError, match="token store"):
        TokenStore(spark, str(tmp_path))


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), BYTES)
        .documents()
        .count()
        == 0
    )


def test_job_matches_reference_on_sample_data(spark, sample):
    docs = sorted(read_corpus(spark, sample, "documents").collect())
    encoded_docs = [np.array([*encode(BYTES, row.text).ids, 2], "<u4") for row in docs]
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(docs, starts, encoded_docs)
    ]
    assert sorted(jobs.wavelet_token_store(spark, sample).collect()) == expected
