"""Test that the external shuffle produces a uniform, reproducible permutation in balanced shards."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from isotherm.llm import jobs
from isotherm.llm.frames import hash_rows, read_corpus
from isotherm.llm.shuffle import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, normalize_rows

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(800)]


def assert_shards_balanced_and_contiguous(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) == set(range(n_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_fisher_yates_permutations_are_uniformly_distributed():
    counts = Counter(tuple(fisher_yates(4, seed)) for seed in range(4800))
    assert (
        len(counts) == 24 and 150 < min(counts.values()) <= max(counts.values()) < 250
    )


def test_writes_all_rows_in_slot_order_including_edge_cases(spark, tmp_path):
    docs_df = documents(spark, [*ROWS, *EDGE_CASE_ROWS])
    output_df = write_shards(
        shuffle_into_shards(docs_df, 7, bucket_bytes=30_000), str(tmp_path / "shards")
    )
    rows = output_df.collect()
    assert sorted(output_df.columns) == sorted(docs_df.columns)
    assert normalize_rows((row.doc_id, row.text) for row in rows) == normalize_rows(
        [*ROWS, *EDGE_CASE_ROWS]
    )
    assert_shards_balanced_and_contiguous(rows, 7)
    for file in tmp_path.glob("shards/shard=*/part-*"):
        assert (np.diff(pq.ParquetFile(file).read(["slot"])["slot"]) > 0).all()


def test_order_is_random_and_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(df, seed):
        shuffled_df = shuffle_into_shards(df, 3, seed=seed, bucket_bytes=10_000).select(
            "shard", "slot", "doc_id"
        )
        return [row.doc_id for row in sorted(shuffled_df.collect())]

    docs_df = documents(spark, ROWS)
    doc_ids = get_shuffled_ids(docs_df, 1)
    assert (
        doc_ids
        == get_shuffled_ids(docs_df.repartition(5, "text"), 1)
        != get_shuffled_ids(docs_df, 2)
    )
    assert (
        abs(np.corrcoef(doc_ids, range(len(doc_ids)))[0, 1])
        < 0.12
        > abs(np.corrcoef(doc_ids[1:], doc_ids[:-1])[0, 1])
    )


def test_duplicate_rows_get_distinct_hashes(spark):
    hashes_df = hash_rows(
        documents(spark, [(1, "same")] * 2500 + [(None, None)] * 3), ["doc_id"], 0
    ).select("row_hash")
    assert len(set(hashes_df.collect())) == 2503


def test_fewer_rows_than_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 24).count() == 0
    assert [
        row.slot
        for row in shuffle_into_shards(documents(spark, ROWS[:3]), 24).collect()
    ] == [0, 0, 0]


def test_job_assigns_sample_documents_to_balanced_shards(spark, sample):
    rows = jobs.shuffled_shards(spark, sample).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_corpus(spark, sample, "documents").collect()
    }
    expected = [
        (doc_id, len(text_bytes) + 8, zlib.crc32(text_bytes), "rows")
        for doc_id, text_bytes in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert_shards_balanced_and_contiguous(rows, 24)
