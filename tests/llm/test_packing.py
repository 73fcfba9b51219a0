"""Test that sequence packing preserves every example and respects token, segment and loss-token limits."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from isotherm.llm import jobs
from isotherm.llm.frames import read_corpus
from isotherm.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    build_conversation_examples,
    build_document_examples,
    pack_by_dot_product,
    pack_examples,
)
from isotherm.session import create_local_dataframe
from isotherm.sources.outputs import materialize
from tests.llm.support import (
    BYTES,
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    encode,
    unpack_token_ids,
    generate_text,
    normalize_rows,
)


def validate_and_get_sequences(segments, limits):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        *offsets, length = accumulate(
            [segment.length for segment in sequence], initial=0
        )
        assert (
            [segment.offset for segment in sequence] == offsets
            and length <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert (
            sum(segment.asDict().get("loss_tokens", 0) for segment in sequence)
            <= limits.loss_tokens
        )
    return sequences


def test_dot_product_heuristic_pairs_items_with_complementary_demands():
    bins, offsets = pack_by_dot_product(
        np.array([[5, 5, 5, 5], [1, 1, 9, 9]]), np.array([10, 10])
    )
    assert bins.tolist() == [0, 1, 0, 1] and offsets.tolist() == [5, 5, 0, 0]


def test_raises_when_item_exceeds_bin_capacity():
    with pytest.raises(ValueError, match="capacity"):
        pack_by_dot_product(np.array([[11]]), np.array([10]))


def test_packing_edge_case_rows_is_lossless_and_independent_of_partitioning(spark):
    limits = SequenceLimits(tokens=1000, segments=3)
    docs_df = documents(spark, EDGE_CASE_ROWS)
    segments, repartitioned_segments = (
        pack_examples(
            build_document_examples(df), ["doc_id"], WORDS, limits, pool_bytes=100_000
        ).collect()
        for df in (docs_df, docs_df.repartition(3, "text"))
    )
    validate_and_get_sequences(segments, limits)
    encoded_docs = [
        (doc_id, [*encode(WORDS, text).ids, 2]) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, ids[start : start + 1000], len(ids))
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 1000)
    ]
    actual = [
        (
            segment.doc_id,
            segment.start,
            unpack_token_ids(segment.ids),
            segment.example_tokens,
        )
        for segment in segments
    ]
    assert normalize_rows(actual) == normalize_rows(expected)
    assert normalize_rows(segments) == normalize_rows(repartitioned_segments)


def test_conversation_loss_applies_only_to_assistant_turns(spark):
    # Synthetic conversation turns.
    turns = [
        (
            conv_id,
            turn,
            ("user", "assistant")[turn % 2],
            generate_text(1 + (7 * conv_id + turn) % 12, (conv_id, turn)),
        )
        for conv_id in range(40)
        for turn in range(1 + conv_id % 4)
    ]
    edge_cases = [
        turns[0],
        (None, 0, "user", "nowhere"),
        (1, None, "user", "never"),
        (40, 0, None, None),
    ]
    turns_df = create_local_dataframe(
        spark,
        [*turns[::-1], *edge_cases],
        "conv_id long, turn long, role string, text string",
    )
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=40)
    packed_df = materialize(
        pack_examples(build_conversation_examples(turns_df), ["conv_id"], BYTES, limits)
    )
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.conv_id, segment.start)
    )
    sequences = validate_and_get_sequences(segments, limits)

    encoded_turns = [
        (role, [*encode(BYTES, text).ids, 2])
        for _, _, role, text in [*turns, edge_cases[-1]]
    ]
    assert [
        token for segment in segments for token in unpack_token_ids(segment.ids)
    ] == [token for _, ids in encoded_turns for token in ids]
    expected_mask = bytes(
        role == "assistant" for role, ids in encoded_turns for _ in ids
    )
    assert b"".join(segment.loss_mask for segment in segments) == expected_mask
    assert all(segment.loss_tokens == sum(segment.loss_mask) for segment in segments)

    assembled = assemble_sequences(packed_df, limits).collect()
    assert len(assembled) == len(sequences)
    for row in assembled:
        sequence = sequences[row.sequence_id]
        assert row.ids == b"".join(segment.ids for segment in sequence).ljust(
            4 * 128, b"\0"
        )
        assert row.loss_mask == b"".join(
            segment.loss_mask for segment in sequence
        ).ljust(128, b"\0")
        assert row.segment_lengths == [segment.length for segment in sequence]


def test_empty_input_produces_no_segments(spark):
    assert jobs.pack_documents(documents(spark, [])).count() == 0


def test_job_packs_sample_data_with_low_padding_overhead(spark, sample):
    segments = jobs.packed_documents(spark, sample).collect()
    tokens_by_doc = {
        row.doc_id: [*encode(WORDS, row.text).ids, 2]
        for row in read_corpus(spark, sample, "documents").collect()
    }
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(segment.length for segment in segments) == n_tokens
    assert (
        len(validate_and_get_sequences(segments, SequenceLimits()))
        <= n_tokens // 4096 + 2
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[segment.doc_id][segment.start :][: segment.length], "<u4"
            )
        )
