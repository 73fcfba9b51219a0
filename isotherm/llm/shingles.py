"""Shingle sets and prefix filtering for finding candidate pairs of similar texts.

Under a global shingle ordering, two sets with Jaccard similarity t share a shingle in their prefixes,
the first 1 - t of each set (Chaudhuri, Ganti and Kaushik 2006). With the rarest shingles first, most
prefixes contain only shingles unique to their text, and boilerplate stays out of the others.

To count shingles, texts are partitioned into batches and shingles into the same number of buckets. Each
batch sends one packed row of counts to each bucket and receives totals for shingles found in multiple texts.
Each shingle is therefore shuffled once per batch, in about four bytes, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    combine_hashes,
    pack_binary,
    concat_ranges,
    run_offsets,
    split_words,
    unique_counts,
    unpack_binary,
)
from isotherm.llm.frames import estimate_partition_count, text_digest

BATCH_BYTES = 6 << 20

_MAX_SEEN_TEXTS = 500_000

# With two anchors, a text can still match its cluster on the second if an edit removed the first.
_NUM_ANCHORS = 2

_COUNTS_SCHEMA = "batch long, bucket long, codes binary, counts binary"
_PROFILE_SCHEMA = (
    "digest binary, class_id long, n_shingles long, prefix array<long>, n_indexed long, "
    "anchors array<struct<shingle: long, holders: long>>, text string"
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets into them.

    ASCII case is ignored. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = words.counts
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        combine_hashes(rolling_hashes, padded[shift : shift + len(rolling_hashes)])

    sizes = np.maximum(n_words - width + 1, n_words > 0)
    hashes = rolling_hashes[concat_ranges(starts[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def build_text_profiles(
    docs: DataFrame, width: int, threshold_pct: int, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, ``n_shingles`` and shared ``prefix`` shingles.

    ``class_id`` is the minimum ``doc_id`` with that text. In a matching pair, the smaller set has a common
    shingle within its first ``n_indexed`` (Xiao et al. 2008). ``anchors`` are the shared shingles with the
    smallest hashes, which near-duplicates usually have in common. A text with no shared prefix shingle
    cannot match any other, so it has no anchors and a null ``text`` in the output.
    """
    n_partitions = estimate_partition_count(
        docs, F.octet_length("text") + 64, batch_bytes
    )
    texts = (
        docs.select(text_digest(), "doc_id", "text")
        .mapInArrow(
            _deduplicate_across_batches, "digest binary, doc_id long, text string"
        )
        .withColumn("batch", F.pmod(F.xxhash64("digest"), F.lit(n_partitions)))
    )

    def count_shingles(batch: pa.Table) -> pa.Table:
        hashes, _ = compute_shingle_sets(_deduplicate_batch(batch)["text"], width)
        keys, counts = unique_counts(_build_count_keys(hashes, n_partitions))
        offsets = run_offsets(keys >> 32)
        batch_ids = np.full(len(offsets) - 1, batch["batch"][0].as_py())
        return _build_counts_table(
            batch_ids, keys[offsets[:-1]] >> 32, keys, counts, offsets
        )

    def build_profiles(batch: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _profile_batch(
            _deduplicate_batch(batch), shared_counts, width, threshold_pct, n_partitions
        )

    shared_counts = (
        texts.groupBy("batch")
        .applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
    )
    return (
        texts.groupBy("batch")
        .cogroup(shared_counts.groupBy("batch"))
        .applyInArrow(build_profiles, _PROFILE_SCHEMA)
    )


def _deduplicate_across_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts before the shuffle to limit skew. A tracked text is re-emitted only with a smaller id."""
    min_ids = {}
    for batch in batches:
        if len(min_ids) > _MAX_SEEN_TEXTS:
            min_ids.clear()
        row_by_digest = {}
        doc_ids = batch["doc_id"].fill_null(2**63 - 1).to_pylist()
        for row, digest in enumerate(batch["digest"].to_pylist()):
            if doc_ids[row] < min_ids.get(digest, 2**63):
                min_ids[digest], row_by_digest[digest] = doc_ids[row], row
        yield batch.take(np.fromiter(row_by_digest.values(), np.int64))


def _deduplicate_batch(batch: pa.Table) -> pa.RecordBatch:
    """Keep the row with the minimum id for each distinct text."""
    id_order = pc.sort_indices(batch["doc_id"])
    digests = batch["digest"].take(id_order).combine_chunks()
    return (
        batch.take(id_order.take(pc.index_in(pc.unique(digests), digests)))
        .combine_chunks()
        .to_batches()[0]
    )


def _build_count_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket (high bits) and 32-bit code (low bits) into a key. Collisions only inflate counts."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return (bucket << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).view(np.int64)


def _build_counts_table(
    batch, bucket, codes: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    codes = codes.astype(np.uint32)
    counts = np.minimum(counts, 2**32 - 1).astype(np.uint32)
    return pa.table(
        {
            "batch": batch,
            "bucket": bucket,
            "codes": pack_binary(codes, offsets),
            "counts": pack_binary(counts, offsets),
        }
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's counts and return, per batch, the totals for its shingles that occur in multiple texts."""
    (codes, offsets), (counts, _) = unpack_binary(
        bucket["codes"], np.uint32
    ), unpack_binary(bucket["counts"], np.uint32)
    sorted_keys = np.sort(codes.astype(np.int64) << 31 | np.arange(len(codes)))
    order = sorted_keys & 0x7FFFFFFF
    runs = run_offsets(sorted_keys >> 31)
    totals = np.empty(len(codes), np.int64)
    totals[order] = np.repeat(
        np.diff(lengths_to_offsets(counts[order])[runs]), np.diff(runs)
    )
    is_shared = totals > 1
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    shared_counts = _build_counts_table(
        bucket["batch"],
        bucket["bucket"],
        codes[is_shared],
        totals[is_shared],
        shared_offsets,
    )
    return shared_counts.filter(np.diff(shared_offsets) > 0)


def _profile_batch(
    batch: pa.RecordBatch,
    shared_counts: pa.Table,
    width: int,
    threshold_pct: int,
    n_buckets: int,
) -> pa.Table:
    hashes, offsets = compute_shingle_sets(batch["text"], width)
    frequencies = np.ones(len(hashes), np.uint32)
    if len(shared_counts):
        (codes, code_offsets), (totals, _) = unpack_binary(
            shared_counts["codes"], np.uint32
        ), unpack_binary(shared_counts["counts"], np.uint32)
        keys = (
            np.repeat(shared_counts["bucket"].to_numpy(), np.diff(code_offsets)) << 32
            | codes
        )
        key_indices = pc.index_in(_build_count_keys(hashes, n_buckets), pa.array(keys))
        frequencies = pa.array(totals).take(key_indices).fill_null(1).to_numpy()

    sizes = np.diff(offsets)
    n_singletons = np.diff(lengths_to_offsets(frequencies == 1)[offsets])
    n_prefix = np.minimum(sizes * (100 - threshold_pct) // 100 + 1, sizes)
    n_shared = np.maximum(n_prefix - n_singletons, 0)
    prefixes = [hashes[:0]]
    anchors = [[]] * len(batch)
    for row in np.flatnonzero(n_shared):
        text_hashes = hashes[offsets[row] : offsets[row + 1]]
        doc_freqs = frequencies[offsets[row] : offsets[row + 1]]
        prefixes.append(
            text_hashes[
                np.argsort(doc_freqs, kind="stable")[n_singletons[row] : n_prefix[row]]
            ]
        )
        anchor_indices = np.flatnonzero(doc_freqs > 1)[:_NUM_ANCHORS]
        anchors[row] = list(
            zip(
                text_hashes[anchor_indices].view(np.int64).tolist(),
                doc_freqs[anchor_indices].tolist(),
            )
        )
    return pa.table(
        {
            "digest": batch["digest"],
            "class_id": batch["doc_id"],
            "n_shingles": sizes,
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(n_shared), np.concatenate(prefixes).view(np.int64)
            ),
            "n_indexed": sizes * (100 - threshold_pct) // (100 + threshold_pct)
            + 1
            - n_singletons,
            "anchors": pa.array(
                anchors,
                pa.list_(pa.struct({"shingle": pa.int64(), "holders": pa.int64()})),
            ),
            "text": pc.if_else(n_shared > 0, batch["text"], None),
        }
    )
