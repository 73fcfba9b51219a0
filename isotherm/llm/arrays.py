"""Vectorised helpers for processing Arrow batches of text on executors."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. This bounds the size of its per-word and per-token arrays.
CHUNK_BYTES = 4 << 20

# ASCII punctuation, plus common Western European quotes, dashes and other marks.
PUNCTUATION = string.punctuation + "¡¿«»‹›‘’‚“”„–—…·"

# An odd 64-bit multiplier: the fractional part of the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words from a batch of texts, in order.

    For each word, ``codes`` holds its index into ``vocabulary`` and ``owners`` the index of its source text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.owners, np.arange(self.n_texts + 1)))

    def respelled(self, replacements: pa.Array) -> WordBatch:
        """Return a batch with each vocabulary entry replaced, dropping words that become empty."""
        encoded = replacements.dictionary_encode()
        non_empty = (byte_lengths(replacements) > 0)[self.codes]
        return WordBatch(
            encoded.dictionary,
            encoded.indices.to_numpy()[self.codes[non_empty]],
            self.owners[non_empty],
            self.n_texts,
        )

    def distinct(self) -> WordBatch:
        """Deduplicate the words within each text."""
        packed_pairs, _ = unique_counts(self.owners << 32 | self.codes)
        return WordBatch(
            self.vocabulary, packed_pairs & 0xFFFFFFFF, packed_pairs >> 32, self.n_texts
        )


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    non_empty = (byte_lengths(encoded.dictionary) > 0)[codes]
    return WordBatch(
        encoded.dictionary, codes[non_empty], text_indices[non_empty], len(texts)
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def slice_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of rows whose sizes sum to about ``limit``. A row is never split."""
    splits = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(sizes)])
        if stop > start
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``limit`` bytes in ``column``."""
    yield from (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(byte_lengths(batch[column]), limit)
    )
    # Python workers are reused across tasks, so an idle worker would otherwise retain Arrow's freed memory.
    pa.default_memory_pool().release_unused()


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack string or binary values into a flat ``dtype`` array and the offsets that delimit each value."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Pack a flat numeric array into Arrow binary values, one per pair of consecutive offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values into ``hashes`` in place."""
    hashes += values
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))
