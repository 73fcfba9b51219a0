"""Tokenize texts with a ``tokenizers`` file, encoding each distinct word only once.

Byte-level BPE never merges across the start of a word. Texts are therefore split where the tokenizer
would split them anyway, each distinct piece is encoded once, and the ids are gathered from a cache. The
result is identical to tokenizing the whole text with ``add_special_tokens=False``.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from isotherm.llm.arrays import (
    lengths_to_offsets,
    byte_lookup_table,
    combine_hashes,
    pack_binary,
    unpack_binary,
)

EOS_TOKEN_ID = 2

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

_MAX_CACHE_BYTES = 64 << 20

_IS_ASCII_LETTER = byte_lookup_table(string.ascii_letters.encode())
_WORD_TERMINATORS = set(f"{string.punctuation}\n".encode()) - set(b"'")

# Latin and Cyrillic letters, whose normalization does not depend on adjacent letters.
_PLAIN_LETTERS = [
    letter
    for letter in map(chr, [*range(0x250), *range(0x400, 0x460)])
    if letter.isalpha()
]

# The UTF-8 lead bytes of all whitespace and control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

# If splitting this text into pieces changes its token ids, the encoder falls back to encoding whole texts.
_PROBE_TEXT = "It's a  test, isn't it?! Über 12.5 km;\n\n then\tmore\n\nwords: co-operative naïveSlovo Слово. "


@dataclass(frozen=True)
class EncodedBatch:
    """The concatenated token ids of a batch of texts, with the offsets of each text in ``bounds``.

    ``spans`` holds each token's start and end as code point offsets into the concatenated texts.
    """

    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None

    def ended_by(self, eos_id: int) -> EncodedBatch:
        """Return a new batch, without spans, with ``eos_id`` appended to each text."""
        return EncodedBatch(
            np.insert(self.ids, self.bounds[1:], eos_id),
            self.bounds + np.arange(len(self.bounds)),
        )


class CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded pieces."""

    def __init__(
        self,
        definition: str,
        with_spans: bool = False,
        max_cache_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._with_spans = with_spans
        self._cache = _PieceCache(max_cache_bytes)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._word_openers = ~byte_lookup_table(
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        )
        self._word_closers = byte_lookup_table(
            _WORD_TERMINATORS - set("".join(added_tokens).encode())
        ).tobytes()
        self._cuts_words, self._spellings = True, (
            {} if with_spans else self._plain_spellings()
        )
        probe = _PROBE_TEXT + "".join(
            f"a  {token} b{token}, " for token in added_tokens
        )
        if (
            self.encode(pa.array([probe])).ids.tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            self._cuts_words = False
            self._spellings = {}
            self._cache = _PieceCache(max_cache_bytes)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode an array of texts, which must not contain nulls."""
        data, text_offsets = unpack_binary(texts)
        split_offsets = self._cuts(data, text_offsets)
        pieces = pack_binary(data, split_offsets, pa.string()).dictionary_encode()
        encoded = self._cache.fetch(pieces.dictionary, self._encode_pieces)
        ids, piece_offsets = unpack_binary(
            encoded["ids"].take(pieces.indices), TOKEN_ID_DTYPE
        )
        offsets = piece_offsets[np.searchsorted(split_offsets, text_offsets)]
        if not self._with_spans:
            return EncodedBatch(ids, offsets)
        piece_starts = lengths_to_offsets(
            pc.utf8_length(pieces.dictionary).take(pieces.indices)
        )[:-1].astype(np.int32)
        spans, span_offsets = unpack_binary(
            encoded["spans"].take(pieces.indices), np.int32
        )
        return EncodedBatch(
            ids,
            offsets,
            (spans + np.repeat(piece_starts, np.diff(span_offsets))).reshape(-1, 2),
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split ``data`` into pieces.

        Splits fall between texts, before a word's leading space, around a newline before a word, and after a word.
        """
        is_split = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            terminators = np.flatnonzero(
                np.frombuffer(data.tobytes().translate(self._word_closers), bool)
            )
            is_split[terminators] = _IS_ASCII_LETTER[data[terminators - 1]]
            whitespace = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            is_split[text_offsets] = True
            leading = whitespace[
                self._word_openers.take(data.take(whitespace + 1))
                & ~is_split.take(whitespace + 1)
            ]
            is_split[leading] = is_split[
                leading[data.take(leading) == ord("\n")] + 1
            ] = True
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _encode_pieces(self, pieces: pa.Array) -> pa.RecordBatch:
        """Return each ``piece`` with its ``ids`` and, if enabled, their ``spans`` within it. Row order may change."""
        if not self._spellings:
            return self._encode_in_full(pieces)
        letters = "".join(map(chr, self._spellings)).replace(" ", "")
        is_plain = pc.match_substring_regex(pieces, f"^ ?[{letters}]+$")
        plain_words = pieces.filter(is_plain)
        other_pieces = pieces.filter(pc.invert(is_plain))
        return pa.concat_batches(
            [self._encode_plain(plain_words), self._encode_in_full(other_pieces)]
        )

    def _encode_in_full(self, pieces: pa.Array) -> pa.RecordBatch:
        encoding = self._tokenizer.encode(
            _to_string_list(pieces), is_pretokenized=True, add_special_tokens=False
        )
        offsets = lengths_to_offsets(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(pieces))
        )
        columns = {
            "piece": pieces,
            "ids": pack_binary(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets),
        }
        if self._with_spans:
            columns["spans"] = pack_binary(
                np.fromiter(chain.from_iterable(encoding.offsets), np.int32),
                2 * offsets,
            )
        return pa.record_batch(columns)

    def _encode_plain(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words of plain letters by calling the tokenizer's model directly, which is three times as fast."""
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for word in _to_string_list(words):
            ids += [token.id for token in tokenize(word.translate(self._spellings))]
            offsets.append(len(ids))
        return pa.record_batch(
            {
                "piece": words,
                "ids": pack_binary(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)),
            }
        )

    def _plain_spellings(self) -> dict[int, str]:
        """Build a translation table from each plain letter, and a leading space, to its pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        if pre_tokenizer is None or len(pre_tokenize(" a")) != 1:
            return {}
        letters = {
            ord(letter): parts[0]
            for letter in _PLAIN_LETTERS
            if len(parts := pre_tokenize(letter)) == 1
        }
        return letters | {ord(" "): pre_tokenize(" a")[0].removesuffix("a")}


class _PieceCache:
    """An Arrow-backed cache of rows keyed by the ``piece`` column, with a sorted hash index for lookups."""

    def __init__(self, max_bytes: int):
        self._max_bytes, self._rows = max_bytes, None
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def fetch(
        self, pieces: pa.Array, compute: Callable[[pa.Array], pa.RecordBatch]
    ) -> pa.RecordBatch:
        """Return the rows for the distinct ``pieces`` in input order, calling ``compute`` on cache misses."""
        if self._rows is not None and self._rows.nbytes > self._max_bytes:
            self._forget_newer_half()
        hashes = _fast_hashes(pieces)
        row_indices = np.zeros(len(pieces), np.int32)
        is_miss = np.ones(len(pieces), bool)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        if len(self._places):
            row_indices[order] = self._places.take(slots, mode="clip")
            is_miss = pc.not_equal(
                self._rows["piece"].take(row_indices), pieces
            ).to_numpy(zero_copy_only=False)

        misses = order[is_miss[order]]
        slots = slots[is_miss[order]]
        computed = compute(pieces.take(misses))
        row_indices[misses] = (
            len(self._places)
            + pc.index_in(pieces.take(misses), computed["piece"]).to_numpy()
        )
        self._hashes = np.insert(self._hashes, slots, hashes[misses])
        self._places = np.insert(self._places, slots, row_indices[misses])
        self._rows = (
            computed
            if self._rows is None
            else pa.concat_batches([self._rows, computed])
        )
        return self._rows.drop_columns("piece").take(row_indices)

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache. Frequent words are seen early, so older entries are more useful."""
        self._rows = self._rows[: len(self._rows) // 2]
        is_retained = self._places < len(self._rows)
        self._hashes, self._places = (
            self._hashes[is_retained],
            self._places[is_retained],
        )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_encoder(
    spark: SparkSession, path: str, with_spans: bool = False
) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer file (a few megabytes) and return a function that gives a task its worker's encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> CachingEncoder:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(
                broadcast.value["definition"], with_spans
            )
        return broadcast.value["encoder"]

    return get_encoder


def _fast_hashes(pieces: pa.Array) -> np.ndarray:
    """Hash each piece's length and its first, middle and last eight bytes. A collision only costs a cache miss."""
    data, offsets = unpack_binary(pieces)
    windows = np.ndarray(len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=(1,))
    lengths = np.diff(offsets)
    unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    last_start = np.maximum(lengths - 8, 0)
    hashes = lengths.astype(np.uint64)
    for start in (0, last_start // 2, last_start):
        hashes = combine_hashes(hashes, windows[offsets[:-1] + start] << unused_bits)
    return hashes


def _to_string_list(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()
