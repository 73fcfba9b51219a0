"""Wavelet matrix (Claude, Navarro and Ordóñez 2015): a self-indexed representation of a token sequence."""

from __future__ import annotations

from functools import cached_property

import numpy as np

_BLOCK_BITS = 512

# Row n is a mask for the first n bits of a block.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1).view(
    np.uint64
)


class BitPlane:
    """A packed bit vector that supports rank and select using cumulative popcounts per block."""

    def __init__(self, packed: np.ndarray, length: int):
        self._blocks = (
            np.require(packed, requirements=["O"])
            .view(np.uint64)
            .reshape(-1, _BLOCK_BITS // 64)
        )
        counts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(counts) - counts
        self.n_zeros = length - int(counts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        rank_in_block = np.bitwise_count(
            self._blocks[block] & _PREFIX_MASKS[bit_offset]
        ).sum(axis=-1, dtype=np.int64)
        return self._ones_before[block] + rank_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_starts = _BLOCK_BITS * np.arange(len(self._blocks))
        block_ranks = self._ones_before if bit else block_starts - self._ones_before
        positions = block_starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            ones = self.rank(positions + step)
            positions = positions + step * (
                (ones if bit else positions + step - ones) <= ranks
            )
        return positions


class WaveletMatrix:
    """A token sequence stored as bit-planes of each token's index in ``alphabet``, most significant bit first.

    Tokens are stably sorted by each plane's bit before the next plane is built. The alphabet is ordered by
    descending frequency, so the high-order planes are sparse and compress well.
    """

    def __init__(self, alphabet: np.ndarray, planes: np.ndarray, length: int):
        self.alphabet, self.length = alphabet, length
        self.planes = planes.reshape(-1, _plane_bytes(length))

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a sequence of token ids."""
        counts = np.bincount(tokens)
        by_frequency = np.argsort(-counts, kind="stable")
        alphabet = by_frequency[: np.count_nonzero(counts)].astype(tokens.dtype)
        codes = (
            np.argsort(by_frequency)
            .astype(np.min_scalar_type(len(counts)))
            .take(tokens)
        )
        planes = np.zeros(
            (max(len(alphabet) - 1, 1).bit_length(), _plane_bytes(len(tokens))),
            np.uint8,
        )
        for plane, shift in zip(planes, reversed(range(len(planes)))):
            bits = (codes & (1 << shift)).astype(bool)
            plane[: (len(bits) + 7) // 8] = np.packbits(bits)
            if shift:
                codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes, len(tokens))

    def decode(self) -> np.ndarray:
        """Decode the full token sequence by inverting each plane's sort, from the last plane to the first."""
        codes = np.unpackbits(self.planes[-1], count=self.length).astype(
            np.min_scalar_type(len(self.alphabet))
        )
        for shift, plane in enumerate(self.planes[-2::-1], start=1):
            bits = np.unpackbits(plane, count=self.length).view(bool)
            zero_positions = np.flatnonzero(~bits)
            unsorted_codes = np.empty_like(codes)
            unsorted_codes[zero_positions] = codes[: len(zero_positions)]
            unsorted_codes[np.flatnonzero(bits)] = codes[len(zero_positions) :] | (
                1 << shift
            )
            codes = unsorted_codes
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros_like(positions)
        for plane in self._indexed:
            ones = plane.rank(positions)
            bits = plane.rank(positions + 1) - ones
            codes = 2 * codes + bits
            positions = np.where(bits, plane.n_zeros + ones, positions - ones)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, stop)``."""
        low, high = self._descend(
            self._path(token), start, self.length if stop is None else stop
        )
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        path = self._path(token)
        positions = np.arange(*self._descend(path, 0, self.length))
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    @cached_property
    def _indexed(self) -> list[BitPlane]:
        return [BitPlane(plane, self.length) for plane in self.planes]

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the (plane, bit) pairs for a token's code, or an empty list if the token doesn't occur."""
        codes = np.flatnonzero(self.alphabet == token)
        return (
            list(zip(self._indexed, map(int, f"{codes[0]:0{len(self.planes)}b}")))
            if len(codes)
            else []
        )

    @staticmethod
    def _descend(
        path: list[tuple[BitPlane, int]], start: int, stop: int
    ) -> tuple[int, int]:
        """Map a token's occurrences in ``[start, stop)`` to their contiguous range after the last plane's sort."""
        bounds = np.array([start, stop if path else start])
        for plane, bit in path:
            ones = plane.rank(bounds)
            bounds = plane.n_zeros + ones if bit else bounds - ones
        return int(bounds[0]), int(bounds[1])


def _plane_bytes(length: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks with room for a rank query at ``length``."""
    return (length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
