"""The wavelet matrix (Claude, Navarro and Ordóñez, 2015) used to store a shard's token ids.

Each id is encoded as its index in the shard's alphabet of sorted distinct ids. Plane 0 holds the most
significant bit of every code. The codes are then stably partitioned, zeros before ones, to build the
next plane. This uses no more bits than the codes themselves, while rank and select queries on the
planes can access, count and locate any token without decoding the others.
"""

from functools import cached_property
from typing import Self

import numpy as np


class BitPlane:
    """A packed bit vector with rank and select. The rank directory is built lazily."""

    def __init__(self, words: np.ndarray, length: int) -> None:
        self.words = words
        self.length = length

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.words)
        return np.cumsum(popcounts, dtype=np.int64) - popcounts

    @cached_property
    def zeros(self) -> int:
        """The number of zeros, which is also the offset where the ones start in the next plane."""
        return self.length - int(np.bitwise_count(self.words).sum())

    def unpacked(self) -> np.ndarray:
        """Return all bits as booleans."""
        return _unpack_bits(self.words)[: self.length]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions as booleans."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix_counts = self._ones_before
        if not bit:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_indices = np.searchsorted(prefix_counts, ranks, "right") - 1
        running_counts = np.cumsum(
            _unpack_bits(self.words[word_indices]).reshape(-1, 64) == bit, 1, np.uint8
        )
        return 64 * word_indices + (
            running_counts <= (ranks - prefix_counts[word_indices])[:, None]
        ).sum(axis=1)

    def descend(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A sequence of `length` ids stored as bit planes of little-endian 64-bit words, MSB plane first."""

    def __init__(self, data: bytes, length: int, alphabet: np.ndarray) -> None:
        self.data = data
        self.length = length
        self.alphabet = alphabet
        words = np.frombuffer(data, "<u8").reshape(-1, length // 64 + 1)
        self._planes = [
            (len(words) - 1 - level, BitPlane(row, length))
            for level, row in enumerate(words)
        ]

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Build a matrix from token ids, with as many planes as its alphabet needs."""
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        depth = max(1, len(alphabet) - 1).bit_length()
        codes = (np.cumsum(is_used) - 1).astype(np.min_scalar_type(2**depth - 1))[ids]
        planes = []
        for bit in reversed(range(depth)):
            is_one = codes & (1 << bit) != 0
            packed = np.packbits(is_one, bitorder="little").tobytes()
            planes.append(packed.ljust(8 * (len(codes) // 64 + 1), b"\0"))
            codes = np.concatenate([codes.compress(~is_one), codes.compress(is_one)])
        return cls(b"".join(planes), len(ids), alphabet)

    def decode(self) -> np.ndarray:
        """Decode all ids as little-endian 32-bit integers, undoing the permutations bottom-up."""
        codes = np.zeros(self.length, np.min_scalar_type(2 ** len(self._planes) - 1))
        for bit, plane in reversed(self._planes):
            is_one = plane.unpacked()
            restored = np.empty_like(codes)
            restored[np.flatnonzero(~is_one)] = codes[: plane.zeros]
            restored[np.flatnonzero(is_one)] = codes[plane.zeros :] | (1 << bit)
            codes = restored
        return self.alphabet.astype("<u4")[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for _, plane in self._planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, token_id: int) -> int:
        """Return the number of occurrences of a token id."""
        return len(self._final_places(token_id))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        final_range = self._final_places(token_id)
        code = np.searchsorted(self.alphabet, token_id)
        positions = np.arange(final_range.start, final_range.stop)
        for bit, plane in reversed(self._planes):
            is_one = bool(code >> bit & 1)
            positions = plane.select(is_one, positions - plane.zeros * is_one)
        return positions

    def _final_places(self, token_id: int) -> range:
        """Return the contiguous range that a token id occupies after the final permutation."""
        if token_id not in self.alphabet:
            return range(0)
        bounds = np.array([0, self.length])
        code = np.searchsorted(self.alphabet, token_id)
        for bit, plane in self._planes:
            bounds = plane.descend(bool(code >> bit & 1), bounds)
        return range(*bounds)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
