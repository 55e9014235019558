"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), inside one task.

A difference cover modulo v is a small set of residues such that any two positions can be shifted
into it by a common offset below v. The suffixes at those sample positions are ranked once. Any two
suffixes that share their first v bytes can then be ordered by two sample ranks, regardless of their
common prefix length. This allows sorting one bucket at a time, using v bytes per suffix.
"""

from collections.abc import Iterator

import numpy as np

from jobloom.llm.arrays import (
    rank_by_prefix_doubling,
    is_in_duplicate_group,
    is_group_start,
)

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    4: (0, 1, 2),
    8: (0, 1, 2, 4),
    16: (0, 1, 2, 5, 8),
    32: (0, 1, 2, 3, 7, 11, 19),
    64: (0, 1, 2, 5, 14, 16, 34, 42, 59),
}

_SAMPLES_PER_BUCKET = 16


class SuffixSorter:
    """Sorts suffixes of byte strings by their first `depth` bytes."""

    def __init__(self, depth: int, bucket_size: int = 16_384) -> None:
        self.depth = depth
        self.bucket_size = bucket_size
        self.period = max(
            period for period in DIFFERENCE_COVERS if 2 * period - 1 <= depth
        )
        self.cover = np.array(DIFFERENCE_COVERS[self.period])
        # Sample ranks must not depend on bytes beyond `depth`, even after the largest shift.
        self.ranked_periods = (depth - self.period + 1) // self.period
        residues = np.arange(self.period)
        in_cover = np.isin((residues[:, None] + residues) % self.period, self.cover)
        self.shifts = (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)
        self.slots = np.searchsorted(self.cover, residues)

    def sorted_buckets(self, text: bytes, starts: np.ndarray) -> Iterator[tuple]:
        """Yield the suffix array of `starts` by bucket. Each suffix needs at least `depth` bytes.

        Each bucket is paired with a mask of the suffixes that differ from their predecessor within
        the first `depth` bytes.
        """
        text += bytes(2 * self.period + 8)
        prefixes = _sliding_byte_windows(text, self.period)
        ranks = self._rank_sample(prefixes)
        ranked_bytes = self.ranked_periods * self.period
        tails = _sliding_byte_windows(text, self.depth - ranked_bytes + 1)[
            ranked_bytes - 1 :
        ]
        for suffixes in self._buckets(text, starts):
            keys = prefixes[suffixes]
            order = np.argsort(keys)
            yield self._resolve_ties(
                suffixes[order], is_group_start(keys[order]), ranks, tails
            )

    def _rank_sample(self, prefixes: np.ndarray) -> np.ndarray:
        periods = np.arange(len(prefixes) // self.period)
        sample_positions = (self.period * periods[:, None] + self.cover).ravel()
        prefix_ranks = np.unique(prefixes[sample_positions], return_inverse=True)[1]
        return rank_by_prefix_doubling(
            prefix_ranks, self.ranked_periods, len(self.cover)
        )

    def _buckets(self, text: bytes, starts: np.ndarray) -> list[np.ndarray]:
        """Partition suffixes into ascending ranges, sampling splitters from their leading bytes."""
        keys = (
            _sliding_byte_windows(text, min(8, self.period))[starts]
            .astype("S8")
            .view(">u8")
        )
        step = max(1, self.bucket_size // _SAMPLES_PER_BUCKET)
        splitters = np.sort(keys[::step])[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
        bucket_ids = np.searchsorted(splitters, keys).astype(
            np.min_scalar_type(len(splitters))
        )
        grouped = starts[np.argsort(bucket_ids, kind="stable")]
        return [
            part
            for part in np.split(grouped, np.cumsum(np.bincount(bucket_ids)))
            if len(part)
        ]

    def _resolve_ties(
        self,
        suffixes: np.ndarray,
        is_first: np.ndarray,
        ranks: np.ndarray,
        tails: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Break ties with a three-way quicksort, vectorised over all groups of equal prefixes."""
        rng = np.random.default_rng(0)
        tied = np.flatnonzero(is_in_duplicate_group(is_first))
        while len(tied):
            members = suffixes[tied]
            group_starts = np.flatnonzero(is_first[tied])
            group_ids = np.cumsum(is_first[tied]) - 1
            pivots = members[
                rng.integers(group_starts, np.append(group_starts[1:], len(tied)))
            ]
            comparison = self._compare(members, pivots[group_ids], ranks, tails)
            order = np.argsort(3 * group_ids + comparison, kind="stable")
            suffixes[tied], comparison = members[order], comparison[order]
            is_first[tied] = is_group_start(3 * group_ids + comparison)
            tied = tied[(comparison != 0) & is_in_duplicate_group(is_first[tied])]
        return suffixes, is_first

    def _compare(
        self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray, tails: np.ndarray
    ) -> np.ndarray:
        """Compare suffixes with equal prefixes by sample rank, then by the remaining tail bytes."""
        residue_mask = self.period - 1

        def rank_at(pos: np.ndarray) -> np.ndarray:
            return ranks[
                pos // self.period * len(self.cover) + self.slots[pos & residue_mask]
            ]

        shift = self.shifts[left & residue_mask, right & residue_mask]
        comparison = np.sign(rank_at(left + shift) - rank_at(right + shift))
        tied = np.flatnonzero((comparison == 0) & (left != right))
        left_tails = tails[left[tied]]
        right_tails = tails[right[tied]]
        comparison[tied] = (left_tails > right_tails).astype(np.int64) - (
            left_tails < right_tails
        )
        return comparison


def _sliding_byte_windows(text: bytes, width: int) -> np.ndarray:
    """Return a zero-copy view of the `width`-byte window at every position."""
    return np.ndarray(len(text) - width + 1, f"S{width}", text, strides=(1,))
