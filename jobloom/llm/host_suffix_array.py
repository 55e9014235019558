"""A suffix array over the concatenated token streams of a set of pages from one host."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm.arrays import (
    rank_by_prefix_doubling,
    merge_spans,
    concat_ranges,
    is_group_start,
    factorize,
)


class HostSuffixArray:
    """Suffix array over all blocks of `pages`, sorted by prefix doubling on `depth` tokens.

    Suffixes with a common prefix of that length form an interval of the array, and the prefix is
    a *phrase*. Any longer repeated substring is a chain of overlapping phrases. Phrases never cross
    block boundaries; shorter blocks are padded with empty tokens so that they match as a whole.
    To look up external phrases, pass them as `probes`: they are sorted along with the suffixes to
    locate their intervals.
    """

    def __init__(
        self, pages: Sequence[Sequence[str]], depth: int, probes: Sequence[str] = ()
    ):
        self._depth = depth
        blocks = [text for texts in (*pages, probes) for text in texts]
        padded = [text + " " * (depth - 1 - text.count(" ")) for text in blocks]
        block_tokens = pc.split_pattern(pa.array(padded, pa.large_string()), " ")
        self._tokens = block_tokens.flatten()
        self._block_starts = block_tokens.offsets.to_numpy().astype(np.int64)

        window_counts = np.diff(self._block_starts) - depth + 1
        starts = concat_ranges(self._block_starts[:-1], window_counts)
        block_page_ids = np.repeat(
            np.arange(len(pages) + 1), [*map(len, pages), len(probes)]
        )
        ranks = rank_by_prefix_doubling(factorize(self._tokens), depth)[starts]
        # Keep equal suffixes in page order so each page's entries are contiguous in an interval.
        order = np.argsort(ranks * len(starts) + np.arange(len(starts)))
        self._suffixes = starts[order]
        self._opens_interval = is_group_start(ranks[order])
        self._interval = np.cumsum(self._opens_interval) - 1

        page_ids = np.repeat(block_page_ids, window_counts)[order]
        is_probe = page_ids == len(pages)
        is_new_page = (self._opens_interval | is_group_start(page_ids)) & ~is_probe
        self._page_counts = np.bincount(self._interval, is_new_page).astype(np.int64)
        self._probe_intervals = self._interval[is_probe][
            np.argsort(self._suffixes[is_probe])
        ]

    def phrases(self, min_pages: int) -> list[str]:
        """Return the phrases that occur on at least `min_pages` distinct pages."""
        starts = self._suffixes[self._opens_interval][self._page_counts >= min_pages]
        return [
            " ".join(self._tokens[start : start + self._depth].to_pylist())
            for start in starts
        ]

    def probe_counts(self) -> np.ndarray:
        """Return the number of distinct pages containing each probe."""
        return self._page_counts[self._probe_intervals]

    def coverage(self, probe_mask: np.ndarray) -> list[np.ndarray]:
        """Return a mask per page block, in order, of the tokens covered by the selected probes."""
        interval_mask = np.zeros(len(self._page_counts), bool)
        interval_mask[self._probe_intervals[probe_mask]] = True
        match_starts = np.sort(self._suffixes[interval_mask[self._interval]])
        starts, stops = merge_spans(match_starts, match_starts + self._depth)
        covered = np.zeros(len(self._tokens), bool)
        covered[concat_ranges(starts, stops - starts)] = True
        bounds = self._block_starts[
            : len(self._block_starts) - len(probe_mask)
        ].tolist()
        return [covered[start:stop] for start, stop in pairwise(bounds)]
