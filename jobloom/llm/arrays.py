"""Shared NumPy and Arrow helpers that run inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `max_size`. Oversized items get their own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, max_end, "right")))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about `max_bytes` of `column`, which must not contain nulls.

    This is needed because Spark sizes batches by row count.
    """
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric `key` so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def collapse_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Deduplicate nearby rows and record their counts in a `copies` column.

    A row stays buffered only while every batch repeats it, so the buffer holds at most one batch.
    """
    pending = []
    for batch in filter(len, batches):
        columns = batch.schema.names
        counted = batch.append_column("copies", pa.array(np.ones(len(batch), np.int64)))
        groups = pa.Table.from_batches([*pending, counted]).group_by(
            columns, use_threads=False
        )
        aggregated = groups.aggregate([("copies", "sum"), ([], "count_all")])
        is_duplicate = pc.greater(aggregated["count_all"], 1)
        rows = pa.table(
            aggregated.select([*columns, "copies_sum"]).columns, schema=counted.schema
        )
        pending = rows.filter(is_duplicate).to_batches()
        yield from rows.filter(pc.invert(is_duplicate)).to_batches()
    yield from pending


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with their source row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def is_group_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def is_in_duplicate_group(is_start: np.ndarray) -> np.ndarray:
    """Mark the elements in groups of two or more, given a mask from `is_group_start`."""
    return ~(is_start & np.roll(is_start, -1))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals, which must be sorted by start."""
    max_stops = np.maximum.accumulate(stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_start], max_stops[np.roll(is_start, -1)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def rank_by_prefix_doubling(
    ranks: np.ndarray, depth: int, stride: int = 1
) -> np.ndarray:
    """Rank sequences of `depth` elements by prefix doubling, given single-element ranks.

    Elements of a sequence are `stride` apart. A sequence truncated by the end of the array sorts
    before longer sequences with the same prefix.
    """
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.zeros_like(ranks)
        next_ranks[: -step * stride] = ranks[step * stride :] + 1
        ranks = np.unique(ranks * (len(ranks) + 1) + next_ranks, return_inverse=True)[1]
        prefix_length += step
    return ranks
