"""Split texts into runs of adjacent windows with the same anchor (minimum substring hash)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from jobloom.llm.arrays import (
    Batches,
    splitmix64,
    slices_by_size,
    split_batches,
    is_group_start,
)

RUNS_SCHEMA = "key binary, anchor long, offset long, size long, weight long"
MAX_RUN = 8192

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BYTES = 64 * 1024
_BATCH_BYTES = 8 * 1024 * 1024


def find_runs(batches: Batches, length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Yield the anchor runs of (`key`, `data`, `copies`) rows as `RUNS_SCHEMA` batches.

    `length` is the window size and `width` is the hashed substring size, both in bytes.

    A run's `weight` exceeds one if the run alone may contain a duplicate: either its text has
    multiple copies, or the anchor substring repeats within it, which is a necessary condition for
    two of its windows to be equal.
    """
    for batch in split_batches(batches, "data", _BATCH_BYTES):
        texts = batch["data"].to_pylist()
        # Process long texts in overlapping chunks, which also caps the run size.
        chunks = [
            (row, offset, min(len(text) - offset, MAX_RUN + length - 1))
            for row, text in enumerate(texts)
            for offset in range(0, len(text) - length + 1, MAX_RUN)
        ]
        if not chunks:
            continue
        rows, offsets, sizes = np.array(chunks).T
        results = []
        for chunk_slice in slices_by_size(sizes, _HASH_BYTES):
            data = b"".join(
                texts[row][pos : pos + size] for row, pos, size in chunks[chunk_slice]
            )
            chunk_idx, *run_fields = _find_anchor_runs(
                data, sizes[chunk_slice], length, width
            )
            results.append((chunk_idx + chunk_slice.start, *run_fields))
        chunk_idx, anchors, starts, n_windows, anchor_repeats = map(
            np.concatenate, zip(*results)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows[chunk_idx]),
                "anchor": anchors,
                "offset": offsets[chunk_idx] + starts,
                "size": n_windows + length - 1,
                "weight": batch["copies"].to_numpy()[rows[chunk_idx]] + anchor_repeats,
            }
        )


def _find_anchor_runs(
    data: bytes, sizes: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return each run's chunk index, anchor, start, window count and repeated-anchor flag."""
    hashes = _substring_hashes(data, width)
    anchors, span = hashes, 1
    while step := min(span, length - width + 1 - span):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span = span + step

    chunk_starts = np.cumsum(sizes) - sizes
    start_limits = chunk_starts + sizes - length + 1
    is_start = np.append(is_group_start(anchors), True)
    is_start[chunk_starts] = is_start[start_limits] = True
    bounds = np.flatnonzero(is_start)
    repeat_positions = np.flatnonzero(
        (hashes[: len(anchors)] == anchors) & ~is_start[1:]
    )
    anchor_repeats = np.diff(np.searchsorted(repeat_positions, bounds)) > 0

    chunk_idx = np.searchsorted(chunk_starts, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < start_limits[chunk_idx]
    starts = bounds[:-1][is_valid]
    chunk_idx = chunk_idx[is_valid]
    run_anchors = anchors[starts].view(np.int64)
    return (
        chunk_idx,
        run_anchors,
        starts - chunk_starts[chunk_idx],
        np.diff(bounds)[is_valid],
        anchor_repeats[is_valid],
    )


def _substring_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every `width`-byte substring by repeatedly doubling the hashed span."""
    span = 8 if width >= 8 else 1
    hashes = splitmix64(
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,))
    )
    while step := min(span, width - span):
        hashes = hashes[:-step] * pow(_HASH_BASE, span, 2**64) + hashes[step:]
        span += step
    return hashes
