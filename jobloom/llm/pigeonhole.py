"""Hamming search over 64-bit fingerprints by the general pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions, with thresholds of at least -1 that sum to `max_distance - m + 1`.
Two fingerprints within `max_distance` then differ in some partition by no more than its threshold.
Sampling only chooses the partitions and thresholds, so it affects cost but never the result.
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from jobloom.llm.arrays import Batches, align_batches_to_groups
from jobloom.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    repartition_for_fanout,
)
from jobloom.sources.storage import materialize

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100

# Masking out this many bits leaves at most 4,096 distinct values per masked key.
_IGNORED_BITS = 12


class BitPartition(NamedTuple):
    """Bit positions and how many of them may differ. A threshold of -1 skips the partition."""

    bits: tuple[int, ...]
    threshold: int


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    sample_size: int = 2048,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return (`fingerprint`, `root`) edges that connect distinct values within `max_distance`.

    Each task reduces its verified pairs to star graphs with the same connected components, so the
    full pair list is never emitted. Buckets larger than `tile_rows` are split to bound the work per
    value regardless of skew. The input is read several times, so it should be materialized.
    """
    sample = fingerprints.orderBy(xxhash64("fingerprint")).limit(sample_size).collect()
    values = np.array([row.fingerprint for row in sample], np.int64).view(np.uint64)
    partitions = choose_bit_partitions(values, fingerprints.count(), max_distance)
    return probe_and_verify(fingerprints, partitions, max_distance, tile_rows)


def probe_and_verify(
    fingerprints: DataFrame,
    partitions: list[BitPartition],
    max_distance: int,
    tile_rows: int,
) -> DataFrame:
    """Compute the edges described in `link_fingerprints` using the given bit partitions."""

    def verify_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "cell"):
            yield _verify_candidates(batch, max_distance)

    cells = repartition_for_fanout(
        _assign_cells(
            _generate_probes(fingerprints, partitions), max_distance, tile_rows
        ),
        "cell",
    )
    ordered = cells.sortWithinPartitions("cell", desc("resident"))
    return ordered.mapInArrow(verify_batches, "fingerprint long, root long")


def choose_bit_partitions(
    sample: np.ndarray, num_values: int, max_distance: int
) -> list[BitPartition]:
    """Choose the cheapest partitions and thresholds for `num_values`, estimated from `sample`."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"distance must be from 0 to {BITS - 1}")
    left, right = np.triu_indices(len(sample), 1)
    differences = sample[left] ^ sample[right]
    plans = []
    for num_groups in range(1, max_distance + 2):
        groups = group_correlated_bits(sample, num_groups)
        costs = [
            _estimate_threshold_costs(differences, bits, num_values, max_distance)
            for bits in groups
        ]
        cost, thresholds = allocate_thresholds(costs, max_distance)
        plans.append((cost, list(map(BitPartition, groups, thresholds))))
    return min(plans)[1]


def group_correlated_bits(sample: np.ndarray, num_groups: int) -> list[tuple[int, ...]]:
    """Split the bits evenly into groups, greedily adding the most correlated bit to each.

    This puts redundant bits in the same group, where a low threshold can avoid them.
    """
    signs = 2.0 * (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & 1) - 1
    correlation = np.abs(signs.T @ signs)
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    for remaining in range(num_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining):
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(
    costs: list[list[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the cheapest (cost, thresholds) that misses no pair, using dynamic programming.

    `costs[i][t]` is the cost of partition i at threshold t. Skipping it (threshold -1) is free.
    """
    best = {0: (0.0, ())}
    for partition_costs in costs:
        next_best = {}
        for used_units, (cost, thresholds) in best.items():
            for units, added_cost in enumerate(
                [0.0, *partition_costs][: max_distance + 2 - used_units]
            ):
                plan = cost + added_cost, (*thresholds, units - 1)
                next_best[used_units + units] = min(
                    plan, next_best.get(used_units + units, plan)
                )
        best = next_best
    return best[max_distance + 1]


def _estimate_threshold_costs(
    differences: np.ndarray, bits: tuple, num_values: int, max_distance: int
) -> list[float]:
    """Estimate the probe and candidate verification cost per fingerprint at each threshold."""
    distance_counts = np.bincount(
        np.bitwise_count(differences & _bit_mask(bits)), minlength=max_distance + 1
    )
    costs = []
    for threshold in range(max_distance + 1):
        ball_size = sum(comb(len(bits), flips) for flips in range(threshold + 1))
        # The sample can't resolve probabilities below 1 / pairs, so floor at the uniform-bit rate.
        probability = max(
            distance_counts[: threshold + 1].sum() / max(len(differences), 1),
            ball_size / 2 ** len(bits),
        )
        costs.append(_PROBE_COST * (ball_size + 1) / 2 + num_values * probability / 2)
    return costs


def _bit_mask(bits: tuple[int, ...]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _generate_probes(
    fingerprints: DataFrame, partitions: list[BitPartition]
) -> DataFrame:
    """Per bit partition, emit each fingerprint to its own bucket (`resident`) and nearby ones."""

    def mask_literal(bits: tuple[int, ...]) -> Column:
        return lit(int(_bit_mask(bits).view(np.int64))).cast("long")

    patterns = [
        struct(mask_literal(bits).alias("mask"), mask_literal(flipped).alias("flips"))
        for bits, threshold in partitions
        for num_flips in range(threshold + 1)
        for flipped in combinations(bits, num_flips)
    ]
    index_key = col("fingerprint").bitwiseAND(col("mask"))
    probe_key = index_key.bitwiseXOR(col("flips"))
    # For two values in different buckets, probing in one direction is enough.
    probes = fingerprints.select("fingerprint", inline(array(*patterns))).filter(
        probe_key <= index_key
    )
    bucket = xxhash64("mask", probe_key).alias("bucket")
    return probes.select(
        bucket, "fingerprint", (probe_key == index_key).alias("resident")
    )


def _assign_cells(probes: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Assign probes to bounded-size cells so that every matching pair in a bucket shares a cell.

    The per-value cost of tiling grows with bucket size, while the cost of masking is constant.
    Values from dense buckets, where masking is cheaper, are therefore pooled and searched by mask.
    """
    tile_counts = probes.groupBy("bucket").agg(
        F.ceil(count("*") / tile_rows).alias("tiles")
    )
    oversized_buckets = materialize(tile_counts.filter(col("tiles") > 1))
    with_tiles = lookup_join(
        probes, broadcast_if_small(oversized_buckets), ["bucket"]
    ).fillna(1, ["tiles"])
    num_masks = (
        comb(len(_bit_blocks(max_distance)), max_distance)
        if max_distance <= _IGNORED_BITS
        else inf
    )
    is_dense = col("tiles") > num_masks * _PROBE_COST / (_PROBE_COST + tile_rows)
    if oversized_buckets.filter(is_dense).isEmpty():
        return _assign_tiled_cells(with_tiles)
    return _assign_tiled_cells(with_tiles.filter(~is_dense)).unionByName(
        _assign_masked_cells(with_tiles.filter(is_dense), max_distance)
    )


def _assign_tiled_cells(probes: DataFrame) -> DataFrame:
    """Hash each bucket's rows into `tiles` tiles and assign a cell to every pair of tiles."""
    exploded = probes.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    tile = pmod(xxhash64("fingerprint"), "tiles")
    cell = xxhash64("bucket", least(tile, "other"), greatest(tile, "other"))
    return exploded.select(cell.alias("cell"), "fingerprint", "resident")


def _assign_masked_cells(probes: DataFrame, max_distance: int) -> DataFrame:
    """Assign cells by masking each set of `max_distance` blocks, the most a match can differ in."""
    masks = [
        ~_bit_mask(sum(ignored, ()))
        for ignored in combinations(_bit_blocks(max_distance), max_distance)
    ]
    values = repartition_for_fanout(
        probes.select("fingerprint"), "fingerprint"
    ).distinct()
    exploded = values.withColumn("mask", explode(lit(np.array(masks).view(np.int64))))
    cell = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.select(
        cell.alias("cell"), "fingerprint", lit(True).alias("resident")
    )


def _bit_blocks(max_distance: int) -> list[tuple[int, ...]]:
    """Return the fewest blocks such that any `max_distance` of them fit in `_IGNORED_BITS`."""
    num_blocks = ceil(BITS / (_IGNORED_BITS // max(max_distance, 1)))
    return [tuple(range(start, BITS, num_blocks)) for start in range(num_blocks)]


def _verify_candidates(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each `resident` row with later rows in its cell, and merge the matching pairs."""
    cells = batch["cell"].to_numpy()
    values = batch["fingerprint"].to_numpy()
    distinct, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    left = right = np.flatnonzero(batch["resident"].to_numpy(zero_copy_only=False))
    has_next = np.append(cells[1:] == cells[:-1], False)
    while len(left):
        is_active = has_next[right]
        left = left[is_active]
        right = right[is_active] + 1
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        roots = _merged(roots, node_ids[left[is_match]], node_ids[right[is_match]])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"fingerprint": distinct[non_roots], "root": distinct[roots[non_roots]]}
    )


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorized union-find: attach each pair's higher root to the lower, then compress paths."""
    while (roots[left] != roots[right]).any():
        low, high = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
