"""Test SimHash grouping and pigeonhole search against brute-force pairwise comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from jobloom.llm import pigeonhole
from jobloom.llm.pigeonhole import BitPartition
from jobloom.llm.queries import simhash_groups
from jobloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    make_dataframe,
    load_dataset_rows,
    make_edge_case_documents,
    prose,
    split_words,
    write_tables,
)
from tests.support.plans import count_shuffled_rows
from tests.support.tables import assert_rows


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def test_dataset_and_edge_case_documents_match_brute_force(spark, tmp_path):
    dataset_rows = [
        (doc_id + 100, text) for doc_id, text, *_ in load_dataset_rows(size="sf0.001")
    ]
    near_duplicates = [
        (1000 + n, f"{prose('base', 300)} {prose(n, 3)}") for n in range(40)
    ]
    rows = dataset_rows + near_duplicates + make_edge_case_documents()
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
    )
    assert any(len(members) > 1 for members in components.values())

    def get_group_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", get_group_id(fp)) for doc_id, fp in doc_fingerprints
    ]
    assert_rows(simhash_groups(spark, write_tables(tmp_path, documents=rows)), expected)


@pytest.mark.parametrize("thresholds", [(0, 0, 0, 0), (1, -1, 0, 0), (-1, 2, -1, 0)])
def test_threshold_allocations_find_all_components_with_tiled_buckets(
    spark, thresholds
):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = {fp - (fp >> 63 << 64) for fp in fingerprints}
    bit_ranges = (range(20), range(20, 30), range(30, 44), range(44, 64))
    partitions = [
        BitPartition(tuple(bits), threshold)
        for bits, threshold in zip(bit_ranges, thresholds)
    ]
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = pigeonhole.probe_and_verify(
        fingerprints_df, partitions, 3, tile_rows=8
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_dense_bucket_preserves_components_with_bounded_shuffle_per_fingerprint(spark):
    rng = random.Random(6)
    bit_blocks = [tuple(range(start, start + 16)) for start in range(0, 64, 16)]
    fingerprints = [rng.getrandbits(48) << 16 for _ in range(300)]
    # Flipping one bit in each of the upper three blocks makes a pair share only the dense bucket.
    for flipped_blocks in [bit_blocks[1:]] * 700 + [bit_blocks[:3], bit_blocks] * 20:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << rng.choice(bits) for bits in flipped_blocks)
        )
    fingerprints = {fp - (fp >> 63 << 64) for fp in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    partitions = [BitPartition(bits, 0) for bits in bit_blocks]

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "dense bucket")
    edges = pigeonhole.probe_and_verify(
        fingerprints_df, partitions, 3, tile_rows=1
    ).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert (
        len(fingerprints)
        < count_shuffled_rows(spark, "dense bucket")
        < 600 * len(fingerprints)
    )


def test_dynamic_programming_finds_minimum_cost_allocation():
    rng = random.Random(2)
    for _ in range(20):
        costs = [sorted(rng.uniform(1, 99) for _ in range(4)) for _ in range(3)]
        valid_allocations = [
            thresholds
            for thresholds in product(range(-1, 4), repeat=3)
            if sum(thresholds) == 1
        ]
        allocation_costs = [
            (sum(c[t] for c, t in zip(costs, thresholds) if t >= 0), thresholds)
            for thresholds in valid_allocations
        ]
        assert pigeonhole.allocate_thresholds(costs, 3)[1] == min(allocation_costs)[1]


def test_bit_partitions_adapt_to_correlated_bits_and_row_count():
    uniform_sample = np.random.default_rng(3).integers(0, 2**64, 500, np.uint64)
    correlated_sample = (
        uniform_sample & ~np.uint64(0xFFFF) | (uniform_sample & 1) * 0xFFFF
    )
    assert pigeonhole.group_correlated_bits(correlated_sample, 4)[0] == tuple(range(16))
    first, *others = pigeonhole.choose_bit_partitions(correlated_sample, 10**6, 3)
    assert set(range(16)) <= set(first.bits)
    assert first.threshold < max(other.threshold for other in others)
    widths = [
        len(pigeonhole.choose_bit_partitions(uniform_sample, n, 3)[0].bits)
        for n in (10**4, 10**10)
    ]
    assert widths == [16, 32]


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = prose("copied", 3000)
    near_duplicates = [(None, text), *((n, f"{text} {n % 3}") for n in range(100, 400))]
    docs_df = make_dataframe(spark, make_edge_case_documents() + near_duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [1, None, 4, 5, 6, 6, 7, -(2**63), 2**63 - 1, 100]
    assert_rows(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "extra") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_dataframe(spark, [])).collect() == []
