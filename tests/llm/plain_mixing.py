"""Reference implementation of corpus mixing, with the same pseudo-random draws as the operator."""

import hashlib
import json
import struct
from collections import Counter, defaultdict
from itertools import cycle
from math import ceil, comb

import xxhash

from tests.llm.support import split_words


def spark_hash(*values):
    """Compute Spark's xxhash64 over longs, doubles, strings, bytes and nulls."""
    state = 42
    for value in values:
        if isinstance(value, int | float):
            value = struct.pack("<q" if isinstance(value, int) else "<d", value)
        if value is not None:
            data = value.encode() if isinstance(value, str) else value
            state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def sample_hypergeometric(population, successes, draws, key):
    cumulative_weight = 0
    for count in range(
        max(0, draws - population + successes), min(successes, draws) + 1
    ):
        weight = comb(successes, count) * comb(population - successes, draws - count)
        cumulative_weight += weight
        if (spark_hash(key, count) % 2**64 >> 11) / 2**53 < weight / cumulative_weight:
            result = count
    return result


def sample_subset(start, stop, size, key):
    if size in (0, stop - start):
        return list(range(start, start + size))
    mid = (start + stop + 1) // 2
    n_left = sample_hypergeometric(
        stop - start, mid - start, size, spark_hash(key, start, stop)
    )
    return sample_subset(start, mid, n_left, key) + sample_subset(
        mid, stop, size - n_left, key
    )


def assign_blocks_to_shards(blocks, shard, width, shard_blocks, seed):
    """Return a (shard, source) pair per block, given a list of each block's source."""
    if width == 1:
        return [(shard, source) for source in blocks]
    half = width // 2
    key = spark_hash(shard, width, seed)
    left_indices = set(
        sample_subset(0, len(blocks), min(len(blocks), half * shard_blocks), key)
    )
    left = [source for index, source in enumerate(blocks) if index in left_indices]
    right = [source for index, source in enumerate(blocks) if index not in left_indices]
    args = half, shard_blocks, seed
    return assign_blocks_to_shards(left, shard, *args) + assign_blocks_to_shards(
        right, shard + half, *args
    )


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda src: (src is None, src)), cycle((5, 2, 1)))
    )
    targets = {}
    while weights:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            src: 3 * sizes[src]
            for src in weights
            if rate * weights[src] > 3 * sizes[src]
        }
        targets |= capped or {src: rate * weight for src, weight in weights.items()}
        weights = {src: weight for src, weight in weights.items() if src not in targets}
    return targets


def reference_mix(rows, mix):
    """Return (shard, doc_id) for every sampled document copy, in mixed-corpus order."""
    seed = struct.pack("<i", mix.seed)
    seen = Counter()
    source_docs = defaultdict(list)
    for doc_id, text, source, *_ in rows:
        fields = {
            k: v
            for k, v in {"doc_id": doc_id, "source": source}.items()
            if v is not None
        }
        serialized = json.dumps(fields, separators=(",", ":"), ensure_ascii=False) + (
            text or ""
        )
        key = hashlib.sha256(serialized.encode()).digest()[:16]
        seen[key] += 1
        source_docs[source].append(
            (spark_hash(key, seen[key], seed), len(split_words(text)), doc_id)
        )
    sizes = {
        source: sum(size for _, size, _ in docs) for source, docs in source_docs.items()
    }
    targets = reference_targets(sizes)

    quotas = {
        source: ceil(target / mix.block_words) for source, target in targets.items()
    }
    blocks = [
        source
        for source in sorted(quotas, key=spark_hash)
        for _ in range(quotas[source])
    ]
    width = 1 << ((len(blocks) - 1) // mix.shard_blocks).bit_length()
    draws = Counter()
    shards = {}
    for shard, source in assign_blocks_to_shards(
        blocks, 0, width, mix.shard_blocks, seed
    ):
        block = (draws[source] * (2**61 - 1) + spark_hash(source, seed)) % quotas[
            source
        ]
        shards[source, block] = shard
        draws[source] += 1

    copies = []
    for source, docs in source_docs.items():
        offset = 0
        for sort_key, size, doc_id in sorted(docs) * mix.max_epochs:
            midpoint = offset + size / 2
            offset = offset + size
            if size and midpoint < targets[source]:
                shard = shards[source, midpoint // mix.block_words]
                copies.append((shard, spark_hash(sort_key, midpoint), doc_id))
    return [(shard, doc_id) for shard, _, doc_id in sorted(copies)]
