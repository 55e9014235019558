"""Assign each source's exact block quota to shards, simulating a global shuffle from counts alone.

Each tree node covers a range of shards and their blocks, ordered by source. Its left child gets a
uniform random sample of the required size, so the counts per source are multivariate
hypergeometric. The number of sampled blocks before a position is found by bisection, with one
hypergeometric draw per step. Draws are seeded by hashing the node and interval, so rows of
different sources get the same values without coordination, and reruns and task retries are
deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from jobloom.functions.columns import evaluate_once
from jobloom.operators.keyed import repartition_for_fanout

_LEVELS_PER_STAGE = 4

# A prime larger than any quota, so multiplying by it modulo the quota permutes [0, quota).
_PRIME = 2**61 - 1


def assign_blocks_to_shards(
    quotas: DataFrame, total_blocks: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return (`source`, `block`, `shard`) for every block in [0, `quota`) of each source.

    `quotas` must also have a `low` column with the sum of the preceding sources' quotas, and
    `total_blocks` is the sum of all quotas. Every shard gets `shard_blocks` blocks, except that the
    last one may get fewer.
    """
    levels = max(0, (total_blocks - 1) // shard_blocks).bit_length()
    nodes = quotas.filter(col("quota") > 0).select(
        "source",
        "quota",
        lit(0).cast("long").alias("shard"),
        lit(1 << levels).cast("long").alias("width"),
        "low",
        (col("low") + col("quota")).alias("high"),
        lit(0).cast("long").alias("dealt"),
    )
    left_bounds = evaluate_once(_left_child_bounds(total_blocks, shard_blocks, seed))
    for depth in range(levels):
        if depth and depth % _LEVELS_PER_STAGE == 0:
            nodes = repartition_for_fanout(
                nodes.withColumn("task", xxhash64("source", "shard")), "task"
            )
        children = nodes.withColumn("left", left_bounds).select(
            "source", "quota", inline(_child_nodes())
        )
        nodes = children.filter(col("low") < col("high"))

    last_draw = col("dealt") + col("high") - col("low") - 1
    draws = nodes.withColumn("draw", explode(sequence("dealt", last_draw)))
    affine_index = col("draw").cast("decimal(18, 0)") * _PRIME + xxhash64(
        "source", lit(seed)
    )
    return draws.select(
        "source", pmod(affine_index, "quota").cast("long").alias("block"), "shard"
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement from `population` items.

    The population contains `successes` successes, and the result is deterministic given `seed`.
    Uses single-pass weighted reservoir sampling over the possible counts. Tail counts whose total
    probability is below 1e-17 by Hoeffding's bound are skipped.
    """
    mean = draws * (successes / greatest(population, lit(1)))
    max_deviation = 4.5 * sqrt(
        least(draws, population - draws, successes, population - successes)
    )
    min_count = greatest(
        lit(0), draws - population + successes, floor(mean - max_deviation)
    )
    max_count = least(successes, draws, ceil(mean + max_deviation))

    def update_reservoir(acc: Column, count: Column) -> Column:
        k = count.cast("double")
        pmf_ratio = (
            (successes - k)
            * (draws - k)
            / ((k + 1) * (population - successes - draws + k + 1))
        )
        uniform = shiftrightunsigned(xxhash64(seed, count), 11) / float(2**53)
        accept_prob = acc["ratio"] / (1 + acc["ratio"])
        return struct(
            (accept_prob * pmf_ratio).alias("ratio"),
            when(uniform < accept_prob, count).otherwise(acc["count"]).alias("count"),
        )

    # `ratio` is a count's probability divided by that of all preceding counts. The first count has
    # no predecessors, so its ratio is effectively infinite.
    initial = struct(lit(1e300).alias("ratio"), min_count.alias("count"))
    return aggregate(
        sequence(min_count, max_count),
        initial,
        update_reservoir,
        lambda acc: acc["count"],
    )


def _left_child_bounds(total_blocks: int, shard_blocks: int, seed: int) -> Column:
    """Return a source's `low` and `high` in the left child of node [`shard`, `shard` + `width`)."""
    node_size = least(
        total_blocks - col("shard") * shard_blocks, col("width") * shard_blocks
    )
    left_size = least(node_size, shiftright("width", 1) * shard_blocks)
    node_seed = xxhash64("shard", "width", lit(seed))
    bounds = array("low", "high")
    return transform(
        bounds,
        lambda bound: _count_sampled_before(bound, node_size, left_size, node_seed),
    )


def _child_nodes() -> Column:
    """Return a node's two children. `dealt` counts a source's blocks in all earlier shards."""
    low = col("left")[0]
    high = col("left")[1]
    child_width = shiftright("width", 1).alias("width")
    return array(
        struct("shard", child_width, low.alias("low"), high.alias("high"), "dealt"),
        struct(
            (col("shard") + child_width).alias("shard"),
            child_width,
            (col("low") - low).alias("low"),
            (col("high") - high).alias("high"),
            (col("dealt") + high - low).alias("dealt"),
        ),
    )


def _count_sampled_before(
    bound: Column, population: Column, sample_size: Column, seed: Column
) -> Column:
    """Count how many of `sample_size` positions sampled from [0, `population`) are below `bound`."""
    state_fields = ("start", "stop", "inside", "before")

    def make_state(*values: Column) -> Column:
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(state_fields, values)
            )
        )

    def bisect_interval(acc: Column, _: Column) -> Column:
        start, stop, n_inside, n_before = (acc[name] for name in state_fields)
        mid = shiftright(start + stop + 1, 1)
        draw = sample_hypergeometric(
            stop - start, mid - start, n_inside, xxhash64(seed, start, stop)
        )
        return transform(
            array(draw),
            lambda n_left: when(
                bound < mid, make_state(start, mid, n_left, n_before)
            ).otherwise(make_state(mid, stop, n_inside - n_left, n_before + n_left)),
        )[0]

    steps = array_repeat(lit(0), length(F.bin(population)))
    initial = make_state(lit(0), population, sample_size, lit(0))
    return aggregate(steps, initial, bisect_interval, lambda acc: acc["before"])
