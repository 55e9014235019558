"""Per-key row selection and joins that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from jobloom.functions.columns import ColumnOrName

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Bloom filter size in 64-bit words. The false positive rate is about 5% at ten million keys.
FILTER_WORDS = 1 << 20


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order`, nulls first. Null keys form their own group.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    return _select_row_per_key(min_by, df, keys, order)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key by `order`. See `first_per_key`."""
    return _select_row_per_key(max_by, df, keys, order)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup `table` with few rows per key. The join is null-safe.

    Adaptive query execution (AQE) broadcasts `table` if it is small, and otherwise splits the
    skewed partitions of `df`. However, it only splits a join if both sides come directly from a
    shuffle and no later step relies on its partitioning. That excludes the common case of a table
    just aggregated by the same keys. Using a struct as the join key forces dedicated shuffles.
    """
    join_key = struct(*keys)
    lookup = table.select(
        join_key.alias("_key"), *(name for name in table.columns if name not in keys)
    )
    return df.join(lookup, join_key == col("_key"), how).drop("_key")


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table fits the broadcast limit. This scans it, so checkpoint it first."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits, to avoid shuffling the other side of the join."""
    return broadcast(table) if fits_broadcast(table) else table


def bloom_filter_include(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large table to the rows that may match `keys`, ahead of an expensive step.

    The Bloom filter has at most `FILTER_WORDS` rows regardless of the number of keys, so it is
    always broadcast and the table is never shuffled. The result may contain false positives.
    """
    return table.join(*_build_bloom_filter(keys), "left_semi")


def bloom_filter_exclude(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the exact complement of `bloom_filter_include`. No returned row matches `keys`."""
    return table.join(*_build_bloom_filter(keys), "left_anti")


def repartition_for_fanout(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` across all shuffle partitions before a fan-out step.

    AQE coalesces partitions by input size, which would leave all of that work to a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    key_hash = xxhash64(*keys.columns)
    word_idx = pmod(key_hash, FILTER_WORDS)
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, shift).cast("int")
        )
        for shift in (40, 48, 56)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    words = keys.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return broadcast(words), (word_idx == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )


def _select_row_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(agg_func(values, struct(*order)).alias("_picked"))
    return selected.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )
